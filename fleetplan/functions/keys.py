"""Join-key normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_province_key(col: Column | str) -> Column:
    """Province code as a zero-padded text key.

    Casts to text, strips one trailing ``.0`` and left-pads with zeros to
    width 2 without ever truncating: ``9`` and ``9.0`` give ``09``, ``123``
    stays ``123``. Spaces are kept, so a code written with a stray space
    matches nothing. Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(c.cast("string"), r"\.0$", "")
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.lpad(s, F.greatest(F.length(s), F.lit(2)), "0")
    )
