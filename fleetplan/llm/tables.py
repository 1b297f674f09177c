"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.session import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written below the session's checkpoint folder and read back.

    Cuts the lineage as a checkpoint does, and survives lost executors, but is
    columnar and tells Spark its true size, which a plan that grows over many
    rounds needs. Like checkpoints, the files stay until the folder is cleared.
    """
    path = new_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(df: DataFrame, key: str, most: int) -> DataFrame:
    """The rows of about ``most`` keys, drawn by hash: the same ones on each run, and all if there are fewer.

    Rows with a null key are left out.
    """
    place = F.xxhash64(key)
    last = df.where(F.col(key).isNotNull()).select(place.alias("h")).orderBy("h").limit(most).agg(F.max("h")).first()[0]
    return df.where(F.col(key).isNotNull() & (place <= F.lit(last)))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the session's checkpoint folder that nothing uses yet."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"
