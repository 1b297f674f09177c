"""Spelling variants of words, found by asymmetric q-chunks.

Two words that one edit apart share a long part. The shorter word of a pair
gives two disjoint chunks, its halves, and one edit leaves one of them whole.
The other word gives the grams that stand where such a chunk would: at the same
place before the edit, and at most one place further behind it. So both words
meet in a join on chunk and place, which confirms the distance.

Many words share a half, such as a common prefix. Where a chunk is crowded, its
words also have to agree on the rest but for a few letters, the same rule
applied again: the edit lies in one of the rest's small parts and spares the
others. So no group of the join grows with the number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplan.functions.joins import small
from fleetplan.llm.tables import saved

RUN = r"[A-Za-zÀ-ÿ]+"
CROWD = 32  # words that may share a chunk before it is narrowed
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(documents: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for each run of Latin letters in ``text``, in A-Z lower-cased; null and empty texts have none."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({RUN})"))).alias("run"))
    plain = F.octet_length("run") == F.length("run")  # without accents, for which lower() would do too much
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("word"))


def _key(low: str, high: str) -> str:
    """What a word of ``size`` letters keeps if its edit lies between ``low`` and ``high``, with its place."""
    return f"xxhash64(size, {low}, {high}, left(word, {low}), right(word, size - {high}))"


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``(word, n, other, other_n)`` for all words of ``(word, n)``, each listed once, that one edit parts, in both directions."""
    # As itself, and as a word that one letter was put into.
    rows = words.withColumn("own", F.explode(F.array(F.lit(True), F.lit(False))))
    rows = rows.withColumn("size", F.length("word") - F.when(F.col("own"), 0).otherwise(1)).where("size > 0")
    halves = F.expr("array(named_struct('low', 0, 'high', size div 2), named_struct('low', size div 2, 'high', size))")
    rows = rows.withColumn("gap", F.explode(halves)).select("word", "n", "own", "size", "gap.*").withColumn("key", F.expr(_key("low", "high")))
    rows = saved(rows)
    crowded = small(saved(rows.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > crowd)).select("key", F.lit(True).alias("crowded")))
    step = "greatest(2, ceil((high - low) / 8))"
    finer = F.expr(f"transform(sequence(low, greatest(low, high - 1), cast({step} as int)), i -> {_key('i', f'least(high, i + {step})')})")
    rows = rows.join(crowded, "key", "left").select("word", "n", "own", F.explode(F.when(F.col("crowded"), finer).otherwise(F.array("key"))).alias("key"))
    a, b = rows.where("own").select("key", "word", "n"), rows.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), "own")
    apart = (~F.col("own") | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1)
    pairs = saved(a.join(b.withColumnRenamed("key", "_key"), (F.col("key") == F.col("_key")) & apart).select("word", "n", "other", "other_n").distinct())
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def _last(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the form of the form, and so on. Each step is a commoner word, so steps end, and each round doubles them."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = saved(roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root").select("word", "next"))
        if further.isEmpty():
            return roots
        roots = saved(roots.join(further, "word", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, letters: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for the different values of ``word``, a row for each occurrence.

    Words of fewer than ``letters`` code points or ``least`` occurrences, and
    nulls, are left out. Near words differ by exactly one code point put in,
    left out or replaced. ``form`` is the commonest near word (of equals the
    first in code-point order) if it is ``times`` as common as the word, else
    null; ``root`` is the last word that forms lead to, the word itself if it
    has none. An empty table gives no rows.
    """
    counts = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counts = saved(counts)
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("top"))
    found = saved(counts.join(near, "word", "left").withColumn("common", -F.col("top.n") >= times * F.col("n")))
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("common"), F.col("top.other")).alias("form"), F.when(F.col("common"), -F.col("top.n")).alias("form_n"))
    roots = _last(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
