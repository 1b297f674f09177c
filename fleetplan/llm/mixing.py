"""Mixing sources to target weights along a low-discrepancy schedule.

Each source's documents, shuffled by a hash, form one stream of words that is
cut into blocks of equal size. A schedule of slots says whose block comes
next: the van der Corput sequence (the slot's binary digits reversed) gives
every slot a point, and the point falls into one source's share of the
cumulative weights. So every stretch of the mix, however short, holds the
sources close to their weights, and each source gets exactly the slots that
its target needs. A source's slots, ranked, take its blocks in turn; after
the last block the stream starts again.

Only the table of sources, one row each, is ever in one task. Totals within a
source are summed over 1,024 parts of its order, so a source that holds a
large share of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetplan.functions.joins import small
from fleetplan.llm.tables import saved
from fleetplan.llm.words import WORD

BLOCK_WORDS = 4096
MOST_REPEATS = 3
PARTS = 1024
CHUNK = 4096  # slots that one row of the schedule unfolds into


def _before(rows: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``name``: the sum of ``value`` over the source's earlier rows, by ``part`` and then ``order``."""
    def earlier(w):
        return F.coalesce(F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = rows.groupBy("place", "part").agg(F.sum(value).alias(value))
    parts = parts.select("place", "part", earlier(Window.partitionBy("place").orderBy("part")).alias("_base"))
    inside = rows.withColumn(name, earlier(Window.partitionBy("place", "part").orderBy(*order)))
    return inside.join(parts, ["place", "part"]).withColumn(name, F.col(name) + F.col("_base")).drop("_base")


def source_targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: the words that the mix takes of each source.

    The targets share the sum of all sizes by weight. None is above
    ``most_repeats`` times its source's size; what is cut off goes to the
    other sources by their weights. Sources fill up in the order of size by
    weight, so one pass in that order finds the level at which the rest stay.
    """
    everything = Window.partitionBy()
    full = F.col("source_size") * most_repeats
    filling = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    used, weighed = (F.coalesce(F.sum(x).over(filling), F.lit(0)) for x in (full, F.col("weight")))
    level = (F.sum("source_size").over(everything) - used) / (F.sum("weight").over(everything) - weighed)
    leveled = sizes.withColumn("_level", level)
    level = F.max("_level").over(everything)  # it rises with each full source, and falls from the first that stays open
    return leveled.withColumn("target", F.least(full.cast("double"), level * F.col("weight"))).drop("_level")


def _schedule(sources: DataFrame, block: int) -> DataFrame:
    """``(place, slot, block, epoch, upto)``: which block each slot takes, and its words."""
    blocks = F.ceil(F.col("source_size") / block)
    goal = F.round("target").cast("long")
    rest = goal % F.greatest("source_size", F.lit(1))
    needed = sources.where("source_size > 0").withColumns({"blocks": blocks, "goal": goal})
    needed = needed.withColumn("slots", F.floor(goal / F.col("source_size")) * F.col("blocks") + F.ceil(rest / block))
    needed = needed.withColumn("first", F.sum("slots").over(Window.orderBy("place")) - F.col("slots"))
    digits = F.greatest(F.ceil(F.log2(F.sum("slots").over(Window.partitionBy()))), F.lit(1)).cast("int")
    needed = needed.withColumn("digits", digits).where("slots > 0").select("place", "source_size", "blocks", "goal", "slots", "first", "digits")
    chunks = needed.withColumn("chunk", F.explode(F.expr(f"sequence(0L, (slots - 1) div {CHUNK})"))).repartition("place", "chunk")
    points = chunks.withColumn("point", F.explode(F.expr(f"sequence(first + chunk * {CHUNK}, first + least(slots, (chunk + 1) * {CHUNK}) - 1)")))
    slots = points.withColumn("slot", F.expr("cast(conv(reverse(lpad(bin(point), digits, '0')), 2, 10) as bigint)"))
    slots = slots.withColumns({"part": F.expr(f"cast(slot * {PARTS} div shiftleft(1L, digits) as int)"), "one": F.lit(1)})
    ranked = _before(slots, ["slot"], "one", "rank")
    ranked = ranked.withColumns({"block": F.col("rank") % F.col("blocks"), "epoch": F.floor(F.col("rank") / F.col("blocks"))})
    begin = F.col("block") * block
    upto = F.least(begin + block, F.col("source_size"), F.col("goal") - F.col("epoch") * F.col("source_size"))
    return ranked.select("place", "slot", "block", "epoch", upto.alias("upto"))


def mix(documents: DataFrame, weights: DataFrame | None = None, block: int = BLOCK_WORDS, most_repeats: int = MOST_REPEATS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix of ``documents`` (``doc_id``, ``text``, ``source``): its documents and its parts.

    ``weights`` has ``(source, weight)``, positive numbers; a source that it
    lacks counts 1, and so does every source without it. The first table has a
    row for each row of ``documents``: ``doc_id, source, size`` (words),
    ``source_size, target`` and ``taken``, the words that the mix takes of it,
    repeats counted. The second has a row for each run of words in the mix:
    ``slot`` (the order of the mix), ``start`` (the order in a slot),
    ``epoch, doc_id, row_key, skip, words``.

    A null source is a source of its own. Texts without words are never taken.
    Repeated rows each count. Equal input and ``seed`` give an equal mix.
    """
    counted = documents.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size"), row_key(seed).alias("row_key"))
    counted = saved(counted.withColumn("size", F.coalesce("size", F.lit(0)).cast("long")))
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1))
    else:
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.max("weight").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(1, ["weight"])
    sources = source_targets(sizes, most_repeats).withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sources = saved(sources)
    known = small(sources.select(F.col("source").alias("_source"), "place", "source_size", "target"))
    rows = counted.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("part", F.shiftright("row_key", 54).cast("int"))
    rows = saved(_before(rows, ["row_key", "doc_id", "size"], "size", "begin"))
    pieces = rows.where("size > 0").select("place", "doc_id", "row_key", "begin", "size", F.explode(F.expr(f"sequence(begin div {block}, (begin + size - 1) div {block})")).alias("block"))
    start = F.greatest(F.col("begin"), F.col("block") * block)
    parts = pieces.join(_schedule(sources, block), ["place", "block"]).withColumns({"start": start, "words": F.least(F.col("begin") + F.col("size"), F.col("upto")) - start})
    parts = saved(parts.where("words > 0").withColumn("skip", F.col("start") - F.col("begin")))
    taken = parts.groupBy("place", "begin", "size").agg(F.sum("words").alias("taken"))
    totals = rows.join(taken, ["place", "begin", "size"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return totals.select("doc_id", "source", "size", "source_size", "target", "taken"), parts.select("slot", "start", "epoch", "doc_id", "row_key", "skip", "words")


def row_key(seed: int):
    """The hash that shuffles documents, and by which parts find their text again."""
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text")


def mixed_texts(documents: DataFrame, weights: DataFrame | None = None, seed: int = 0, **options) -> DataFrame:
    """The mix itself: the columns of ``documents``, cut to the words of each part, with ``slot``, ``start`` and ``epoch``.

    Sorted by ``slot`` and ``start`` it is the training order. White space
    stays with the word before it, so the parts of a text join to the text.
    Older columns with these three names are replaced, all others are kept.
    """
    parts = mix(documents, weights, seed=seed, **options)[1]
    parts = parts.groupBy("row_key").agg(F.collect_list(F.struct("slot", "start", "epoch", "skip", "words")).alias("parts"))
    whole = documents.select(row_key(seed).alias("row_key"), F.struct(*(c for c in documents.columns if c not in ("slot", "start", "epoch"))).alias("row"))
    found = whole.dropDuplicates(["row_key"]).join(parts, "row_key").select("row", F.explode("parts").alias("part"))
    text, blank = F.col("row.text"), r"[\x20\x09-\x0D]"
    pieces = F.regexp_extract_all(text, F.lit(rf"(?:\A{blank}+)?{WORD}{blank}*"), 0)
    cut = F.array_join(F.slice(pieces, F.col("part.skip").cast("int") + 1, F.col("part.words").cast("int")), "")
    whole = (F.col("part.skip") == 0) & (F.col("part.words") == F.regexp_count(text, F.lit(WORD)))
    row = F.col("row").withField("text", F.when(whole, text).otherwise(cut))
    return found.select(row.alias("row"), "part.slot", "part.start", "part.epoch").select("row.*", "slot", "start", "epoch")


def rotating_weights(documents: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return documents.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("weight"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix(documents, rotating_weights(documents))[0].select("doc_id", "size", "source_size", "target", "taken", "source")
