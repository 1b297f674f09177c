"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its distinct word shingles. 128 minima per set
give 32 band keys of four minima each, which propose candidates (a pair at
similarity 0.75 shares no band once in 200,000 times), and a packed signature
of the low two bits of every minimum. The packed bits estimate a pair's
similarity, corrected for the one collision in four that two bits make by
chance; pairs far below the threshold end there, and the rest are confirmed
on their full shingle sets.

Groups of any size stay spread out. Texts with equal sets are one node from
the start. Then each node is compared with the likeliest of its bands' most
central nodes, and after that with nodes that are still in other components.
Two sets may share a shingle that few others have, which is looked up; or they
share only common shingles, and must then consist of them for the most part, as
few sets do that are not linked yet. Links inside a component cannot change the
result, so a family of near copies costs pairs in proportion to its size, and no
link that joins two components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplan.functions.joins import small
from fleetplan.llm.graph import components, merged_components
from fleetplan.llm.tables import saved
from fleetplan.llm.words import buffers, mix, powers, shingles, slices, word_hashes

HASHES, ROWS, BITS = 128, 4, 2
WORDS = 32  # two-bit values in one packed long
PACKED = [f"bits{i}" for i in range(HASHES // WORDS)]
# How far an estimate from 128 two-bit values may fall below the true
# similarity: over four standard deviations at 0.75.
MARGIN = 0.2
# Sets that may share a shingle for it to count as rare.
RARE = 8
PARTS = 64  # in which the common shingles of two sets are counted

_random = np.random.default_rng(20)
_FACTOR = _random.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, HASHES, np.uint32)
_BAND = _random.integers(0, 1 << 63, HASHES // ROWS, np.uint64)
_SECOND = np.uint64(0x2545F4914F6CDD1D)


def _sets(texts: pa.Array, n: int):
    """The sorted distinct shingle hashes of each text."""
    data, offsets = buffers(texts)
    for i, j in slices(offsets):
        words, at = word_hashes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        for k in range(j - i):
            yield np.unique(shingles(words[at[k] : at[k + 1]], n))


def _key(found: np.ndarray) -> bytes | None:
    """128 bits that depend on the set alone; null for an empty set."""
    if not len(found):
        return None
    one, two = mix(found).sum(dtype=np.uint64), mix(found ^ _SECOND).sum(dtype=np.uint64)
    return int(one).to_bytes(8, "big") + int(two).to_bytes(8, "big")


def _minima(found: np.ndarray) -> np.ndarray:
    """The least value of the set under each of 128 permutations of 32-bit numbers."""
    high = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(high), 4096):
        values = _FACTOR[:, None] * high[None, i : i + 4096]
        values += _SHIFT[:, None]
        np.minimum(least, values.min(1), out=least)
    return least


def _signatures(n: int):
    @F.arrow_udf("struct<set_key: binary, n_shingles: bigint, bands: array<bigint>, " + ", ".join(f"{c}: bigint" for c in PACKED) + ">")
    def sign(texts: pa.Array) -> pa.Array:
        keys, sizes, least = [], [], np.zeros((len(texts), HASHES), np.uint64)
        for i, found in enumerate(_sets(texts, n)):
            keys.append(_key(found))
            sizes.append(len(found))
            least[i] = _minima(found)
        bands = mix((least.reshape(-1, HASHES // ROWS, ROWS) * powers(_SECOND, ROWS)).sum(2, dtype=np.uint64) ^ _BAND)
        low = (mix(least) & np.uint64((1 << BITS) - 1)).reshape(-1, len(PACKED), WORDS)
        packed = (low << (np.arange(WORDS, dtype=np.uint64) * np.uint64(BITS))).sum(2, dtype=np.uint64).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.view(np.int64).ravel()))
        columns = [pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), lists, *(pa.array(np.ascontiguousarray(packed[:, i])) for i in range(len(PACKED)))]
        return pa.StructArray.from_arrays(columns, names=["set_key", "n_shingles", "bands", *PACKED])

    return sign


def _full_sets(n: int):
    @F.arrow_udf("struct<set_key: binary, members: array<bigint>>")
    def full(texts: pa.Array) -> pa.Array:
        found = list(_sets(texts, n))
        at = np.cumsum([0, *map(len, found)], dtype=np.int32)
        members = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(at), pa.array(members))
        return pa.StructArray.from_arrays([pa.array([_key(x) for x in found], pa.binary()), lists], names=["set_key", "members"])

    # Else Spark tests the key for null, and so reads every text, before the join that picks the few it needs.
    return full.asNondeterministic()


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two packed signatures, from their equal two-bit values less chance collisions."""
    unequal = F.lit(0)
    for c in PACKED:
        x = F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))
        unequal += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    chance = 1 / (1 << BITS)
    return (1 - unequal / HASHES - chance) / (1 - chance)


def near_duplicates(documents: DataFrame, similarity: float = 0.75, n: int = 5) -> DataFrame:
    """``(doc_id, text_key, set_key, n_shingles, component_id, kept)``, one row for each row of ``documents``.

    Needs ``doc_id`` and ``text``; other columns are ignored. Texts link at a
    Jaccard ``similarity`` of their ``n``-word shingle sets or more (A-Z
    lower-cased), and ``component_id`` is the smallest ``doc_id`` that links
    reach; ``kept`` marks the row that has it, and ``text_key`` is a hash of the text. A text of fewer than ``n``
    words is one shingle. Null, empty and white texts have no shingle and link
    with nothing. Repeated rows share a component and its mark; a null
    ``doc_id`` is linked as any other and counts as larger than every id.
    """
    signed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), _signatures(n)("text").alias("s")).select("doc_id", "text_key", "s.*")
    signed = saved(signed)
    packed = F.struct(*PACKED)
    nodes = (
        signed.where("set_key is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first(packed).alias("bits"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = saved(nodes)  # written once, so that the numbers stay
    links = _links(documents, nodes, similarity, n)
    named = links.join(nodes.select("node", "first_id"), "node")
    named = named.join(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    found = nodes.select("node", "set_key", "first_id").join(named.select("node", "component_id"), "node", "left")
    found = found.select("set_key", F.coalesce("component_id", "first_id").alias("component_id"))
    return (
        signed.select("doc_id", "text_key", "set_key", "n_shingles").join(found, "set_key", "left")
        .withColumn("component_id", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "text_key", "set_key", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _links(documents: DataFrame, nodes: DataFrame, similarity: float, n: int) -> DataFrame:
    """``(node, component)`` of every node that is linked with another."""
    spread = nodes.select("node", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.count("*").alias("rows")).where("rows > 1")
    members = saved(spread.join(shared, "band"))
    # The text from which others were copied shares more bands than any copy.
    central = members.groupBy("node").agg(F.sum("rows").alias("weight"))
    hubs = members.join(central, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("top")).select("band", F.col("top.node").alias("hub"))
    bits = nodes.select("node", "bits")
    score = estimated_similarity("x", "y")

    pairs = members.join(hubs, "band").where("node != hub").select("node", "hub").distinct()
    pairs = pairs.join(bits.select("node", F.col("bits").alias("x")), "node").join(bits.select(F.col("node").alias("hub"), F.col("bits").alias("y")), "hub")
    pairs = pairs.withColumn("score", score).where(F.col("score") >= similarity - MARGIN)
    pairs = saved(pairs.groupBy("node").agg(F.max(F.struct("score", "hub")).alias("top")).select("node", F.col("top.hub").alias("other")))
    ends = pairs.select("node").union(pairs.select("other"))
    links = _confirmed(pairs, _sets_of(documents, nodes, ends, n), similarity)
    labels = components(links, "node", "other")
    more = _links_between(documents, nodes, members, labels, similarity, n)
    return labels if more.isEmpty() else merged_components(labels, more, "node", "other")


def _links_between(documents: DataFrame, nodes: DataFrame, members: DataFrame, labels: DataFrame, similarity: float, n: int) -> DataFrame:
    """All links between nodes that share a band and are in different components.

    One end of each is outside the band's largest component, so only nodes
    with a likely partner there are looked at. A family of copies with many
    edits each has very many likely pairs and hardly a link. Pairs that share a
    rare shingle are found by it. Any other pair has only common shingles to
    share, of each part of the shingles no more than the set with fewer has.
    """
    placed = members.select("band", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("rows"))
    split = sizes.groupBy("band").agg(F.max(F.struct("rows", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    rows = placed.join(split.select("band", F.col("top.component").alias("top")), "band")
    rows = saved(rows.join(nodes.select("node", "bits"), "node"))

    def sides(rows: DataFrame, *more: str) -> tuple[DataFrame, DataFrame]:
        a = rows.where("component != top").select("band", "node", F.col("component").alias("c"), F.col("bits").alias("x"), *(F.col(m).alias(f"{m}_x") for m in more))
        return a, rows.select("band", F.col("node").alias("other"), F.col("component").alias("d"), F.col("bits").alias("y"), *(F.col(m).alias(f"{m}_y") for m in more))

    a, b = sides(rows)
    likely = (F.col("c") != F.col("d")) & (estimated_similarity("x", "y") >= similarity - MARGIN)
    tried = [one.join(two.withColumnRenamed("band", "_band"), (F.col("band") == F.col("_band")) & likely, "left_semi") for one, two in ((a, b), (b, a))]
    open_nodes = saved(tried[0].select("node").union(tried[1].select("other")).distinct())
    sets = _sets_of(documents, nodes, open_nodes, n)
    members = sets.select("node", F.explode("members").alias("member"))
    rare = saved(members.groupBy("member").agg(F.min("node").alias("node"), F.count("*").alias("n")).where(F.col("n") <= RARE))
    few = saved(members.join(small(rare.where("n > 1").select("member")), "member"))
    own = rare.where("n = 1").select("node", "member").unionByName(few.select("node", "member"))
    part = F.pmod("member", F.lit(PARTS)).alias("part")
    counts = members.select("node", part, F.lit(1).alias("n")).unionByName(own.select("node", part, F.lit(-1).alias("n"))).groupBy("node", "part").agg(F.sum("n").cast("int").alias("n"))
    counts = counts.groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("part", "n"))).alias("n"), F.sum("n").alias("common"))
    counts = counts.select("node", "common", F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.coalesce(F.try_element_at("n", i.cast("long")), F.lit(0))).alias("parts"))
    common = sets.select("node", F.size("members").alias("size")).join(counts, "node").where(F.col("common") >= similarity * F.col("size")).drop("common")

    known = saved(rows.select("node", "component", "bits").dropDuplicates(["node"]).join(few, "node"))
    a = known.select("member", "node", F.col("component").alias("c"), F.col("bits").alias("x"))
    b = known.select(F.col("member").alias("_member"), F.col("node").alias("other"), F.col("component").alias("d"), F.col("bits").alias("y"))
    by_shingle = a.join(b, (F.col("member") == F.col("_member")) & (F.col("node") < F.col("other")) & likely).select("node", "other")
    a, b = sides(rows.join(saved(common), "node"), "size", "parts")
    most = F.aggregate(F.zip_with("parts_x", "parts_y", lambda a, b: F.least(a, b)), F.lit(0), lambda a, n: a + n)
    by_band = a.join(b, "band").where(likely & (most >= similarity * (F.col("size_x") + F.col("size_y") - most))).select("node", "other")
    return _confirmed(saved(by_shingle.unionByName(by_band).distinct()), sets, similarity)


def _sets_of(documents: DataFrame, nodes: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``(node, members)``: the full shingle sets of some nodes."""
    needed = saved(nodes.select("node", "first_id", "set_key").join(wanted.distinct(), "node"))
    texts = documents.select("doc_id", "text").join(small(needed.select("first_id").distinct()), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = texts.select(_full_sets(n)("text").alias("s")).select("s.*")
    return saved(sets.join(needed.select("node", "set_key"), "set_key").dropDuplicates(["node"]).select("node", "members"))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach ``similarity``."""
    both = pairs.join(sets.withColumnRenamed("members", "a"), "node")
    both = both.join(sets.select(F.col("node").alias("other"), F.col("members").alias("b")), "other")
    common = F.size(F.array_intersect("a", "b"))
    return saved(both.where(common >= similarity * (F.size("a") + F.size("b") - common)).select("node", "other"))


def without_near_duplicates(documents: DataFrame, similarity: float = 0.75, n: int = 5) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Of rows that repeat both the id and the set of shingles one stays. Rows
    without any word all stay. All columns of ``documents`` are kept as they are.
    """
    judged = near_duplicates(documents, similarity, n).where("set_key is not null")
    judged = saved(judged.groupBy("doc_id", "set_key", "text_key").agg(F.first("kept").alias("kept"), F.count("*").alias("rows")))
    rows = documents.select(F.struct("*").alias("row"))

    def named(keys: DataFrame) -> tuple[DataFrame, Column]:
        keys = keys.select(F.col("doc_id").alias("id"), "text_key")
        return small(keys), F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("text_key"))

    left = rows.join(*named(judged.where("not kept")), "left_anti")
    again = judged.where("kept").groupBy("doc_id", "set_key").agg(F.min("text_key").alias("text_key"), F.collect_list("text_key").alias("all"), F.sum("rows").alias("rows")).where("rows > 1")
    again = saved(again)
    if not again.isEmpty():
        once = left.join(*named(again), "left_semi").withColumns({"id": F.col("row.doc_id"), "text_key": F.xxhash64("row.text")}).dropDuplicates(["id", "text_key"]).select("row")
        left = left.join(*named(again.select("doc_id", F.explode("all").alias("text_key"))), "left_anti").unionByName(once)
    return left.select("row.*")


def near_duplicate_classes(spark, sf_dir: str) -> DataFrame:
    """Component and shingle count of every document: which texts are near copies, and which one to keep."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("set_key", "text_key")
