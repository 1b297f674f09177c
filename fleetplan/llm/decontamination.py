"""Benchmark passages in documents, found by edit distance.

The CGK embedding walks over a text and writes a word at each step; whether
it then moves on is a random bit of the word and the step. Two texts that
differ by few edits fall back into step with each other, so edit distance
becomes Hamming distance, for which bit sampling is a locality-sensitive
hash: three steps of the walk make one code, and 64 codes from 16 walks find
a passage that agrees with its item on 40 percent of the steps with a
probability of 0.98 for each window tried, of which a passage has several.
Windows as long as an item are looked up by these codes, and every hit is
confirmed by the exact edit distance over words.

Most text never needs a walk. An item of n words may have at most n // 4 - 1
edits, so a passage leaves one of its four-word segments untouched (the edits
are fewer than the segments), and only windows around such a segment count.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.functions.joins import small
from fleetplan.llm.tables import saved
from fleetplan.llm.words import buffers, mix, shingles, slices, word_hashes

SEED_WORDS = 4
WALKS, CODES, SAMPLED = 16, 4, 3
ITEMS_PER_PASS = 20_000
_random = np.random.default_rng(3)
_TURNS = _random.integers(0, 1 << 63, 1 << 12, np.uint64) * np.uint64(2) + np.uint64(1)
_PICKS = _random.random((WALKS, CODES, SAMPLED))


def embed(windows: np.ndarray) -> np.ndarray:
    """64 codes for each row of word hashes: sampled steps of random walks over it."""
    m, n = windows.shape
    padded = np.concatenate([windows, np.zeros((m, 1), np.uint64)], 1)
    rows, steps = np.arange(m), n + n // 2
    codes = np.zeros((m, WALKS * CODES), np.uint64)
    for walk in range(WALKS):
        at, trail = np.zeros(m, np.int64), np.zeros((steps, m), np.uint64)
        for step in range(steps):
            word = trail[step] = padded[rows, at]
            turn = (word * _TURNS[(walk * 257 + step) % len(_TURNS)]) >> np.uint64(63)
            at = np.minimum(at + turn.astype(np.int64), n)
        for i, picks in enumerate((np.sort(_PICKS[walk], 1) * steps).astype(int)):
            number = walk * CODES + i
            codes[:, number] = mix(sum((trail[p] * _TURNS[k] for k, p in enumerate(picks)), np.full(m, number, np.uint64)))
    return codes


def fewest_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The edits (words put in, left out or changed) that turn ``item`` into some part of ``text``, and where that ends."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.append(i, row[:-1] + (text != word)))
        row = np.minimum.accumulate(new - places) + places
    return int(row.min()), int(row.argmin())


class Passages:
    """An index of benchmark items: their segments, and their codes by length."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        data, offsets = buffers(pa.array(texts, pa.string()))
        words, at = word_hashes(data, offsets, marks=False)
        self.ids, self.items = ids, [words[a:b] for a, b in zip(at, at[1:], strict=False)]
        places, lengths = defaultdict(set), defaultdict(list)
        for i, item in enumerate(self.items):
            if len(item) >= SEED_WORDS:
                lengths[len(item)].append(i)
                grams = shingles(item, SEED_WORDS)
                for start in range(0, len(grams), SEED_WORDS):
                    places[int(grams[start])].add((start, len(item)))
        self.seeds = np.array(sorted(places), np.uint64)
        self.places = [sorted(places[int(s)]) for s in self.seeds]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.seeds >> np.uint64(44)] = True
        self.codes = {}
        for n, members in lengths.items():
            codes = embed(np.stack([self.items[i] for i in members]))
            order = np.argsort(codes, axis=None)
            self.codes[n] = codes.ravel()[order], np.repeat(members, codes.shape[1])[order]

    def _seeded(self, words: np.ndarray) -> dict[int, set[int]]:
        """Starts of windows to try in one text, by length."""
        grams = shingles(words, SEED_WORDS) if len(words) >= SEED_WORDS else words[:0]
        near = np.flatnonzero(self.likely[grams >> np.uint64(44)])
        found = np.searchsorted(self.seeds, grams[near])
        tried = defaultdict(set)
        for p, s in zip(near, found, strict=True):
            if s < len(self.seeds) and self.seeds[s] == grams[p]:
                for start, n in self.places[s]:
                    slack = max(n // SEED_WORDS - 1, 0)
                    tried[n].update(range(max(0, p - start - slack), max(0, p - start + slack) + 1))
        return tried

    def find(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """``(item, edits, end)`` of every item that a text holds, at its fewest edits."""
        proposed = defaultdict(set)
        for n, starts in self._seeded(words).items():
            starts, (codes, owners) = np.array(sorted(starts)), self.codes[n]
            for i in range(0, len(starts), 1024):
                some = starts[i : i + 1024]
                where = some[:, None] + np.arange(n)
                mine = embed(np.where(where < len(words), words[np.minimum(where, len(words) - 1)], np.uint64(0)))
                first, last = np.searchsorted(codes, mine, "left"), np.searchsorted(codes, mine, "right")
                for r, c in zip(*np.nonzero(last > first), strict=True):
                    for owner in set(owners[first[r, c] : last[r, c]].tolist()):
                        proposed[owner].add(int(some[r]))
        out = []
        for item, starts in sorted(proposed.items()):
            n = len(self.items[item])
            most, best, stop = max(n // SEED_WORDS - 1, 0), (n + 1, 0), -1
            for start in sorted(starts):
                if start < stop:  # the last stretch reached past this window's start and slack
                    continue
                begin, stop = max(0, start - most), start + most + 1
                edits, end = fewest_edits(self.items[item], words[begin : stop + n + most])
                best = min(best, (edits, begin + end))
            if best[0] <= most:
                out.append((item, *best))
        return out


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``(doc_id, item_id, item_words, edits, end_word)``: which documents hold which benchmark items.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. An item counts as held if some part of the text is within
    n // 4 - 1 word edits of its n words; case of A-Z, punctuation and white
    space do not matter. Items of fewer than four words, null texts and empty
    tables match nothing. Repeated rows each give their own pairs. The items
    go to all tasks ``items_per_pass`` at a time, with one pass over the
    documents for each such block.
    """
    spark = documents.sparkSession

    def search(items: tuple) -> DataFrame:
        index = spark.sparkContext.broadcast(Passages([r["item_id"] for r in items], [r["text"] for r in items]))

        @F.arrow_udf("array<struct<item: int, edits: int, end_word: int>>")
        def hold(texts: pa.Array) -> pa.Array:
            data, offsets = buffers(texts)
            out = []
            for i, j in slices(offsets):
                words, at = word_hashes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], marks=False)
                out += [[{"item": a, "edits": b, "end_word": c} for a, b, c in index.value.find(words[at[k] : at[k + 1]])] for k in range(j - i)]
            return pa.array(out, pa.list_(pa.struct([("item", pa.int32()), ("edits", pa.int32()), ("end_word", pa.int32())])))

        ids = benchmark.select("item_id").schema.add("item", "integer").add("item_words", "integer")
        names = spark.createDataFrame([(r["item_id"], i, len(w)) for i, (r, w) in enumerate(zip(items, index.value.items, strict=True))], ids)
        rows = documents.select("doc_id", F.explode(hold("text")).alias("hit")).select("doc_id", "hit.*")
        found = saved(rows.join(F.broadcast(names), "item").select("doc_id", "item_id", "item_words", "edits", "end_word"))
        index.destroy()  # so that only one block of items is held at a time
        return found

    rows = benchmark.where("text is not null").select("item_id", "text").toLocalIterator()
    return reduce(DataFrame.unionByName, [search(items) for items in batched(rows, items_per_pass)] or [search(())])


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents``, with all their columns, less those that hold a benchmark item; rows with a null id are judged by the same rule."""
    held = benchmark_passages(documents, benchmark).select(F.col("doc_id").alias("held")).distinct()
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(small(held), F.col("row.doc_id").eqNullSafe(F.col("held")), "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
