"""Which tokens of two tokenizers cover the same stretch of a text.

Both tokenizers cut a text's bytes, so each gives a rising list of token ends.
The ends that both have are found by galloping: each end of the shorter list
starts at its likely place in the longer one, doubles its steps until it has
passed the end that it seeks, and halves the range that is left. Common ends
cut the tokens into groups that cover the same bytes, and the difference
between the ranks of two neighbouring ends is the number of tokens that the
token between them overlaps.

Neither tokenizer joins bytes over a single space between two words, so words
are tokenized once and remembered, and long texts need no more memory.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetplan.functions.joins import small
from fleetplan.llm.tables import saved
from fleetplan.llm.words import buffers, slices

# Rows of the table of linked ids that are sent to every task; a larger one is joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
MEMORY = 400_000  # words that a task remembers, before it starts anew
_GAP = re.compile(r" (?<=\S )(?=\S)")
_SPACE = "\u2581"  # stands for a space in the pieces
_NONE = np.zeros(0, np.int64)
_NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
_ROW = pa.struct([*((n, pa.int64()) for n in _NUMBERS), ("groups", pa.string()), ("links", pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))])


class _ByteLevel:
    """A byte-level vocabulary: every character of an entry stands for one byte, printable ones for themselves."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        entries = (self.model.id_to_token(i) or "" for i in range(self.model.get_vocab_size()))
        self.tokens = [bytes(byte.get(c, 32) for c in entry) for entry in entries]

    def encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]


class _Pieces:
    """A vocabulary of pieces, which itself puts a space before a text."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode(words, num_threads=1)


class _Memory:
    """The tokens of the words met so far, as one array of ids with a start and a count for each word."""

    def __init__(self, model) -> None:
        self.model, self.length = model, np.array([len(t) for t in model.tokens])
        digits = np.array([str(i) for i in range(len(model.tokens))], "S")
        self.digits = digits.view(np.uint8).reshape(len(digits), -1)
        self.clear()

    def clear(self) -> None:
        self.ids, self.start, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.exact = np.zeros(0, bool)

    def learn(self, words: list[str]) -> None:
        found = self.model.encode(words)
        count, tokens = np.fromiter(map(len, found), np.int64, len(found)), self.model.tokens
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(count.sum()))
        exact = np.ones(len(words), bool)
        if b"".join([tokens[i] for i in ids.tolist()]) != f" {' '.join(words)}".encode():
            exact[:] = [b"".join([tokens[i] for i in x]) == f" {w}".encode() for x, w in zip(found, words, strict=True)]
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(count) - count])
        self.ids = np.concatenate([self.ids, ids])
        self.count, self.exact = np.concatenate([self.count, count]), np.concatenate([self.exact, exact])


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ..`` (``counts[i]`` numbers) for each i in turn."""
    return np.arange(int(counts.sum())) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two ``borders``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[borders])


def gallop(ends: np.ndarray, wanted: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """The place of the first of the rising ``ends`` that is not below each of ``wanted``.

    Searches from ``guess`` in doubling steps, then halves the range. The last
    of ``ends`` must not be below any of ``wanted``.
    """
    low, high = guess.astype(np.int64), guess.astype(np.int64)
    step, far = 1, np.flatnonzero(ends[low] >= wanted)
    while len(far):
        low[far] = np.maximum(low[far] - step, -1)
        far = far[low[far] >= 0]
        step, far = step * 2, far[ends[low[far]] >= wanted[far]]
    step, far = 1, np.flatnonzero(ends[high] < wanted)
    while len(far):
        high[far] = np.minimum(high[far] + step, len(ends) - 1)
        step, far = step * 2, far[ends[high[far]] < wanted[far]]
    wide = np.flatnonzero(high - low > 1)
    while len(wide):
        middle = (low[wide] + high[wide]) >> 1
        below = ends[middle] < wanted[wide]
        low[wide[below]], high[wide[~below]] = middle[below], middle[~below]
        wide = wide[high[wide] - low[wide] > 1]
    return high


def _aligner(first: str, second: str):
    models: list = []

    def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, and where each text starts among them; texts that a tokenizer changes have none."""
        numbers, *memories = models
        if len(numbers) > MEMORY:
            for m in (numbers, *memories):
                m.clear()
        known = len(numbers)
        found = [np.fromiter(map(numbers.__getitem__, parts := _GAP.split(t)), np.int64, len(parts)) if t else _NONE for t in texts]
        if len(numbers) > known:
            new = list(numbers)[known:]
            for m in memories:
                m.learn(new)
        at = np.cumsum([0, *map(len, found)])
        words = np.concatenate([*found, _NONE])
        exact = _sums(~(memories[0].exact & memories[1].exact)[words], at) == 0
        return words[np.repeat(exact, np.diff(at))], np.cumsum([0, *np.where(exact, np.diff(at), 0)])

    def aligned(texts: list[str | None]) -> tuple:
        words, at = words_of(texts)
        a, b = models[1:]
        counts = [m.count[words] for m in (a, b)]
        ids = [m.ids[_runs(m.start[words], n)] for m, n in zip((a, b), counts, strict=True)]
        ends = [np.cumsum(m.length[i]) for m, i in zip((a, b), ids, strict=True)]
        borders = [np.concatenate([[0], np.cumsum(n)])[at] for n in counts]
        s = int(len(ids[1]) < len(ids[0]))  # the shorter list
        starts = np.cumsum(counts[1 - s]) - counts[1 - s]
        place = gallop(ends[1 - s], ends[s], np.repeat(starts, counts[s]))
        common: list = [None, None]
        common[s] = ends[1 - s][place] == ends[s]
        common[1 - s] = np.zeros(len(ids[1 - s]), bool)
        common[1 - s][place[common[s]]] = True
        from_ = np.concatenate([[0], (place + common[s])[:-1]]) if len(place) else place
        overlaps = place - from_ + 1
        linked: list = [None, None]
        linked[s], linked[1 - s] = np.repeat(ids[s], overlaps), ids[1 - s][_runs(from_, overlaps)]
        links = _sums(overlaps, borders[s])
        pairs = linked[0].astype(np.int64) * len(b.length) + linked[1]
        return ids, borders, common, links, pairs

    def counted(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's different pairs, how often it has them, and how many there are."""
        size = len(models[1].length) * len(models[2].length)
        keys = np.sort(pairs + np.repeat(np.arange(len(links)) * size, links))
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[new] % size, np.diff(new, append=len(keys)), np.bincount(keys[new] // size, minlength=len(links))

    def written(ids: list, borders: list, common: list) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for each text."""
        opens = [np.concatenate([[True], c[:-1]]) if len(c) else c for c in common]
        first = [np.append(np.flatnonzero(o), len(o)) for o in opens]
        group = [np.cumsum(o) - 1 for o in opens]
        width = 1 + max(m.digits.shape[1] for m in models[1:])
        out = np.zeros((len(ids[0]) + len(ids[1]), width), np.uint8)
        places = np.arange(len(ids[0])) + first[1][group[0]], np.arange(len(ids[1])) + first[0][group[1] + 1]
        for place, i, o, m, mark in zip(places, ids, opens, models[1:], b";|", strict=True):
            out[place, 0] = np.where(o, mark, ord(","))
            out[place, 1 : 1 + m.digits.shape[1]] = m.digits[i]
        both = borders[0] + borders[1]
        out[both[:-1][np.diff(both) > 0], 0] = 0
        shown = out != 0
        upto = np.concatenate([[0], np.cumsum(shown.sum(1))])[both]
        text = out[shown].tobytes().decode("ascii")
        return [text[i:j] for i, j in zip(upto, upto[1:], strict=False)]

    @F.arrow_udf(", ".join(f"{n} bigint" for n in _NUMBERS) + ", groups string, links array<struct<pair: bigint, times: bigint>>")
    def align(texts: pa.Array) -> pa.Array:
        if not models:
            models.extend([_Numbers(), _Memory(_ByteLevel(first)), _Memory(_Pieces(second))])
        parts = []
        for i, j in slices(buffers(texts)[1]):
            ids, borders, common, links, pairs = aligned(texts[i:j].to_pylist())
            pair, times, different = counted(pairs, links)
            items = pa.StructArray.from_arrays([pa.array(pair), pa.array(times)], names=["pair", "times"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *different]), pa.int32()), items)
            columns = [*(pa.array(np.diff(x)) for x in borders), pa.array(_sums(common[0], borders[0])), pa.array(links), pa.array(written(ids, borders, common), pa.string()), lists]
            parts.append(pa.StructArray.from_arrays(columns, names=[*_NUMBERS, "groups", "links"]))
        return pa.concat_arrays(parts) if parts else pa.array([], _ROW)

    return align


def aligned_tokens(documents: DataFrame, first: str, second: str) -> DataFrame:
    """``documents`` with a column ``tokens``: how the tokens of ``text`` under two tokenizers cover each other.

    ``first`` is the path of a byte-level ``tokenizers`` file and ``second``
    that of a ``sentencepiece`` model that puts a space before a text, as is
    done for the first. ``tokens`` has ``n_a`` and ``n_b`` (tokens), ``n_groups``
    and ``groups`` (``a1,a2|b1;a3|b2,b3``: ids that cover the same bytes),
    ``n_links`` (pairs of tokens that overlap) and ``links``, the different pairs
    of ids with how often the text has them; ``pair`` is the first id times the
    size of the second vocabulary, plus the second id. Null and empty texts,
    and those that a tokenizer does not give back byte for byte, have no tokens:
    zeros, an empty text and an empty list. An older column ``tokens`` is replaced.
    """
    return documents.withColumn("tokens", _aligner(first, second)("text"))


def link_counts(links: DataFrame, size_b: int) -> DataFrame:
    """``(pair, docs, best)``: how many rows of ``links`` hold each pair, and whether that is the most of its first id."""
    counts = links.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.expr(f"pair div {size_b}")))
    return counts.select("pair", "docs", (F.col("docs") == most).alias("best"))


def document_alignments(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two public tokenizers agree on every document, and how usual its pairs of tokens are in the corpus."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    second = os.path.join(folder, "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    tokens = aligned_tokens(documents, os.path.join(folder, "byte_bpe_50k.json"), second).select("doc_id", "tokens.*")
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    rows = saved(tokens.withColumn("groups_sha256", digest).withColumn("row", F.monotonically_increasing_id()).drop("groups"))
    counts = small(saved(link_counts(rows, len(_Pieces(second).tokens))), BROADCAST_PAIRS)
    links = rows.select("row", F.explode("links").alias("l")).select("row", "l.*").join(counts, "pair")
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    whole = rows.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
    return whole.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
