"""Quality of texts by attention-based multiple-instance learning.

A label belongs to a whole text, though often a part of it decides. So a text
is a bag of passages of 100 words. Each passage is encoded from the share of
each kind of character, its hashed words and how many of them the text has had
before. Gated attention then weighs the passages, and the weighted sum of their
codes gives the text's score. The encoder, the attention and the score are
learned together from labelled texts, by gradient descent.

Training takes a bounded sample of labelled texts. Scoring reads whole texts,
about a megabyte at a time, in every task by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.llm.tables import drawn
from fleetplan.llm.words import WHITE, WORD, buffers, slices, word_hashes

TRAINING_TEXTS = 4_000
TRAINING_PASSAGES = 60_000
PASSAGE_WORDS = 100
BUCKETS = 128
UNITS = 24
ROUNDS = 30

_KINDS = [b"\t\x0b\x0c\r ", b"\n", b".,;:?'\"-()", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", bytes(range(128, 256))]
_KIND = np.full(256, len(_KINDS), np.int64)  # any other sign
for _i, _members in enumerate(_KINDS):
    _KIND[list(_members)] = _i
_SIGNS = len(_KINDS) + 1
FEATURES = _SIGNS + 4 + BUCKETS


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage of some texts, and where each text's rows start.

    A text without a word is one passage of zeros.
    """
    hashes, at = word_hashes(data, offsets)
    solid = np.ones(len(data) + 1, bool)
    solid[:-1] = ~np.isin(data, list(WHITE))
    opens = np.concatenate([[True], ~solid[:-1]])
    opens[offsets] = True
    starts = np.flatnonzero((solid & opens)[:-1])
    words = np.diff(at)
    rows = np.maximum(-(-words // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(rows)])
    text = np.repeat(np.arange(len(words)), words)
    row = first[text] + (np.arange(len(hashes)) - at[text]) // PASSAGE_WORDS
    out = np.zeros((first[-1], FEATURES), np.float32)
    if not len(hashes):
        return out, first
    size = np.bincount(row, minlength=len(out))
    share = 1 / np.maximum(size, 1)
    begin = np.zeros(len(out), np.int64)
    begin[row[::-1]] = starts[::-1]  # the first word of each passage is written last
    begin[first[:-1]] = offsets[:-1]
    owner = np.repeat(np.arange(len(out)), np.diff(begin, append=len(data)))
    kinds = np.bincount(owner * _SIGNS + _KIND[data], minlength=len(out) * _SIGNS).reshape(-1, _SIGNS) * (size > 0)[:, None]
    total = np.maximum(kinds.sum(1), 1)
    out[:, :_SIGNS] = kinds / total[:, None]
    order = np.lexsort((hashes, text))
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    after = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])])
    out[:, _SIGNS] = np.bincount(row, again, len(out)) * share
    out[:, _SIGNS + 1] = np.bincount(row, after, len(out)) * share
    out[:, _SIGNS + 2] = np.log1p(total * share * (size > 0))
    out[:, _SIGNS + 3] = size / PASSAGE_WORDS
    bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64)
    out[:, _SIGNS + 4 :] = np.bincount(row * BUCKETS + bucket, minlength=len(out) * BUCKETS).reshape(-1, BUCKETS) * share[:, None]
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Centre and scale of the features, and the weights of the encoder, the two gates of the attention, and the score."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, bag = self.weights, first[:-1], np.repeat(np.arange(len(first) - 1), np.diff(first))
        code = np.tanh(rows @ w["encode"] + w["encode_bias"])
        tone, gate = np.tanh(code @ w["tone"]), _sigmoid(code @ w["gate"])
        logit = (tone * gate) @ w["attend"]
        power = np.exp(logit - np.maximum.reduceat(logit, starts)[bag])
        attention = power / np.add.reduceat(power, starts)[bag]
        whole = np.add.reduceat(attention[:, None] * code, starts)
        return {"bag": bag, "code": code, "tone": tone, "gate": gate, "attention": attention, "whole": whole, "score": _sigmoid(whole @ w["score"] + w["score_bias"])}

    def attended(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each text, and the share of attention that each passage has in its text."""
        if len(first) < 2:
            return np.zeros(0), np.zeros(0)
        found = self._forward((rows - self.centre) / self.scale, first)
        return found["score"], found["attention"]

    def gradient(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The slope of the mean log loss in each weight, for rows that are already scaled."""
        w, f = self.weights, self._forward(rows, first)
        bag, code, tone, gate = f["bag"], f["code"], f["tone"], f["gate"]
        error = (f["score"] - labels) / len(labels)
        pull = error[bag, None] * w["score"]
        worth = (pull * code).sum(1)
        mean = np.add.reduceat(f["attention"] * worth, first[:-1])
        logit = f["attention"] * (worth - mean[bag])
        both = logit[:, None] * w["attend"]
        to_tone, to_gate = both * gate * (1 - tone**2), both * tone * gate * (1 - gate)
        inner = (f["attention"][:, None] * pull + to_tone @ w["tone"].T + to_gate @ w["gate"].T) * (1 - code**2)
        return {
            "encode": rows.T @ inner, "encode_bias": inner.sum(0), "tone": code.T @ to_tone, "gate": code.T @ to_gate,
            "attend": (tone * gate).T @ logit, "score": f["whole"].T @ error, "score_bias": error.sum(),
        }


def fit_attention(rows: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, seed: int = 13) -> AttentionModel:
    """Fit on texts given as rows of features; without any text, every score is 0.5."""
    random = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, UNITS), "encode_bias": (UNITS,), "tone": (UNITS, UNITS), "gate": (UNITS, UNITS), "attend": (UNITS,), "score": (UNITS,), "score_bias": ()}
    weights = {k: random.normal(0, (s[0] if s else 1) ** -0.5, s) * (not k.endswith("bias")) for k, s in shapes.items()}
    if not len(labels):
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), {k: w * 0 for k, w in weights.items()})
    model = AttentionModel(rows.mean(0), rows.std(0) + 1e-3, weights)
    scaled = (rows - model.centre) / model.scale
    mean, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    step = 0
    for _ in range(rounds):
        for batch in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
            sizes = np.diff(first)[batch]
            some = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            step += 1
            for k, g in model.gradient(scaled[some], np.concatenate([[0], np.cumsum(sizes)]), labels[batch]).items():
                g = g + 1e-4 * weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g**2
                weights[k] = weights[k] - 0.005 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(labelled: DataFrame, max_texts: int = TRAINING_TEXTS, max_passages: int = TRAINING_PASSAGES) -> AttentionModel:
    """Fit on rows with ``doc_id``, ``text`` and ``quality`` (0 or 1), on about ``max_texts`` of them.

    Texts are drawn by a hash of their id, and taken up to ``max_passages``
    passages in all; a text that alone would fill a tenth of that is left out.
    Rows with a null id or label teach nothing; a null text counts as empty.
    """

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        data, offsets = buffers(texts)
        found = []
        for i, j in slices(offsets):
            rows, first = passages(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            found += [rows[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
        return pa.array(found, pa.binary())

    sample = drawn(labelled.where("quality is not null").select("doc_id", "text", F.col("quality").cast("double").alias("quality")), "doc_id", max_texts)
    size = F.greatest(F.ceil(F.regexp_count("text", F.lit(WORD)) / PASSAGE_WORDS), F.lit(1))
    sample = sample.where(F.coalesce(size, F.lit(1)) <= max_passages / 10)
    taken, bags, labels, held = [], [], [], 0
    for r in sample.select("doc_id", "quality", features("text").alias("rows")).orderBy(F.xxhash64("doc_id"), "quality", "rows").toLocalIterator():
        rows = np.frombuffer(r["rows"], np.float32).reshape(-1, FEATURES)
        if held + len(rows) > max_passages:
            break
        held += len(rows)
        taken.append(len(rows))
        bags.append(rows)
        labels.append(r["quality"])
    rows = np.concatenate([*bags, np.zeros((0, FEATURES), np.float32)])
    return fit_attention(rows, np.concatenate([[0], np.cumsum(taken)]).astype(int), np.array(labels))


def quality_score(spark: SparkSession, model: AttentionModel):
    """A column function of the text: the probability of label 1. Null counts as empty, which has a score as well."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = buffers(texts)
        scores = [np.zeros(0)]
        for i, j in slices(offsets):
            scores.append(shared.value.attended(*passages(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]))[0])
        return pa.array(np.concatenate(scores), pa.float64())

    return score


def _held_out() -> Column:
    """One document in three, by its id, on which the model is tested and never trained."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, by a model of the labels that it may see."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = fit_quality(documents.where(~_held_out()).join(labels, "doc_id"))
    scored = documents.select("doc_id", _held_out().alias("held_out"), quality_score(spark, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
