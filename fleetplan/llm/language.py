"""Language identification, words first.

The model holds, for every language, the log frequency of the words that its
labelled texts use, and of their character n-grams. A word that the model
knows is scored by its own frequencies. An unseen word is scored by its
longest n-grams that the model knows, falling back length by length, and at
last by nothing at all. A text goes to the language with the highest mean.

Counting runs in Spark over a sample of up to ``TRAINING_TEXTS`` labelled texts
for each language, so a rare language is learned in a corpus of any size. The
model keeps no more than ``MAX_ENTRIES`` words and n-grams, the commonest of
each language, so it is small enough to send to every task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.functions.joins import small
from fleetplan.llm.tables import saved

TRAINING_TEXTS = 5_000
MAX_ENTRIES = 100_000
LONGEST = 4
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
_MEMORY = 400_000  # words whose scores a task remembers, before it starts anew


@dataclass
class LanguageModel:
    """Scores for each language: a row of ``table`` for each word, and for each n-gram (``#`` marks a word's ends)."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray

    def backoff(self, word: str) -> np.ndarray:
        """The mean score of the word's longest known n-grams; zeros if it has none."""
        marked = f"#{word}#"
        for n in range(LONGEST, 0, -1):
            found = [self.grams[g] for i in range(len(marked) - n + 1) if (g := marked[i : i + n]) in self.grams]
            if found:
                return self.table[found].mean(0)
        return np.zeros(len(self.languages), np.float32)


def _letters(text: str) -> list[str]:
    """Runs of letters; signs such as a superscript two count as word characters, but are no letters."""
    words = _WORD.findall(text)
    if text.isascii() or all(map(str.isalpha, words)):
        return words
    return [part for w in words for part in "".join([c if c.isalpha() else " " for c in w]).split()]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _log_share(by_lang: pa.MapArray, languages: list[str]) -> np.ndarray:
    """``log(share of the entry in the language)`` less its mean over languages, a row for each entry.

    An entry that a language lacks has the same small share in all of them, so
    that a language with little text does not win by the words it never saw.
    """
    seen = np.zeros((len(by_lang), len(languages)), np.float32)
    entry = np.repeat(np.arange(len(by_lang)), np.diff(by_lang.offsets.to_numpy()))
    seen[entry, pc.index_in(by_lang.keys, pa.array(languages, pa.string())).to_numpy()] = by_lang.items.to_numpy()
    size = seen.sum(0, dtype=np.float64)
    share = np.log(seen / (size + 100).astype(np.float32) + np.float32(0.5 / (size.max(initial=1) + 0.5 * len(by_lang))))
    return share - share.mean(1, keepdims=True) if languages else share


def _drawn_by_language(texts: DataFrame, most: int) -> DataFrame:
    """About ``most`` texts of each language, drawn by a hash of their id: the same ones on each run."""
    counts = small(saved(texts.groupBy("lang").agg(F.count("*").alias("_texts"))))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    return texts.join(counts, "lang").where(place * F.col("_texts") < most).drop("_texts")


def fit_languages(labelled: DataFrame, max_texts: int = TRAINING_TEXTS, max_entries: int = MAX_ENTRIES) -> LanguageModel:
    """Fit on rows with ``doc_id``, ``text`` and ``lang``, about ``max_texts`` of each language, or all if it has fewer.

    Rows with a null among the three teach nothing. Without any labelled
    row the model knows no language and every text is ``und``.
    """
    sample = _drawn_by_language(labelled.where("doc_id is not null and text is not null and lang is not null").select("doc_id", "text", "lang"), max_texts)
    used = sample.select("lang", F.explode(_words(F.col("text"))).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    marked = F.concat(F.lit("#"), "word", F.lit("#"))
    grams = ", ".join(f"transform(sequence(1, greatest(length(marked) - {n - 1}, 1)), i -> substring(marked, i, {n}))" for n in range(1, LONGEST + 1))
    parts = used.withColumn("marked", marked).select("lang", "n", F.expr(f"explode(array_distinct(concat({grams})))").alias("word"))

    sizes = F.broadcast(used.groupBy("lang").agg(F.sum("n").alias("size")))

    def commonest(counts: DataFrame) -> tuple[list[str], pa.MapArray]:
        """The entries with the highest share in any one language, whatever the language's size, and their counts by language.

        They come as an Arrow table, for which executors pick them. ``collect`` would
        have every partition send as many candidates to Spark's driver.
        """
        by_lang = counts.groupBy(F.col("word").alias("entry"), "lang").agg(F.sum("n").alias("n")).join(sizes, "lang")
        by_lang = by_lang.groupBy("entry").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"), F.max(F.col("n") / F.col("size")).alias("share"))
        found = by_lang.orderBy(F.desc("share"), "entry").limit(max_entries // 2).select("entry", "by_lang").toArrow()
        return found["entry"].to_pylist(), found["by_lang"].combine_chunks()

    (words, in_words), (pieces, in_pieces) = commonest(used), commonest(parts)
    used.unpersist()
    languages = sorted({k for by_lang in (in_words, in_pieces) for k in by_lang.keys.unique().to_pylist()})
    table = np.concatenate([_log_share(by_lang, languages) for by_lang in (in_words, in_pieces)])
    return LanguageModel(languages, {w: i for i, w in enumerate(words)}, {g: len(words) + i for i, g in enumerate(pieces)}, table)


class _Scorer:
    """Rows of scores by word: the model's, and those of unseen words met so far."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.rows = model, dict(model.words)
        self.used, self.table = len(model.table), model.table

    def total(self, words: list[str]) -> np.ndarray:
        """The summed scores of a text's words, one for each language."""
        if self.used > _MEMORY:
            self.__init__(self.model)
        new = set(words).difference(self.rows)
        if self.used + len(new) > len(self.table):
            self.table = np.concatenate([self.table[: self.used], np.zeros((len(new) + self.used, self.table.shape[1]), np.float32)])
        for word in new:
            self.table[self.used] = self.model.backoff(word)
            self.rows[word] = self.used
            self.used += 1
        return self.table[[self.rows[w] for w in words]].sum(0, dtype=np.float64)


def language_of(spark: SparkSession, model: LanguageModel):
    """A column function of the text: ``struct<lang, score>``, the score being the language's probability.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    shared, scorers = spark.sparkContext.broadcast(model), []

    @F.arrow_udf("struct<lang: string, score: double>")
    def judge(texts: pa.Array) -> pa.Array:
        if not scorers:
            scorers.append(_Scorer(shared.value))
        scorer, names, scores = scorers[0], [], []
        for text in texts:
            words = _letters((text.as_py() or "").lower())
            name, score = UNKNOWN, 0.0
            if words and shared.value.languages:
                total = scorer.total(words)
                odds = np.exp((total - total.max()) / len(words) ** 0.5)
                name, score = shared.value.languages[int(total.argmax())], float(1 / odds.sum())
            names.append(name)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return judge


def _held_out() -> Column:
    """One document in five, by its id, on which the model is tested and never trained."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model of the four fifths whose labels it may see."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(documents.where(~_held_out()))
    judged = documents.select("doc_id", _held_out().alias("held_out"), language_of(spark, model)("text").alias("j"))
    return judged.select("doc_id", "held_out", F.col("j.lang").alias("lang_pred"), F.col("j.score").alias("score"))


def in_known_language(documents: DataFrame, model: LanguageModel, languages: list[str] | None = None, least: float = 0.3) -> DataFrame:
    """``documents``, with all their columns, in one of ``languages`` (all that the model knows, if null) with a score of ``least`` or more."""
    judged = documents.select(F.struct("*").alias("row")).withColumn("found", language_of(documents.sparkSession, model)("row.text"))
    wanted = F.col("found.lang").isin(languages if languages is not None else model.languages)
    return judged.where(wanted & (F.col("found.score") >= least)).select("row.*")
