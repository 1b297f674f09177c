"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering finds one rule at a time. A rule is a conjunction of
thresholds, such as ``n_symbols / n_words > 0.2 and mean_word <= 9``, that
singles out low-quality texts: it grows by the condition with the highest
gain on two thirds of the rows, and is pruned back to the prefix that holds
best on the last third. Texts that a rule covers leave before the next rule
is sought. The list is then one Spark ``CASE`` expression in the order of the
rules, which people can read and edit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetplan.llm.tables import drawn
from fleetplan.llm.words import WHITE

TRAINING_TEXTS = 20_000
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_digits", "n_lines"]
_SPACE = WHITE.decode()
_UPPER, _DIGITS, _SIGNS, _BLANK = (str.maketrans("", "", x) for x in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", SYMBOLS, _SPACE))


def _count(text: str) -> list[int]:
    words = text.encode().split()  # bytes split at ASCII white space only
    inside = np.zeros(len(words), bool)
    first: dict[tuple[bytes, bytes, bytes], int] = {}
    for i, window in enumerate(zip(words, words[1:], words[2:], strict=False)):
        if (j := first.setdefault(window, i)) != i:
            inside[i : i + 3] = True
            inside[j : j + 3] = True
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    size, letters = len(text), len(text.translate(_BLANK))
    without = [size - len(text.translate(x)) for x in (_SIGNS, _UPPER, _DIGITS)]
    return [len(words), letters, without[0], len(lines) - len(set(lines)), int(inside.sum()), len(set(words)), without[1], without[2], len(lines)]


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts over a whole text; all 0 for a null or empty one.

    ``n_repeat_words`` are the words inside three-word windows that the text
    has twice or more, ``n_dup_lines`` the lines equal to an earlier one.
    """
    found = np.array([_count(text.as_py() or "") for text in texts], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(found[:, i])) for i in range(len(COUNTS))], names=COUNTS)


# What rules may test, by name: each is a Spark expression over the counts.
STATISTICS = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
}


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{STATISTICS[self.statistic]} {'>' if self.above else '<='} {self.threshold:.6g}D"


def _holds(conditions: list[Condition], x: dict[str, np.ndarray], n: int) -> np.ndarray:
    held = np.ones(n, bool)
    for c in conditions:
        held &= (x[c.statistic] > c.threshold) == c.above
    return held


def _best_condition(x: dict[str, np.ndarray], bad: np.ndarray, held: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the highest information gain for the rows still held."""
    total, all_bad = int(held.sum()), int((bad & held).sum())
    best: tuple[float, Condition | None] = (0.0, None)
    for name, column in x.items():
        order = np.argsort(column[held], kind="stable")
        values, hits = column[held][order], np.cumsum(bad[held][order])
        ends = np.flatnonzero(np.diff(values))
        if not len(ends):
            continue
        size = ends + 1
        for above, p, n in ((False, hits[ends], size), (True, all_bad - hits[ends], total - size)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - np.log2(all_bad / total))
            i = int(gain.argmax())
            if gain[i] > best[0] + 1e-9:
                best = float(gain[i]), Condition(name, above, float(f"{(values[ends[i]] + values[ends[i] + 1]) / 2:.6g}"))
    return best


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, least: int = 5, most: int = 4) -> list[list[Condition]]:
    """An ordered list of rules for ``bad`` rows, each of at most ``most`` conditions.

    A rule is kept while at least ``precision`` of the rows that it covers are
    bad and ``least`` bad ones are among them; else the list ends.
    """
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), bool)
    third = np.arange(len(bad)) % 3 == 2
    while (bad & left).sum() >= least:
        rule: list[Condition] = []
        held = left & ~third
        while len(rule) < most and (bad & held).any() and not bad[held].all():
            gain, condition = _best_condition(x, bad, held)
            if condition is None:
                break
            rule.append(condition)
            held &= _holds([condition], x, len(bad))
        scores = []
        for k in range(1, len(rule) + 1):
            seen = left & third & _holds(rule[:k], x, len(bad))
            p, n = int((bad & seen).sum()), int((~bad & seen).sum())
            scores.append((p - n) / max(p + n, 1))
        if not scores:
            break
        rule = rule[: int(np.argmax(scores)) + 1]
        covered = left & _holds(rule, x, len(bad))
        if (bad & covered).sum() < max(least, precision * covered.sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> list[list[Condition]]:
    """Learn from ``documents`` with a non-null ``quality`` in ``labels`` (0 low, 1 good), joined on ``doc_id``.

    At most ``max_texts`` labelled rows are used, drawn by the hash of their
    id. Without labels the list is empty.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn(known, "doc_id", max_texts)), "doc_id").select("doc_id", "quality", text_counts("text").alias("c"))
    rows = rows.select("doc_id", "quality", "c.*").select("doc_id", "quality", *(F.expr(e).cast("double").alias(k) for k, e in STATISTICS.items()))
    found = rows.toPandas().sort_values("doc_id", kind="stable")  # at most max_texts rows of numbers
    return learn_rules({k: found[k].to_numpy() for k in STATISTICS}, found["quality"].to_numpy() == 0)


def broken_rule(rules: list[list[Condition]]) -> Column:
    """The place of the first rule that a text's counts meet, from 1; null if none does."""
    cases = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN {i}" for i, rule in enumerate(rules, 1))
    return F.expr(f"CASE {cases} END") if rules else F.lit(None).cast("int")


def judge_quality(documents: DataFrame, rules: list[list[Condition]], fewest_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Counts and verdict for every row of ``documents`` (``doc_id``, ``text``).

    ``base_failed`` marks texts under ``fewest_words``, or with more than
    ``most_repeated`` percent of their words in repeated windows; of the rest,
    those that meet no rule are ``kept``.
    """
    counted = documents.select("doc_id", text_counts("text").alias("c")).select("doc_id", "c.*")
    counted = counted.withColumn("base_failed", (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    counted = counted.withColumn("rule", broken_rule(rules))
    return counted.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of every document and whether it is fit for training, by rules learned from the labels."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules = fit_rules(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    judged = judge_quality(documents, rules)
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "rule")
