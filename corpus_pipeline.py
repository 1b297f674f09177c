"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one reads it, so that a failed run loses one stage at
most. The last stage returns the mix: the documents' columns, cut into the
parts in which they are trained on, with ``slot`` and ``start`` as their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.llm.decontamination import without_benchmark_passages
from fleetplan.llm.language import fit_languages, in_known_language
from fleetplan.llm.mixing import mixed_texts, rotating_weights
from fleetplan.llm.near_duplicates import without_near_duplicates
from fleetplan.llm.personal_data import fit_spans, redacted
from fleetplan.llm.tables import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; texts without a word go."""
    return in_known_language(docs, fit_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redacted(docs, fit_spans(docs)).withColumn("n_chars", F.length("text").cast("long"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixed_texts(docs, rotating_weights(docs))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", unseen_benchmark),
    ("personal data", no_personal_data),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the ``documents`` in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
