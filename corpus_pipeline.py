"""From raw documents to token ids: the corpus operators in the order a training set needs.

Each stage takes all rows its predecessor kept and returns documents again; the
last two add their place in the mixture and their token ids. ``run`` writes every stage to the session's shared
folder and continues from the written copy, so a stage that fails starts again from
files, not from the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import byte_pairs, near_duplicates, quality_rules, secret_formats, source_mixing
from cadenza.llm.inputs import read_corpus_table, stage_step


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality_rules.keep_good_documents(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_formats.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the place of each document in an order in which all sources progress at equal shares."""
    return source_mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids and sort the documents by their place in the mixture.

    Files are not read back in the order they were written in, so the rows are sorted here
    and keep their place as a column.
    """
    ordered = source_mixing.sort_by_place(docs, docs.columns[-1])
    return byte_pairs.encode_documents(ordered, byte_pairs.vocabulary_path())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_duplicates),
    ("secrets", redact),
    ("source mixture", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_step(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
