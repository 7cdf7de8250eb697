"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return complete input
rows, so extra columns pass through unchanged regardless of name. Null text is treated as empty,
text length is unlimited, and empty input gives empty output. Every result is written as Parquet
before the next stage reads it, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import queries
from ordermill.llm.block_naming import drop_exact_duplicates
from ordermill.llm.language import filter_known_languages
from ordermill.llm.mixing import mix
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.scratch import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages labelled in ``lang``."""
    return filter_known_languages(docs, queries.language_model(docs))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id, even if that row repeats."""
    return drop_exact_duplicates(docs)


def keep_dissimilar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights. Each row appears up to three times and keeps its id."""
    return mix(docs, queries.SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all chunks of all rows, including duplicates, into 2048-token sequences."""
    return queries.packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_dissimilar_texts),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous)
    return docs
