"""Queries that run each corpus operator with production settings on the full ``source`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import warc
from ordermill.llm.block_naming import group_exact_duplicates
from ordermill.llm.documents import is_held_out, text_or_empty
from ordermill.llm.language import LanguageModel, fit_language_model
from ordermill.llm.main_text import extract_main_text
from ordermill.llm.mixing import cyclic_weights, plan_mix
from ordermill.llm.packing import pack_documents
from ordermill.llm.simhash import group_near_duplicates
from ordermill.llm.token_files import read_documents, write_token_files
from ordermill.llm.tokens import Vocabulary
from ordermill.llm.top_k import VectorIndex, quantise
from ordermill.llm.toxicity import fit_toxicity_model
from ordermill.scratch import materialize, scratch_path
from ordermill.sources import files
from ordermill.sources.locations import open_store

SOURCE_WEIGHTS = cyclic_weights((1, 2, 3))
TOXICITY_THRESHOLD = 0.7

_TOKENIZER_FILE = "word_bpe_49k.json"
_FILE_END_ID, _PACKING_END_ID = 2, 1
_QUERY_STRIDE, _NEIGHBOURS = 50, 5


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the pages to seekable WARC archives in ``output`` and list the archived pages."""
    staging_path = scratch_path(spark, "streams")
    output = output or scratch_path(spark, "archives")
    warc.normalise_archives(
        warc.write_archives(read(spark, source, "pages"), staging_path), output
    )
    files.remove_managed_folder(spark, staging_path)
    return warc.describe_pages(warc.read_records(spark, output))


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    articles = read(spark, source, "pages").select(
        "page_id", "url", extract_main_text(spark).alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read(spark, source, "documents")
    prediction = language_model(documents).identify(spark).alias("found")
    classified = documents.select("doc_id", is_held_out().alias("held_out"), prediction)
    return classified.select("doc_id", "held_out", "found.*")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out documents.

    The labels provide the positive examples and the class prior; no text is used as a negative.
    Duplicate texts count once in both, and a text is positive if any duplicate is labelled toxic.
    """
    documents = read(spark, source, "documents").select("doc_id", "text")
    labels = read(spark, source, "labels").filter(~is_held_out())
    is_toxic = F.col("toxic") == 1
    training = documents.filter(~is_held_out())
    text_hashes = training.select("doc_id", F.xxhash64(text_or_empty()).alias("hash"))
    text_labels = (
        text_hashes.join(labels, "doc_id")
        .groupBy("hash")
        .agg(F.max(is_toxic).alias("toxic"))
    )
    [prior] = text_labels.agg(F.zeroifnull(F.avg(F.col("toxic").cast("int")))).first()
    positive_ids = materialize(labels.filter(is_toxic).select("doc_id"), "confirmed")
    model = fit_toxicity_model(
        training.join(positive_ids, "doc_id", "left_semi"), training, prior
    )
    score = model.score(spark).alias("score")
    scored = documents.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words to sample from each document, with source weights cycling 1, 2, 3."""
    return plan_mix(read(spark, source, "documents"), SOURCE_WEIGHTS).drop("key")


def stored_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write token ids to ``output`` and return a checksum of each document's stored ids."""
    output = output or scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(_TOKENIZER_FILE, _FILE_END_ID)
    write_token_files(read(spark, source, "documents"), output, vocabulary)
    return _with_checksums(read_documents(spark, output))


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return group_exact_duplicates(read(spark, source, "documents"), digest).drop("key")


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_plan(read(spark, source, "documents"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top five neighbours by inner product of every fiftieth embedding, excluding itself."""
    vectors = quantise(read(spark, source, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % _QUERY_STRIDE == 0)
    return VectorIndex.build(vectors).search(queries, _NEIGHBOURS)


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    groups = group_near_duplicates(read(spark, source, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return open_store(spark, source).read(table)


def language_model(documents: DataFrame) -> LanguageModel:
    """Fit a language identification model on the labelled documents that are not held out."""
    return fit_language_model(documents.filter(~is_held_out()))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Pack the documents into sequences, replacing each chunk's token ids with a checksum."""
    vocabulary = Vocabulary.load(_TOKENIZER_FILE, _PACKING_END_ID)
    return pack_documents(documents, vocabulary, condense=_with_checksums)


def _with_checksums(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
