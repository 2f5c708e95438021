"""Queries that run each corpus operator with its production parameters on the full tables of a data directory.

The results are compact reports with one row per document, page or match, holding counts and digests instead of text.
"""

import os
from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
)

from riskloom.llm.bpe import ByteTokenizer, decode_ids, encode_texts
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.inner_product_search import quantize, top_inner_products
from riskloom.llm.jaccard_join import similarity_classes
from riskloom.llm.language_id import fit_language_identifier, identify_languages
from riskloom.llm.language_model import score_documents
from riskloom.llm.line_dedup import remove_repeated_lines
from riskloom.llm.quality import score_quality
from riskloom.llm.substring_dedup import remove_repeated_substrings
from riskloom.llm.web_archives import read_index, read_records, write_packages
from riskloom.session import new_scratch_path
from riskloom.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 20th embedding, with components quantized to 1/64."""
    embeddings = _read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20, exclude_own_id=True
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    documents = _read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions = identify_languages(
        documents, fit_language_identifier(documents.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        col("lang_score").alias("score"),
        "lang_family",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and classify each document's quality, training without the labels of the 25% marked ``held_out``."""
    scores = score_quality(
        _read_table(spark, sf_dir, "documents"),
        _read_table(spark, sf_dir, "labels").filter(~_in_fold(2, 4)),
    )
    return scores.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", "predicted", "strength"
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, and report each document's removed word count and a digest of the rest."""
    normalized_text = btrim(
        regexp_replace(coalesce("text", lit("")), r"\s\s+|[\t-\r]", " "), lit(" ")
    )
    deduplicated = remove_repeated_substrings(
        _read_table(spark, sf_dir, "documents").select("doc_id", "text"), window=20
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, excluding the 10% marked ``held_out``."""
    scores = score_documents(
        _read_table(spark, sf_dir, "documents"), training=~_in_fold(0, 10)
    )
    return scores.withColumn("training", ~col("training")).withColumnRenamed(
        "training", "held_out"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages to the shared scratch directory, then read the packages back and report each record."""
    archive_dir = new_scratch_path(spark, "packages")
    write_packages(
        _read_table(spark, sf_dir, "pages"),
        archive_dir,
        datetime.now(UTC),
        min_revisit_bytes=0,
    )
    records = read_records(read_index(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines, and report each document's removed line count and a digest of the rest."""
    deduplicated = remove_repeated_lines(
        _read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_lines_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap 10-word benchmark passages, and which items they match."""
    documents = _read_table(spark, sf_dir, "documents").select("doc_id", "text")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        documents, _read_table(spark, sf_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip every document through the tokenizer, and report digests of the token ids and the decoded text."""
    tokenizer = corpus_tokenizer()
    encoded = encode_texts(_read_table(spark, sf_dir, "documents"), tokenizer).select(
        "doc_id", "ids"
    )
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a Jaccard threshold of 0.8 on 5-word shingles."""
    documents = _read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return similarity_classes(documents, shingle_words=5, threshold=0.8).drop("text")


def corpus_tokenizer(tokenizer_dir: str | None = None) -> ByteTokenizer:
    """Load the corpus's byte-level tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def brute_force_sql(name: str) -> str:
    """Return the brute-force DuckDB SQL equivalent of the query function ``name``, intended for small tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold
