"""Corpus preprocessing stages, from raw documents to token ids, and the job that runs them in order.

Every stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve
the input columns. Null, empty, very long and duplicate rows are handled as defined by the stage's operator, extra
columns pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, struct, when

from riskloom.llm.bpe import encode_texts
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.language_id import LETTER, fit_language_identifier, identify_languages
from riskloom.llm.line_dedup import remove_repeated_lines
from riskloom.llm.queries import corpus_tokenizer
from riskloom.llm.staging import drops_its_steps, materialize
from riskloom.sources.tables import table_path

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language score is below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own ``lang`` labels, and a null ``lang`` is filled with the prediction. If no
    document is labelled, only those without letters are dropped.
    """
    model = fit_language_identifier(docs)
    if not model.within:
        return docs.filter(col("text").rlike(LETTER))
    identified_df = identify_languages(_pack_columns(docs), model).filter(
        col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_columns(
        identified_df, docs, lang=coalesce("document.lang", "lang_pred")
    )


def remove_repeated_runs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence; update ``n_chars`` and drop documents this leaves blank."""
    has_removed_lines = col("n_lines_removed") > 0
    deduped_df = remove_repeated_lines(_pack_columns(docs)).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    n_chars = when(has_removed_lines, length("text")).otherwise(col("document.n_chars"))
    return _unpack_columns(deduped_df, docs, text=col("text"), n_chars=n_chars)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, spark.read.parquet(table_path(sf_dir, "benchmark")), window=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ``ids`` and token count ``n_tokens``, overwriting any columns with those names."""
    return encode_texts(docs, corpus_tokenizer()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_runs),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


@drops_its_steps
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared staging directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing non-text columns into a struct so operators cannot overwrite them."""
    passthrough_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", struct(*passthrough_cols).alias("document"))


def _unpack_columns(packed_df: DataFrame, docs: DataFrame, **overrides) -> DataFrame:
    columns = {"text": col("text"), **overrides}
    return packed_df.select(
        [columns.get(name, col("document")[name]).alias(name) for name in docs.columns]
    )
