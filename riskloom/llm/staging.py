"""Helpers for staging intermediate DataFrames between operator steps and passing rows to Python workers."""

from collections.abc import Callable, Mapping
from functools import wraps
from threading import get_ident

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from riskloom.session import new_scratch_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
BROADCAST_BYTES = 16 * 1024 * 1024

# Per-thread stack of active ``drops_its_steps`` calls, each with the paths that ``materialize`` wrote during it.
_STAGED_PATHS_BY_THREAD: dict[int, list[list[str]]] = {}


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back, so it survives executor loss.

    Upstream shuffle files are cleaned up immediately, so a chain of steps only needs the disk space of one step.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    _track_staged_path(path)
    return spark.read.schema(df.schema).parquet(path)


def drops_its_steps(function: Callable) -> Callable:
    """Decorate a function so that directories written by ``materialize`` during a call are deleted on return.

    Directories that the result still reads are kept. The result may be a DataFrame or a tuple containing DataFrames.
    """

    @wraps(function)
    def wrapper(*args, **kwargs):
        call_stack = _STAGED_PATHS_BY_THREAD.setdefault(get_ident(), [])
        call_stack.append([])
        try:
            result = function(*args, **kwargs)
        finally:
            staged_paths = call_stack.pop()
        result_dfs = [
            item
            for item in (result if isinstance(result, tuple) else [result])
            if isinstance(item, DataFrame)
        ]
        referenced_dirs = {
            file.split("/")[-2] for df in result_dfs for file in df.inputFiles()
        }
        for path in staged_paths:
            if path.split("/")[-1] in referenced_dirs:
                _track_staged_path(path)
            else:
                spark = SparkSession.active()
                hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
                hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                    hadoop_path, True
                )
        return result

    return wrapper


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits in ``BROADCAST_BYTES``, to avoid a shuffle join."""
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def limit_python_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` to bound the memory usage of text operators."""
    spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose a partition count."""
    return (
        documents.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )


def with_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the fields of a computed struct as columns, replacing any input columns with the same names."""
    packed_df = df.select(F.struct("*").alias("row"), struct.alias("added"))
    return _unpack_columns(
        packed_df, df.columns, {name: col("added")[name] for name in names}
    )


def with_joined_fields(
    documents: DataFrame,
    results_df: DataFrame,
    build_outputs: Callable[[Column], Column],
    *names: str,
) -> DataFrame:
    """Like ``with_fields``, for a struct that ``build_outputs`` computes from the text and the joined ``results_df``.

    ``results_df`` must have at most one row per ``doc_id``, and its columns are null for unmatched documents. The
    columns of ``documents`` are nested in a struct during the join to avoid name collisions.
    """
    joined_df = documents.select("doc_id", F.struct("*").alias("row")).join(
        results_df, "doc_id", "left"
    )
    packed_df = joined_df.select("row", build_outputs(col("row.text")).alias("added"))
    return _unpack_columns(
        packed_df, documents.columns, {name: col("added")[name] for name in names}
    )


def _track_staged_path(path: str) -> None:
    if call_stack := _STAGED_PATHS_BY_THREAD.get(get_ident()):
        call_stack[-1].append(path)


def _unpack_columns(
    packed_df: DataFrame, columns: list[str], new_cols: Mapping[str, Column]
) -> DataFrame:
    input_cols = {
        name: col("row")[name]
        for name in columns
        if name in new_cols or name.lower() not in new_cols
    }
    return packed_df.select(
        [value.alias(name) for name, value in {**input_cols, **new_cols}.items()]
    )
