"""Readers for input tables, each stored in a data directory as a file or subdirectory named ``NAME.parquet``."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import StudyError
from riskloom.sources.schemas import TABLES

BYTES_PER_BATCH = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    if not isinstance(data_dir, str | PathLike):
        raise StudyError(
            f"This needs the files of {name} in a data folder; a store will not do."
        )
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from older files are read as null.

    ``data_dir`` may also be a ``Store``, so that any analysis can run on a study's own results.
    """
    if not isinstance(data_dir, str | PathLike):
        return data_dir.read(name)
    return spark.read.schema(TABLES[name].ddl).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream. A backlog is processed in micro-batches of about ``bytes_per_batch``."""
    # The file stream source accepts a directory or glob, but not a single file. The braces make either path a glob.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(TABLES[name].ddl)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )
