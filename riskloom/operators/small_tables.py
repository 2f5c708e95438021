"""Size-checked helpers for collecting and broadcasting small tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 10_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_PUSHDOWN_KEYS = 500


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows as a local relation whose size is known to the optimizer."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model. Raises instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows:,} {description}, but there are more."
        )
    return rows


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large fact table to a dimension table that is expected to be small.

    A dimension within the size limits is broadcast, and for inner and semi joins its keys are pushed down as a filter
    to skip files and row groups that cannot match. A larger dimension falls back to a regular shuffle join.
    """
    arrow_table = dimension_df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return fact_df.join(dimension_df, list(keys), how)
    if how in ("inner", "left_semi"):
        for key in keys:
            key_values = arrow_table[key].unique().drop_null().to_pylist()
            if len(key_values) <= MAX_PUSHDOWN_KEYS:
                fact_df = fact_df.where(col(key).isin(key_values))
    return fact_df.join(
        broadcast(
            fact_df.sparkSession.createDataFrame(arrow_table, dimension_df.schema)
        ),
        list(keys),
        how,
    )
