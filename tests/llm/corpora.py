"""Builders for small test corpora. All texts are synthetic, mostly generated from random syllables."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.operators.small_tables import local_table

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "added",
    "positions",
    "removed",
    "hit",
    "items",
    "root",
    "links",
    "key",
    "address",
    "a.b",
)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, num_partitions: int = 3
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return local_table(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def words(count: int, seed: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count: int, seed: int, vocabulary: int = 100_000) -> str:
    return " ".join(words(count, seed, vocabulary))


def random_text_from_syllables(syllables: str, count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))


def fetch_sql_rows(sql: str, data_dir: Path) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark", "labels", "pages"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return sorted(connection.sql(sql).fetchall())
