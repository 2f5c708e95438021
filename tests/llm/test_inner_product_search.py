import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.llm import inner_product_search
from riskloom.llm.inner_product_search import quantize, top_inner_products
from riskloom.operators.small_tables import local_table
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows):
    return local_table(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        ranked = sorted(
            (-int(matrix[query_id] @ row), vec_id)
            for vec_id, row in enumerate(matrix)
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("shape", ["skewed lengths", "many ties", "huge values"])
def test_blocked_search_with_pruning_matches_brute_force(spark, monkeypatch, shape):
    monkeypatch.setattr(inner_product_search, "STRIP_QUERIES", 6)
    rng = np.random.default_rng(1)
    matrix = {
        "skewed lengths": rng.normal(size=(600, 8))
        * np.geomspace(40, 1, 8)
        * rng.lognormal(size=(600, 1)),
        "many ties": rng.integers(-1, 2, (600, 8)) * (np.arange(8) < 3),
        "huge values": 2**29 + rng.integers(-2, 3, (600, 8)),
    }[shape].astype(np.int64)
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        7,
        exclude_own_id=True,
        block_components=8 * 90,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        matrix, range(0, 600, 10), 7
    )


def test_search_handles_edge_cases(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [-3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [2**40, 0]),
    ]
    df = with_conflicting_columns(
        make_vectors_df(spark, rows), "length", "block", "score", "rank"
    )
    result_df = top_inner_products(df.filter("vec_id IN (1, 4, 5)"), df, 20)
    assert sorted(result_df.collect()) == [(1, 1, 1, 5), (1, 2, 3, 0), (1, 3, 2, -6)]
    assert (
        top_inner_products(df, df.limit(0), 3).count()
        == top_inner_products(df.limit(0), df, 3).count()
        == 0
    )


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.5, -0.001, None, float("nan"), float("inf"), 1e30]
    df = local_table(spark, [(values,)], "embedding array<float>")
    assert df.select(quantize(col("embedding"), 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]
