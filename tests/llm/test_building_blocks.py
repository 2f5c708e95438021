import random
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from riskloom.llm import staging
from riskloom.llm.arrays import bind, winnow
from riskloom.llm.components import connected_components
from riskloom.llm.parcels import PACKET_SCHEMA, ShuffleRouter, compress, decompress
from riskloom.llm.words import Words, mix, text_slices
from riskloom.operators.small_tables import local_table


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x1f\xa0", max_size=40), max_size=6)
)
def test_word_counts_and_hashes_match_bytes_split(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    flat_words = [word for text in expected for word in text]
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_slices_respect_limits_without_splitting_texts():
    texts = pa.array(["aaaa", "bb", None, "c" * 20, "d", "e", "f", "g"])
    assert [(rows.start, rows.stop) for rows in text_slices(texts, 6, 3)] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2**64 - 1), st.integers(-(2**63), 2**63 - 1), st.booleans()
        )
    ),
    st.booleans(),
)
def test_column_compression_round_trips(rows, sort_rows):
    dtype = np.dtype([("key", "<u8"), ("number", "<i8"), ("flag", "?")])
    records = np.array(sorted(rows) if sort_rows else rows, dtype)
    actual = decompress(
        dtype, [compress(dtype, records[:2]), compress(dtype, records[2:])]
    )
    assert (
        list(zip(*(column.tolist() for column in actual.values()))) == records.tolist()
    )


@pytest.mark.parametrize("fan_out", [3, 4096], ids=["three hops", "one hop"])
def test_shuffle_routes_each_record_to_its_address_exactly_once(spark, fan_out):
    router = ShuffleRouter([("number", "<u8")], addresses=20, fan_out=fan_out)

    def pack_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy().astype(np.uint64)
            packets = router.pack(router.address_of(mix(numbers)), {"number": numbers})
            yield from packets.slice(0, fan_out).to_batches()

    def unpack_packets(packets):
        numbers = router.unpack(packets)["number"].astype(np.int64)
        return pa.table(
            {
                "number": numbers,
                "address": np.full(len(numbers), packets["address"][0].as_py()),
            }
        )

    grouped_packets = router.deliver(
        spark.range(2000).mapInArrow(pack_batches, PACKET_SCHEMA)
    ).groupBy("address")
    actual = sorted(
        grouped_packets.applyInArrow(
            unpack_packets, "number bigint, address bigint"
        ).collect()
    )
    assert actual == list(
        enumerate(router.address_of(mix(np.arange(2000, dtype=np.uint64))))
    )


def test_winnowing_covers_every_window_at_expected_density(spark):
    items = [random.Random(seed).randrange(1000) for seed in range(3000)]
    df = local_table(spark, [(items,)], "items array<int>")
    selected = df.select(
        bind(col("items"), lambda items_col: winnow(items_col, 5, 10))
    ).first()[0]
    assert all(
        any(start <= position <= start + 5 for position in selected)
        for start in range(len(items) - 9)
    )
    assert len(selected) == pytest.approx(len(items) * 2 / 7, rel=0.1)


def test_connected_components_handles_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(-3, 30)),
        (70, 70),
        (71, None),
    ]
    actual = dict(
        connected_components(local_table(spark, edges, "x bigint, y bigint")).collect()
    )
    assert actual == {
        **dict.fromkeys(range(101, 140), 100),
        **dict.fromkeys([*range(-2, 30), 50], -3),
    }


def test_broadcasts_only_within_size_threshold(spark):
    df = spark.range(10)
    assert staging.broadcast_if_small(df, lit(staging.BROADCAST_BYTES)) is df
    assert staging.broadcast_if_small(df, lit(8)) is not df


def test_cleanup_removes_only_unreferenced_intermediates_in_scope(spark):
    staging_dirs = {}

    def materialize_step(name, df):
        staged_df = staging.materialize(df)
        staging_dirs[name] = Path(urlsplit(staged_df.inputFiles()[0]).path).parent
        return staged_df

    @staging.drops_its_steps
    def inner(df):
        return materialize_step("inner result", materialize_step("inner step", df)), 1

    @staging.drops_its_steps
    def outer(df):
        return materialize_step("outer result", inner(df)[0]).filter("id > 0")

    assert outer(materialize_step("input", spark.range(3))).count() == 2
    assert [name for name, path in staging_dirs.items() if path.exists()] == [
        "input",
        "outer result",
    ]


def test_materialize_restores_session_config(spark):
    original_value = spark.conf.get(staging.SHUFFLE_CLEANUP_SETTING)
    assert staging.materialize(spark.range(5).distinct()).count() == 5
    assert spark.conf.get(staging.SHUFFLE_CLEANUP_SETTING) == original_value
