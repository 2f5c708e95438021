"""Check that streams produce the same tables regardless of batching, arrival order or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.cli import STREAMS
from riskloom.sources.files import HadoopDirectory
from riskloom.sources.store import Store
from riskloom.sources.tables import read_tables, stream_table
from riskloom.streaming.intake import stream_clean_records
from riskloom.streaming.serving import stream_latest_predictions
from tests.builders import collect_sorted_rows, save, table


def collect_store_tables(store: Store) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(store.read(name)) for name in store.snapshot().parts
    }


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_batching_order_or_post_commit_crash(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    start_stream, source_table, static_tables = STREAMS[name]

    def run_stream(data_dir, store):
        stream_df = stream_table(spark, str(data_dir), source_table)
        start_stream(
            stream_df, *read_tables(spark, odd_dir, *static_tables), store
        ).awaitTermination()

    baseline_store = Store(spark, tmp_path / "at_once")
    incremental_store = Store(spark, tmp_path / "in_steps")
    run_stream(odd_dir, baseline_store)

    rows = pq.read_table(Path(odd_dir, f"{source_table}.parquet"))
    input_dir = tmp_path / f"{source_table}.parquet"
    input_dir.mkdir()
    pq.write_table(rows.slice(len(rows) // 2), input_dir / "newer.parquet")
    original_create_text = HadoopDirectory.create_text

    def commit_then_crash(directory, file_name, text):
        original_create_text(directory, file_name, text)
        if incremental_store.snapshot().parts:
            raise OSError("The machine went down")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went down"
    ):
        patch.setattr(HadoopDirectory, "create_text", commit_then_crash)
        run_stream(tmp_path, incremental_store)
    pq.write_table(rows.slice(0, len(rows) // 2), input_dir / "late.parquet")
    run_stream(tmp_path, incremental_store)
    assert (
        collect_store_tables(incremental_store)
        == collect_store_tables(baseline_store)
        != {}
    )


def test_restart_reuses_initial_imputation_values(spark, store, tmp_path):
    for patient_id, ca_fill_value in ((1, 2), (2, 3)):
        save(spark, tmp_path, "raw_records", [{"patient_id": patient_id, "ca": "?"}])
        cohort_df = table(
            spark,
            "patient_records",
            [{"ca": ca_fill_value}, {"ca": 0, "ca_was_imputed": 1}],
        )
        stream_clean_records(
            stream_table(spark, str(tmp_path), "raw_records"), cohort_df, store
        ).awaitTermination()
    assert collect_sorted_rows(
        store.read("cleaned_arrivals"), "patient_id", "ca", "ca_was_imputed"
    ) == [(1, 2, 1), (2, 2, 1)]


def test_latest_predictions_use_highest_registered_run_regardless_of_batch_order(
    spark, store, tmp_path
):
    runs_df = table(spark, "model_runs", [{}, {}])
    for run_id, patient_ids in ((2, [100_000]), (1, [1, 100_000]), (3, [1])):
        rows = [
            {
                "model_run_id": run_id,
                "patient_id": patient_id,
                "predicted_probability": 0,
            }
            for patient_id in patient_ids
        ]
        save(spark, tmp_path, "model_predictions", rows)
        stream_df = stream_table(spark, str(tmp_path), "model_predictions")
        stream_latest_predictions(stream_df, runs_df, store).awaitTermination()
    assert collect_sorted_rows(
        store.read("latest_predictions"), "patient_id", "model_run_id"
    ) == [(1, 1), (100_000, 2)]


def test_sparse_upserts_have_bounded_write_amplification_and_part_count(
    spark, tmp_path
):
    store = Store(spark, tmp_path / "store")
    n_rows = 400_000
    n_batches = 24
    runs_df = table(spark, "model_runs", [{}, {}])

    def run_stream_and_get_store_size() -> int:
        stream_df = stream_table(
            spark, str(tmp_path), "model_predictions", bytes_per_batch=1
        )
        stream_latest_predictions(stream_df, runs_df, store).awaitTermination()
        return sum(
            path.stat().st_size for path in (tmp_path / "store").rglob("*.parquet")
        )

    spark.range(n_rows, numPartitions=1).selectExpr(
        *(
            "id AS prediction_id",
            "1L AS model_run_id",
            "id * 50 AS patient_id",
            "1 AS fold",
            "0 AS predicted_class",
        ),
        *(
            "CAST(rand(1) AS DECIMAL(7, 6)) AS predicted_probability",
            "0 AS true_label",
            "now() AS created_at",
        ),
    ).write.parquet(str(tmp_path / "model_predictions.parquet"))
    initial_bytes, (first_part,) = (
        run_stream_and_get_store_size(),
        store.snapshot().parts["latest_predictions"],
    )
    for batch in range(n_batches):
        patient_ids = range(50 * batch, 50 * n_rows, 50 * n_rows // 100)
        rows = [
            {"model_run_id": 2, "patient_id": patient_id, "predicted_probability": 1}
            for patient_id in patient_ids
        ]
        save(spark, tmp_path, "model_predictions", rows)

    assert run_stream_and_get_store_size() - initial_bytes < initial_bytes / 20
    parts = store.snapshot().parts["latest_predictions"]
    assert (
        parts[0] == first_part
        and len(parts) <= 7
        and store.marked("stream/latest_predictions") == n_batches
    )
    counts_by_run_df = store.read("latest_predictions").groupBy("model_run_id").count()
    assert collect_sorted_rows(counts_by_run_df) == [
        (1, n_rows - 100 * n_batches),
        (2, 100 * n_batches),
    ]


def test_compacting_appended_batches_preserves_all_rows(spark, store):
    for patient_id in range(9):
        with store.commit() as commit:
            commit.append_batch(
                "cleaned_arrivals",
                table(spark, "patient_records", [{"patient_id": patient_id}]),
            )
    assert collect_sorted_rows(store.read("cleaned_arrivals"), "patient_id") == [
        (patient_id,) for patient_id in range(9)
    ]
    assert len(store.snapshot().parts["cleaned_arrivals"]) < 4
