import gzip
import shutil
from types import SimpleNamespace

import pytest

from riskloom.errors import ConflictError, IntegrityError
from riskloom.session import ensure_checkpoint_dir
from riskloom.sources.deliveries import read_delivery
from riskloom.sources.store import Store
from tests.builders import collect_sorted_rows, save, table


def test_unwritten_table_is_empty(store):
    assert store.read("model_runs").count() == 0


def test_store_can_be_moved(spark, store, tmp_path):
    with store.commit() as commit:
        commit.replace("model_runs", table(spark, "model_runs", [{}]))
    moved_store = Store(spark, (tmp_path / "store").rename(tmp_path / "other place"))
    assert (
        moved_store.read("model_runs").count() == 1
        and moved_store.unused_folders() == []
    )


def test_failed_commit_leaves_store_unchanged(spark, store):
    with store.commit() as commit:
        commit.replace("model_runs", table(spark, "model_runs", [{}]))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.replace("model_runs", table(spark, "model_runs", [{}, {}]))
        commit.replace("patient_records", table(spark, "patient_records", [{}]))
        commit.mark("finished", True)
        raise KeyboardInterrupt
    reopened_store = Store(spark, store.root)
    assert [
        df.count() for df in reopened_store.read_all("model_runs", "patient_records")
    ] == [1, 0]
    assert reopened_store.marked("finished") is None


def test_partition_overwrite_leaves_other_files_untouched(spark, tmp_path):
    table_name = "patient_attributions"
    save(
        spark,
        tmp_path,
        table_name,
        [{"model_run_id": run_id, "feature_value": "old"} for run_id in (1, 2, 3)],
    )
    (external_file,) = (tmp_path / f"{table_name}.parquet").iterdir()
    original_bytes = external_file.read_bytes()
    store = Store(spark, tmp_path / "store")
    with store.commit() as commit:
        commit.adopt(table_name, str(external_file))
    for value in ("newer", "newest"):
        with store.commit() as commit:
            commit.replace_slices(
                table_name,
                table(spark, table_name, [{"model_run_id": 2, "feature_value": value}]),
                [2, 3],
            )
    assert collect_sorted_rows(
        store.read(table_name), "model_run_id", "feature_value"
    ) == [(1, "old"), (2, "newest")]
    assert external_file.read_bytes() == original_bytes


@pytest.mark.parametrize(
    ("name", "rows", "complaint"),
    [
        (
            "patient_records",
            [{"patient_id": 1}, {"patient_id": 1}],
            r"unique on patient_records\(patient_id\)",
        ),
        ("patient_records", [{"age": None}], r"not_null on patient_records\(age\)"),
        (
            "patient_records",
            [{"sex": "Male"}],
            r"allowed_label on patient_records\(sex\)",
        ),
        ("patient_attributions", [{}], "link from patient_attributions to model_runs"),
    ],
)
def test_commit_rejects_constraint_violations(spark, store, name, rows, complaint):
    with pytest.raises(IntegrityError, match=complaint), store.commit() as commit:
        commit.append(name, table(spark, name, rows))
    assert store.read(name).count() == 0


def test_concurrent_commits_conflict_only_on_shared_table(spark, store):
    store.validate = False
    with store.commit() as outer_commit:
        outer_commit.append("model_runs", table(spark, "model_runs", [{}]))
        with store.commit() as inner_commit:
            inner_commit.append("raw_records", table(spark, "raw_records", [{}]))
    with pytest.raises(
        ConflictError, match="model_runs"
    ), store.commit() as outer_commit:
        outer_commit.append(
            "raw_records",
            table(spark, "raw_records", [{}] * outer_commit.read("model_runs").count()),
        )
        with store.commit() as inner_commit:
            inner_commit.append("model_runs", table(spark, "model_runs", [{}]))
    assert [df.count() for df in store.read_all("model_runs", "raw_records")] == [2, 1]


def test_store_is_readable_after_deleting_unreferenced_directories(spark, tmp_path):
    store = Store(spark, tmp_path)
    table_name = "patient_attributions"
    for run_ids in ([1, 2], [2], [2]):
        with store.commit() as commit:
            commit.replace_slices(
                table_name,
                table(
                    spark, table_name, [{"model_run_id": run_id} for run_id in run_ids]
                ),
                run_ids,
            )
            commit.replace("model_runs", table(spark, "model_runs", [{}]))
    assert len(store.unused_folders()) == 4
    for directory in store.unused_folders():
        shutil.rmtree(directory.removeprefix("file:"))
    assert [df.count() for df in store.read_all(table_name, "model_runs")] == [2, 1]


def test_read_delivery_preserves_line_numbers_across_file_splits(
    spark, spark_settings, tmp_path
):
    spark_settings({"spark.sql.files.maxPartitionBytes": "200"})
    input_dir = tmp_path / "in box"
    (input_dir / "site ä+1").mkdir(parents=True)
    (input_dir / "site ä+1" / "100%.data").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 301))
    )
    (input_dir / "loose.gz").write_bytes(gzip.compress(b"a\r\n\r\nc"))
    assert collect_sorted_rows(
        read_delivery(spark, str(input_dir)),
        "file_name",
        "site_code",
        "line_no",
        "line_text",
    ) == [
        *[
            ("loose.gz", "unknown", line_no, text)
            for line_no, text in enumerate(["a", "", "c"], start=1)
        ],
        *[
            ("site ä+1/100%.data", "site ä+1", line_no, str(line_no))
            for line_no in range(1, 301)
        ],
    ]


def fake_cluster_session(conf):
    """Return a minimal stub of a cluster SparkSession that records setCheckpointDir calls."""
    context = SimpleNamespace(master="yarn", chosen=[], getCheckpointDir=lambda: None)
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        [ensure_checkpoint_dir(session)]
        == session.sparkContext.chosen
        == ["hdfs:///shared"]
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(fake_cluster_session({}))
