import pytest

from riskloom.cli import COMMAND_OPTIONS, main
from riskloom.sources.store import Store
from tests.builders import as_line, random_patients, collect_sorted_rows


@pytest.mark.parametrize("command", COMMAND_OPTIONS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and f"riskloom {command}" in capsys.readouterr().out


def test_load_clean_and_train_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "inbox" / "north").mkdir(parents=True)
    (tmp_path / "inbox" / "north" / "a.data").write_text(
        "\n".join(map(as_line, random_patients(20)))
    )
    store_args = ["--store", str(tmp_path / "store")]
    assert main(["load", *store_args, "--files", str(tmp_path / "inbox")]) == 0
    assert main(["clean", *store_args, "--expected-rows", "20", "--strict"]) == 0
    assert (
        main(
            [
                "train",
                *store_args,
                "--models",
                "dummy",
                "--folds",
                "2",
                "--seed",
                "7",
                "--code-version",
                "abc",
            ]
        )
        == 0
    )
    cohort_df, runs_df = Store(spark, tmp_path / "store").read_all(
        "patient_records", "model_runs"
    )
    assert collect_sorted_rows(cohort_df, "site_code") == [("north",)] * 20
    assert collect_sorted_rows(
        runs_df, "model_type", "cv_folds", "random_seed", "git_sha"
    ) == [("dummy", 2, 7, "abc")]
    assert "checks_written" in capsys.readouterr().out


def test_query_saves_result_as_parquet(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "class_distribution",
                "--data",
                odd_dir,
                "--save",
                str(tmp_path / "classes"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "classes")).count() == 2


def test_failed_job_reports_error_on_stderr(spark, tmp_path, capsys):
    assert (
        main(
            [
                "report",
                "--store",
                str(tmp_path / "store"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "history is empty" in capsys.readouterr().err


def test_maintenance_and_reporting_commands_run_on_imported_tables(
    spark, odd_dir, tmp_path, capsys
):
    def run_command(command, *options) -> str:
        assert main([command, *options, "--store", str(tmp_path / "store")]) == 0
        return capsys.readouterr().out

    data_args = ["--data", odd_dir]
    run_command(
        "adopt",
        *data_args,
        "--tables",
        "patient_records",
        "model_runs",
        "model_predictions",
        "patient_attributions",
    )
    assert "inserted" in run_command("merge", "--delivery", odd_dir)
    assert "model_run_id" in run_command("replace", *data_args)
    assert "was_filled" in run_command("migrate")
    assert "rows_deleted" in run_command(
        "withdraw", "--site", "site_001", "--runs-before", "2024-07-01"
    )
    assert "num__age" in run_command("fit")
    assert "predicted_probability" in run_command("score", *data_args)
    assert "is_best" in run_command(
        "evaluate", "--output", str(tmp_path / "evaluation")
    )
    assert "mean_value" in run_command(
        "profile",
        "--output",
        str(tmp_path / "profile"),
        "--sex",
        "male",
        "--ages",
        "40",
        "60",
    )
    run_command("stream", "importance", *data_args)
    assert "rank_position" in run_command("show", "live_importance")
    assert "/patient_records/" in run_command("unused")
