"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from riskloom.dictionary import CODE_LABELS, FOLD_COUNT, SEED
from riskloom.errors import StudyError
from riskloom.jobs import (
    attributions,
    clean,
    evaluate,
    explain,
    export,
    load,
    profile,
    report,
    serve,
    study,
    withdraw,
)
from riskloom.jobs.analyse import analyse_extracts
from riskloom.jobs.cohort_page import CohortFilter, publish_cohort_pages
from riskloom.jobs.lookup import (
    look_up_patient,
    list_explained_patients,
    publish_glossary,
)
from riskloom.jobs.reload import reload_delivery
from riskloom.jobs.train import Training, train_models
from riskloom.jobs.validate import validate_on_delivery
from riskloom.learning.boosting import GradientBoosting
from riskloom.learning.forest import RandomForest
from riskloom.learning.lineup import EXPLAINABLE_MODELS, study_lineup
from riskloom.plans.cohort import filter_cohort
from riskloom.plans.drill_down import ANY_OUTCOME, OUTCOME_FILTERS
from riskloom.plans.quality import EXPECTED_ROWS
from riskloom.queries.catalog import all_queries
from riskloom.session import build_session, new_scratch_path
from riskloom.sources.deliveries import read_delivery
from riskloom.sources.schemas import STUDY_TABLES, TABLES
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table, stream_table, table_path
from riskloom.streaming import intake, monitoring, serving

# Stream name -> (start function, streaming source table, static input tables).
STREAMS = {
    "load-lines": (intake.stream_load_lines, "source_lines", []),
    "clean-records": (intake.stream_clean_records, "raw_records", ["patient_records"]),
    "quality-counters": (monitoring.stream_quality_counters, "raw_records", []),
    "run-metrics": (monitoring.stream_run_metrics, "model_predictions", ["model_runs"]),
    "importance": (monitoring.stream_importance, "patient_attributions", []),
    "score-patients": (
        serving.stream_score_patients,
        "incoming_patients",
        ["linear_terms"],
    ),
    "latest-predictions": (
        serving.stream_latest_predictions,
        "model_predictions",
        ["model_runs"],
    ),
}


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


OPTIONS = {
    "--store": {"required": True, "help": "folder of the study's tables"},
    "--output": {"required": True, "help": "folder in which releases are published"},
    "--data": {"required": True, "help": "folder of input tables, each NAME.parquet"},
    "--lines": {"help": "folder that holds source_lines.parquet"},
    "--files": {"help": "folder of delivered headerless files, instead of --lines"},
    "--delivery": {
        "help": "folder that holds raw_records.parquet; by default the store's raw table is used"
    },
    "--run-time": {
        "type": utc_time,
        "help": "stamp of the stored rows, by default now; repeat it to retry a job",
    },
    "--expected-rows": {
        "type": int,
        "default": EXPECTED_ROWS,
        "help": "size that the sites announced",
    },
    "--strict": {"action": "store_true", "help": "fail if any record is rejected"},
    "--sex": {"nargs": "+", "choices": list(CODE_LABELS["sex"].values())},
    "--pain": {"nargs": "+", "choices": list(CODE_LABELS["cp"].values())},
    "--ages": {"nargs": 2, "type": int, "metavar": ("FROM", "TO")},
    "--seed": {"type": int, "default": SEED},
    "--folds": {"type": int, "default": FOLD_COUNT},
    "--forest-depth": {
        "type": int,
        "default": RandomForest.max_depth,
        "help": "most splits on a path; 0 for no limit",
    },
    "--boosting-depth": {
        "type": int,
        "default": GradientBoosting.max_depth,
        "help": "most splits on a path",
    },
    "--extracts": {"help": "folder into which the dashboard's extracts were exported"},
    "--model": {"required": True, "help": "model type whose latest run is used"},
    "--outcome": {"choices": OUTCOME_FILTERS, "default": ANY_OUTCOME},
    "--id": {"type": int, "help": "patient to show; by default the first who matches"},
    "--code-version": {"help": "commit to record with each run"},
    "--models": {
        "nargs": "+",
        "choices": list(study_lineup()),
        "help": "by default all six",
    },
    "--explain": {
        "nargs": "+",
        "choices": EXPLAINABLE_MODELS,
        "default": explain.EXPLAINED_MODELS,
    },
    "--stage": {"choices": study.STAGES, "help": "run only this stage"},
    "--site": {"help": "site whose patients are withdrawn"},
    "--runs-before": {"type": utc_time, "help": "retire the runs that started earlier"},
    "--tables": {"nargs": "+", "required": True, "choices": list(STUDY_TABLES)},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; by default stop when caught up"
    },
    "--save": {
        "help": "new folder for the whole result as Parquet; by default its first rows are shown"
    },
    "query": {
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": list(STREAMS)},
    "table": {
        "choices": list(TABLES),
        "metavar": "TABLE",
        "help": "one of: %(choices)s",
    },
}
TRAINING_OPTIONS = [
    "--run-time",
    "--seed",
    "--folds",
    "--forest-depth",
    "--boosting-depth",
    "--code-version",
]

# Options per subcommand; a tuple is a required, mutually exclusive group. Each subcommand dispatches to the
# ``Commands`` method of the same name.
COMMAND_OPTIONS = {
    "study": [
        "--store",
        "--output",
        "--lines",
        "--files",
        "--stage",
        "--expected-rows",
        *TRAINING_OPTIONS,
    ],
    "adopt": ["--store", "--data", "--tables"],
    "load": ["--store", "--lines", "--files", "--run-time"],
    "clean": ["--store", "--delivery", "--run-time", "--expected-rows", "--strict"],
    "reload": ["--store", "--lines", "--files", "--run-time", "--expected-rows"],
    "merge": ["--store", "--delivery", "--strict"],
    "report": ["--store", "--output"],
    "profile": ["--store", "--output", "--sex", "--pain", "--ages"],
    "page": [("--store", "--data"), "--output", "--sex", "--pain", "--ages"],
    "train": ["--store", "--models", *TRAINING_OPTIONS],
    "evaluate": ["--store", "--output"],
    "explain": ["--store", "--output", "--explain", *TRAINING_OPTIONS],
    "export": ["--store", "--output"],
    "analyse": [("--store", "--extracts"), "--output"],
    "glossary": ["--store", "--data"],
    "patients": ["--store", "--model", "--outcome", "--save"],
    "patient": ["--store", "--model", "--outcome", "--id", "--save"],
    "validate": ["--store", "--data", "--output"],
    "fit": ["--store"],
    "score": ["--store", "--data"],
    "replace": ["--store", "--data", "--run-time"],
    "migrate": ["--store"],
    "withdraw": ["--store", "--site", "--runs-before"],
    "stream": ["stream", "--store", "--data", "--every"],
    "show": ["table", "--store", "--save"],
    "unused": ["--store"],
    "query": ["query", ("--store", "--data"), "--save"],
}


class Commands:
    """Subcommand handlers. Each returns the DataFrame to display, if any."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark, self._args = spark, args
        self._store = (
            Store(spark, args.store, not args.no_validation)
            if getattr(args, "store", None)
            else None
        )
        self._run_time = getattr(args, "run_time", None) or datetime.now(
            timezone.utc
        ).replace(microsecond=0)

    def study(self) -> DataFrame:
        """Run all stages from delivered lines to dashboard extracts, resuming after the last finished one."""
        args = self._args
        return study.run_study(
            self._store,
            self._lines,
            args.output,
            self._training(),
            args.stage,
            args.expected_rows,
        )

    def adopt(self) -> DataFrame:
        """Register existing Parquet tables in the store without copying them."""
        with self._store.commit() as commit:
            for name in self._args.tables:
                commit.adopt(name, table_path(self._args.data, name))
        return study.table_sizes(self._store)

    def load(self) -> DataFrame:
        """Replace the raw table with the delivered lines, and delete all rows for the previous patients."""
        return load.load_raw_records(self._store, self._lines(), self._run_time)

    def clean(self) -> DataFrame:
        """Run quality checks on a delivery, append the results to the history and replace the cohort."""
        args = self._args
        return clean.check_and_clean(
            self._store,
            self._delivery(),
            self._run_time,
            args.expected_rows,
            args.strict,
        )

    def reload(self) -> DataFrame:
        """Load and clean a new delivery in an existing store, keeping the history of runs and checks."""
        return reload_delivery(
            self._store, self._lines(), self._run_time, self._args.expected_rows
        )

    def merge(self) -> DataFrame:
        """Clean a delivery and upsert it into the cohort."""
        return (
            clean.merge_delivery(self._store, self._delivery(), self._args.strict)
            .groupBy("merge_action")
            .count()
        )

    def report(self) -> DataFrame:
        """Publish the quality report for the latest batch of checks."""
        checks, cohort = self._store.read_all("quality_checks", "patient_records")
        return report.publish_quality_report(checks, cohort, self._args.output)

    def profile(self) -> DataFrame:
        """Publish profiling tables for the cohort, or the subset that matches the filters."""
        patients = filter_cohort(
            self._store.read("patient_records"),
            self._args.sex,
            self._args.pain,
            self._args.ages,
        )
        return profile.profile_cohort(patients, self._args.output)

    def page(self) -> DataFrame:
        """Publish the cohort page for patients matching the filters, with histograms and all scatter points."""
        cohort = read_table(
            self._spark, self._store or self._args.data, "patient_records"
        )
        cohort_filter = CohortFilter(self._args.sex, self._args.pain, self._args.ages)
        return publish_cohort_pages(
            cohort, {"chosen": cohort_filter}, self._args.output
        )

    def train(self) -> DataFrame:
        """Cross-validate classifiers and store each as a new run."""
        run_ids = train_models(self._store, self._training(self._args.models))
        runs = self._store.read("model_runs")
        return runs.filter(runs.model_run_id.isin(*run_ids.values())).orderBy(
            "model_run_id"
        )

    def evaluate(self) -> DataFrame:
        """Publish the evaluation of each model's latest run."""
        return evaluate.evaluate_models(self._store, self._args.output)

    def explain(self) -> DataFrame:
        """Store every patient's feature contributions for the latest runs."""
        return explain.explain_models(
            self._store, self._args.output, self._training(), self._args.explain
        )

    def export(self) -> DataFrame:
        """Publish the dashboard's CSV extracts."""
        return export.export_dashboard(self._store, self._args.output)

    def analyse(self) -> DataFrame:
        """Publish the leaderboard, headline and other analyses from a study's extracts, or from its store."""
        extracts_dir = self._args.extracts or new_scratch_path(self._spark, "dashboard")
        if self._store:
            export.export_dashboard(self._store, extracts_dir)
        return analyse_extracts(self._spark, extracts_dir, self._args.output)

    def glossary(self) -> DataFrame:
        """Load the glossary from a data folder into the store."""
        return publish_glossary(self._store, self._input("feature_glossary")).orderBy(
            "feature_no"
        )

    def patients(self) -> DataFrame:
        """List the patients with attributions for a model, filtered by prediction outcome."""
        return list_explained_patients(
            self._store, self._args.model, self._args.outcome
        )

    def patient(self) -> DataFrame:
        """Show one patient's record with readable labels and feature contributions."""
        return look_up_patient(
            self._store, self._args.model, self._args.outcome, self._args.id
        )

    def validate(self) -> DataFrame:
        """Fit the linear model on the cohort and evaluate it on the unseen patients in a folder's raw records."""
        return validate_on_delivery(
            self._store.read("patient_records"),
            self._input("raw_records"),
            self._args.output,
        )

    def fit(self) -> DataFrame:
        """Fit the linear model on the whole cohort and save it."""
        return serve.fit_linear_model(self._store)

    def score(self) -> DataFrame:
        """Score incoming examinations with the saved linear model."""
        return serve.score_incoming(self._store, self._input("incoming_patients"))

    def replace(self) -> DataFrame:
        """Replace the contributions of the runs that were recomputed."""
        recomputed = self._input("recomputed_attributions")
        stored = attributions.replace_run_attributions(
            self._store, recomputed, self._run_time
        )
        return stored.filter("is_new").groupBy("model_run_id").count()

    def migrate(self) -> DataFrame:
        """Backfill missing feature values in older contributions."""
        return (
            attributions.migrate_attribution_values(self._store)
            .groupBy("was_filled")
            .count()
        )

    def withdraw(self) -> DataFrame:
        """Delete a site's patients or old runs, cascading to all dependent rows."""
        return withdraw.cascade_delete(
            self._store, self._args.site, self._args.runs_before
        )

    def stream(self) -> None:
        """Stream from an input table and incrementally update a table in the store."""
        start_stream, source_table, static_tables = STREAMS[self._args.stream]
        stream_df = stream_table(self._spark, self._args.data, source_table)
        start_stream(
            stream_df, *map(self._input, static_tables), self._store, self._args.every
        ).awaitTermination()

    def show(self) -> DataFrame:
        """Show or save a table from the store."""
        return self._store.read(self._args.table)

    def unused(self) -> None:
        """List the store's folders that hold only replaced or withdrawn rows, so that you can remove them."""
        for folder in self._store.unused_folders():
            print(folder)

    def query(self) -> DataFrame:
        """Run a read-only query against a study's store or a folder of tables."""
        return all_queries()[self._args.query](
            self._spark, self._store or self._args.data
        )

    def _input(self, name: str) -> DataFrame:
        return read_table(self._spark, self._args.data, name)

    def _lines(self) -> DataFrame:
        if bool(self._args.lines) == bool(self._args.files):
            raise StudyError("Loading needs either --lines or --files.")
        if self._args.files:
            return read_delivery(self._spark, self._args.files)
        return read_table(self._spark, self._args.lines, "source_lines")

    def _delivery(self) -> DataFrame:
        if self._args.delivery:
            return read_table(self._spark, self._args.delivery, "raw_records")
        return self._store.read("raw_records")

    def _training(self, model_types: Sequence[str] | None = None) -> Training:
        available = study_lineup(
            self._args.seed, self._args.forest_depth or None, self._args.boosting_depth
        )
        learners = {
            name: learner
            for name, learner in available.items()
            if model_types is None or name in model_types
        }
        return Training(
            self._run_time,
            self._args.seed,
            self._args.folds,
            self._args.code_version,
            learners,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run a clinical risk study on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--no-validation",
        action="store_true",
        help="commit rows without checking keys and labels",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, options in COMMAND_OPTIONS.items():
        help_text = inspect.getdoc(getattr(Commands, name))
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options:
            if isinstance(option, str):
                subparser.add_argument(option, **OPTIONS[option])
            else:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for alternative in option:
                    exclusive_group.add_argument(
                        alternative, **{**OPTIONS[alternative], "required": False}
                    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result = getattr(Commands(spark, args), args.command)()
    except StudyError as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 1
    if getattr(args, "save", None):
        result.write.parquet(args.save)
    elif result is not None:
        result.show(truncate=40)
    return 0
