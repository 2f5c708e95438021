"""Streaming aggregations for monitoring. State grows with days, runs and features, not with row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.classification import confusion_counts, confusion_rates
from riskloom.functions.wording import utc_date
from riskloom.plans.importance import mean_sizes, rank_by_size
from riskloom.plans.quality_rules import STUDY_RULES, QualityRules, raw_values
from riskloom.plans.runs import MODEL_TYPE_COL, RUN_ID_COL
from riskloom.sources.store import Commit, Store
from riskloom.streaming.sink import start_stream


def stream_quality_counters(
    raw: DataFrame,
    store: Store,
    every: str | None = None,
    rules: QualityRules = STUDY_RULES,
) -> StreamingQuery:
    """Maintain ``quality_counters``: missing, unparseable and out-of-range counts per UTC load date and column."""
    counters = (
        raw_values(
            raw.withColumn("load_date", utc_date(col("created_at"))),
            rules.fields,
            keep=["load_date"],
        )
        .groupBy("load_date", "column_name")
        .agg(
            count("*").alias("n_rows"),
            count_if(rules.is_missing()).alias("n_missing"),
            count_if(rules.is_unreadable()).alias("n_unreadable"),
            count_if(rules.is_out_of_range()).alias("n_out_of_range"),
        )
        .withColumn(
            "n_out_of_range",
            when(col("column_name").isin(*rules.ranges), col("n_out_of_range")),
        )
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.replace("quality_counters", batch_df.hint("rebalance"))

    return start_stream(
        counters, store, "quality_counters", write_batch, "complete", every
    )


def stream_run_metrics(
    predictions: DataFrame, runs: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_run_metrics``: per-run confusion matrix counts, rates and Brier score as predictions arrive."""
    error = (col("predicted_probability") - col("true_label")).cast("decimal(7,6)")
    run_aggregates = predictions.groupBy(RUN_ID_COL).agg(
        count("*").alias("n"),
        *confusion_counts(),
        (F.sum(error * error).cast("double") / count("*")).alias("brier_score"),
        F.max("created_at").alias("last_created_at"),
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        metrics = batch_df.withColumns(confusion_rates()).join(
            runs.select(RUN_ID_COL, MODEL_TYPE_COL), RUN_ID_COL, "left"
        )
        commit.replace("live_run_metrics", metrics.hint("rebalance"))

    return start_stream(
        run_aggregates, store, "run_metrics", write_batch, "complete", every
    )


def stream_importance(
    attributions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_importance``: each run's features ranked by mean absolute SHAP value as attributions arrive."""

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.replace("live_importance", rank_by_size(batch_df, [RUN_ID_COL]))

    return start_stream(
        mean_sizes(attributions, [RUN_ID_COL]),
        store,
        "importance",
        write_batch,
        "complete",
        every,
    )
