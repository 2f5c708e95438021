"""Imputation, scaling and one-hot encoding, fitted per fold with that fold's patients held out."""

from collections import defaultdict
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from riskloom.dictionary import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from riskloom.functions.literals import constant, lookup
from riskloom.operators.quantiles import (
    quantile,
    rank_values,
    squared_deviations,
    value_counts,
)
from riskloom.operators.reshape import melt
from riskloom.operators.small_tables import collect_at_most

# Fold id for a fit with no holdout. Cross-validation folds are numbered from 1.
NO_FOLD = 0
MAX_FOLDS = 1000


class Term(NamedTuple):
    """One model input: a numeric feature, or the 0/1 indicator of a ``level``.

    ``fill`` is the imputed value for a missing feature, and linear models use ``(input - center) / spread``. ``mean``
    is the input's mean over the training rows.
    """

    feature: str
    level: str | None
    fill: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    mean: float = 0.0

    @property
    def name(self) -> str:
        """The term's name in published output."""
        return (
            f"num__{self.feature}"
            if self.level is None
            else f"cat__{self.feature}_{self.level}"
        )

    def raw_input(self) -> Column:
        """Return the unscaled input, or null if the feature is null."""
        feature = col(self.feature)
        return (feature if self.level is None else feature == self.level).cast("double")


class Preparation(NamedTuple):
    """Fitted terms per fold. All folds list the same terms; a level absent from a fold's training rows has mean 0."""

    terms: Mapping[int, list[Term]]

    @property
    def layout(self) -> list[Term]:
        """The terms of an arbitrary fold, giving the features and levels shared by all folds."""
        return next(iter(self.terms.values()), [])

    def with_inputs(self, patients: DataFrame) -> DataFrame:
        """Add ``inputs``, an array of each term's unscaled input, with missing features imputed."""
        fills = by_fold(
            {fold: [term.fill for term in terms] for fold, terms in self.terms.items()}
        )
        imputed = [
            coalesce(term.raw_input(), expr(f"fills[{index}]"))
            for index, term in enumerate(self.layout)
        ]
        inputs = array(*imputed).cast("array<double>")
        return (
            patients.withColumn("fills", fills)
            .withColumn("inputs", inputs)
            .drop("fills")
        )


def by_fold(values: Mapping[int, Any], data_type: str = "array<double>") -> Column:
    """Look up the constant for the row's ``fold``. The column is not required if ``values`` has only one entry."""
    if len(values) == 1:
        return constant(list(values.values()), f"array<{data_type}>")[0]
    return lookup("fold", values, data_type)


def feature_stats(patients: DataFrame, hold_out: bool = True) -> DataFrame:
    """Compute one row of statistics per ``fold`` and feature from the patients in all other folds.

    If ``hold_out`` is false, compute them once over all patients, under ``NO_FOLD``. Either way each feature is scanned
    once, because a fold's value counts, rather than its patient rows, are replicated to the other folds.
    """
    keys = ["fold", "feature_name"]
    df = patients if hold_out else patients.withColumn("fold", lit(NO_FOLD))
    numeric_df = melt(
        df, ["fold"], NUMERIC_FEATURES, "feature_name", "value", "decimal(11,1)"
    )
    categorical_df = melt(
        df, ["fold"], CATEGORICAL_FEATURES, "feature_name", "level", "string"
    )
    counts = value_counts(
        numeric_df.unionByName(categorical_df, allowMissingColumns=True),
        [*keys, "level"],
    )
    if hold_out:
        counts = (
            counts.withColumn("folds", counts.select(collect_set("fold")).scalar())
            .withColumn("fold", explode(array_except("folds", array("fold"))))
            .groupBy(*keys, "level", "value")
            .agg(F.sum("n").alias("n"))
        )

    stddev = sqrt(squared_deviations() / F.sum("n"))
    numeric_stats = (
        rank_values(counts.dropna(subset=["value"]), keys, decimals=1)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_train"),
            quantile(50).cast("double").alias("median_value"),
            F.max("group_mean").alias("mean_value"),
            when(stddev > 0, stddev).otherwise(1.0).alias("scale_value"),
        )
    )
    levels = sort_array(collect_list(struct("level", "n")))
    categorical_stats = (
        counts.dropna(subset=["level"])
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_train"),
            min_by("level", struct(-col("n"), "level")).alias("mode_level"),
            levels["level"].alias("levels"),
            levels["n"].alias("level_counts"),
        )
    )
    return numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)


def fit_preparation(patients: DataFrame, hold_out: bool = True) -> Preparation:
    """Build terms from ``feature_stats``: numeric features first, then every observed level, sorted by name."""
    stats: dict[int, dict[str, Row]] = defaultdict(dict)
    levels: dict[str, set[str]] = defaultdict(set)
    for row in collect_at_most(
        feature_stats(patients, hold_out), MAX_FOLDS * len(FEATURES), "fitted features"
    ):
        stats[row.fold][row.feature_name] = row
        levels[row.feature_name].update(row.levels or ())
    indicators = [
        (feature, level)
        for feature in CATEGORICAL_FEATURES
        for level in sorted(levels[feature])
    ]
    return Preparation(
        {
            fold: [
                _numeric_term(feature, fold_stats.get(feature))
                for feature in NUMERIC_FEATURES
            ]
            + [
                _level_term(feature, level, fold_stats.get(feature))
                for feature, level in indicators
            ]
            for fold, fold_stats in sorted(stats.items())
        }
    )


def feature_vectors(patients: DataFrame, preparation: Preparation) -> DataFrame:
    """Encode each patient's features using the terms fitted for their fold.

    Adds ``z_FEATURE`` for each numeric feature, ``one_hot`` over the levels seen in training, ``active_terms`` with
    the names of the indicators set to 1, and ``n_unknown``, the number of categorical values that match no level.
    """
    folds = preparation.terms.items()
    fitted_cols = {
        "centers": by_fold(
            {fold: [term.center for term in terms] for fold, terms in folds}
        ),
        "spreads": by_fold(
            {fold: [term.spread for term in terms] for fold, terms in folds}
        ),
        "level_names": by_fold(
            {fold: list(map(_name_if_seen_level, terms)) for fold, terms in folds},
            "array<string>",
        ),
    }
    standardized = [
        f"(get(inputs, {index}) - centers[{index}]) / spreads[{index}] AS z_{feature}"
        for index, feature in enumerate(NUMERIC_FEATURES)
    ]
    return (
        preparation.with_inputs(patients)
        .withColumns(fitted_cols)
        .selectExpr(
            *patients.columns,
            *standardized,
            "array_compact(zip_with(inputs, level_names, (x, name) -> nvl2(name, int(x), NULL))) AS one_hot",
            "array_compact(zip_with(inputs, level_names, (x, name) -> if(x = 1, name, NULL))) AS active_terms",
        )
        .withColumn("n_unknown", len(CATEGORICAL_FEATURES) - size("active_terms"))
    )


def count_missing_features() -> Column:
    """Count the row's null features, which require imputation."""
    return expr(" + ".join(f"int({feature} IS NULL)" for feature in FEATURES))


def _name_if_seen_level(term: Term) -> str | None:
    return term.name if term.level is not None and term.mean > 0 else None


def _numeric_term(feature: str, stats: Row | None) -> Term:
    if stats is None:
        return Term(feature, None)
    median = stats.median_value
    mean = stats.mean_value
    return Term(
        feature, None, fill=median, center=mean, spread=stats.scale_value, mean=mean
    )


def _level_term(feature: str, level: str, stats: Row | None) -> Term:
    if stats is None or level not in stats.levels:
        return Term(feature, level)
    proportion = stats.level_counts[stats.levels.index(level)] / stats.n_train
    return Term(feature, level, fill=float(level == stats.mode_level), mean=proportion)
