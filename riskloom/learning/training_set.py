"""Patient training data, exposed as a DataFrame and as cached NumPy blocks."""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from riskloom.dictionary import FEATURES, FOLD_COUNT, LABEL, SEED
from riskloom.errors import MissingInputError
from riskloom.learning.preparation import Preparation, fit_preparation
from riskloom.learning.trees import Candidates
from riskloom.operators.sampling import assign_folds
from riskloom.operators.small_tables import collect_at_most
from riskloom.session import materialize

MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 250_000
BATCHES_PER_BLOCK = 32
MAX_CANDIDATES = 1_000_000
MERGE_FAN_IN = 64
BLOCK_HEADER = (LABEL, "fold", "position")


class Block(NamedTuple):
    """One Arrow batch of patients. The last axis of every array indexes patients."""

    label: np.ndarray
    fold: np.ndarray
    position: np.ndarray
    inputs: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Block":
        """Unpack the rows of a cached matrix into named fields."""
        return cls(matrix[0], matrix[1], matrix[2], matrix[3:])


class BinnedBlock(NamedTuple):
    """A block for tree learners, with inputs replaced by ``Candidates`` bin indices of shape (terms, patients)."""

    label: np.ndarray
    fold: np.ndarray
    position: np.ndarray
    cells: np.ndarray


class Model(Protocol):
    """The fitted models for all folds."""

    def score(self, patients: DataFrame) -> DataFrame:
        """Add ``probability``, predicted by the model fitted with the patient's ``fold`` held out."""


class Learner(Protocol):
    """An estimator, implemented as a frozen dataclass of hyperparameters."""

    def fit(self, data: "TrainingSet") -> Model:
        """Fit one model per fold of the training set."""


class TrainingSet:
    """Patients with their ``fold`` and the ``position`` used to assign it.

    Learners fit one model per held-out fold, or a single model on all patients if ``fold_count`` is 1. Multiple
    learners can share a training set across threads.
    """

    def __init__(self, patients: DataFrame, fold_count: int):
        self.patients = patients
        self.fold_count = fold_count
        self.size = patients.count()
        self._preparation: Preparation | None = None
        self._candidates: Candidates | None = None
        self._preparing = threading.RLock()
        self._models: dict[Learner, Model] = {}
        self._fitting: dict[Learner, threading.Lock] = {}

    @property
    def preparation(self) -> Preparation:
        """The preprocessing terms for each fold, fitted on first use."""
        with self._preparing:
            if self._preparation is None:
                self._preparation = fit_preparation(
                    self.patients, hold_out=self.fold_count > 1
                )
        if self.size and not self._preparation.terms:
            raise MissingInputError(
                "Cross-validation needs patients in at least two folds."
            )
        return self._preparation

    @property
    def candidates(self) -> Candidates:
        """Split candidates: each term's distinct values. Source values have four digits, so cardinality is low."""
        with self._preparing:
            if self._candidates is None:
                values = (
                    self.preparation.with_inputs(self.patients)
                    .select(posexplode("inputs"))
                    .distinct()
                )
                self._candidates = Candidates.of(
                    collect_at_most(values, MAX_CANDIDATES, "distinct feature values")
                )
        return self._candidates

    def tasks(self, min_rows_per_task: int = MIN_ROWS_PER_TASK) -> int:
        """Choose a partition count that uses the available cores and bounds the partition size."""
        cores = self.patients.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            1,
            math.ceil(self.size / MAX_ROWS_PER_TASK),
            min(cores, math.ceil(self.size / min_rows_per_task)),
        )
        # Round up to a multiple of the core count so the last task wave of each pass leaves no cores idle.
        return n_tasks if n_tasks <= cores else cores * math.ceil(n_tasks / cores)

    def model(self, learner: Learner) -> Model:
        """Return the learner's models, fitted on first use and cached so scoring and explanation share one fit."""
        with self._fitting.setdefault(learner, threading.Lock()):
            if learner not in self._models:
                self._models[learner] = learner.fit(self)
        return self._models[learner]

    def held_out(self) -> DataFrame:
        """Range-partition patients for out-of-fold scoring, so each task handles many patients from few folds."""
        return self.patients.repartitionByRange(
            self.tasks(min_rows_per_task=1), "fold", "patient_id"
        )

    @contextmanager
    def blocks(self, min_rows_per_task: int = MIN_ROWS_PER_TASK) -> Iterator[RDD]:
        """Cache the encoded patients as matrices for the duration of a ``with`` block.

        Training can take hundreds of short passes. An RDD of precomputed matrices avoids query planning and row
        conversion on each pass; lost blocks are recomputed from the DataFrame.
        """
        matrices = self._matrices(self.tasks(min_rows_per_task)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            yield matrices
        finally:
            matrices.unpersist()

    def binned(self, n_partitions: int | None = None) -> RDD:
        """Return ``BinnedBlock`` field tuples: one per partition by default, or several if ``n_partitions`` is set."""
        matrices = self._matrices(n_partitions or self.tasks())
        return matrices.mapPartitions(
            partial(
                _bin_blocks,
                self.candidates,
                BATCHES_PER_BLOCK if n_partitions else None,
            )
        )

    def _matrices(self, n_partitions: int) -> RDD:
        """Encode patients as matrices. Rows are sorted so a lost partition is recomputed in the same order."""
        width = len(BLOCK_HEADER) + len(self.preparation.layout)
        partitioned_df = self.patients.repartition(
            n_partitions, "patient_id"
        ).sortWithinPartitions("patient_id")
        return (
            self.preparation.with_inputs(partitioned_df)
            .select(
                concat(array(*BLOCK_HEADER).cast("array<double>"), "inputs").alias(
                    "numbers"
                )
            )
            .mapInArrow(_to_bytes, "numbers binary")
            .rdd.map(lambda row: np.frombuffer(row.numbers).reshape(-1, width).T.copy())
        )


def sum_partials(partial_sums: RDD) -> list[np.ndarray]:
    """Sum the per-block lists of arrays element-wise, using a tree reduction to limit fan-in to about 64."""
    depth = math.ceil(math.log(max(partial_sums.getNumPartitions(), 2), MERGE_FAN_IN))
    return partial_sums.treeReduce(
        lambda left, right: [a + b for a, b in zip(left, right)], depth
    )


def split_into_slices(size: int, max_length: int) -> list[slice]:
    """Split ``range(size)`` into the fewest roughly equal slices of at most ``max_length`` elements."""
    n_slices = math.ceil(size / max_length)
    return [
        slice(size * index // n_slices, size * (index + 1) // n_slices)
        for index in range(n_slices)
    ]


def stratified_folds(
    cohort: DataFrame, fold_count: int = FOLD_COUNT, seed: int = SEED
) -> DataFrame:
    """Assign stratified folds, determined only by the patient ids, labels, fold count and seed."""
    return assign_folds(cohort, "patient_id", LABEL, fold_count, seed)


def cross_validation_set(
    cohort: DataFrame, fold_count: int = FOLD_COUNT, seed: int = SEED
) -> TrainingSet:
    """Build a training set by splitting the cohort into stratified folds."""
    return TrainingSet(
        stratified_folds(
            cohort.select("patient_id", *FEATURES, LABEL), fold_count, seed
        ),
        fold_count,
    )


def predefined_folds_set(patients: DataFrame) -> TrainingSet:
    """Build a training set from patients with an existing ``fold`` column, such as one from a stored run."""
    return TrainingSet(
        materialize(patients.withColumn("position", _hashed_id())), FOLD_COUNT
    )


def whole_cohort_set(cohort: DataFrame) -> TrainingSet:
    """Build a training set from the full cohort, with no holdout."""
    data = TrainingSet(
        cohort.withColumns({"fold": lit(1), "position": _hashed_id()}), fold_count=1
    )
    if not data.size:
        raise MissingInputError("There are no patients to train on.")
    return data


def _hashed_id() -> Column:
    """Hash the patient id for use as ``position`` when fold assignment is skipped. It fits exactly in a double."""
    return shiftrightunsigned(xxhash64("patient_id"), 16) + 1


def _bin_blocks(
    candidates: Candidates,
    batches_per_block: int | None,
    matrices: Iterator[np.ndarray],
) -> Iterator[tuple]:
    while chunk := list(islice(matrices, batches_per_block)):
        label, fold, position, inputs = Block.of(np.hstack(chunk))
        yield label.astype(np.uint8), fold.astype(np.int32), position.astype(
            np.int64
        ), candidates.cells(inputs)


def _to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"numbers": [batch.column(0).flatten().to_numpy().tobytes()]}
        )
