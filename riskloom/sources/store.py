"""Transactional storage for study tables: Parquet directories tracked by a versioned JSON manifest.

A job writes new directories and then commits the next manifest. Readers see the previous snapshot until the commit
publishes all changes atomically, so an interrupted job exposes no partial writes. Files are never modified or deleted.
"""

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit

from riskloom.errors import ConflictError, IntegrityError
from riskloom.operators.constraints import (
    allowed_label,
    count_orphans,
    count_violations,
    not_null,
)
from riskloom.operators.reshape import last_per_key, union_all
from riskloom.operators.small_tables import local_table
from riskloom.session import new_scratch_path
from riskloom.sources.files import HadoopDirectory
from riskloom.sources.schemas import TABLES
from riskloom.sources.tables import table_path

MANAGED_DIR_PATTERN = re.compile(r"[0-9a-f]{32}|slice=-?[0-9]+")
COMPACTION_FAN_IN = 4

# Serialize commits so that streams in the same application do not claim the same version number.
_COMMIT_LOCK = threading.Lock()


class Part(NamedTuple):
    """A table's data files for one partition (``slice``), or for any partitions except those in ``replaced``."""

    path: str
    slice: int | None = None
    replaced: tuple[int, ...] = ()


class Snapshot:
    """A point-in-time view of the store: each table's parts and the metadata (``marks``) that tracks job progress."""

    def __init__(self, spark: SparkSession, root: str, manifest_json: str):
        manifest = json.loads(manifest_json)
        self.spark = spark
        self.root = root
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self.parts = {
            name: [Part(path, key, tuple(replaced)) for path, key, replaced in parts]
            for name, parts in manifest.get("tables", {}).items()
        }

    def listing(self) -> str:
        """Serialize the snapshot to a JSON manifest, including table schemas for readers without this library."""
        schemas = {name: TABLES[name].ddl for name in self.parts}
        return json.dumps(
            {"tables": self.parts, "schemas": schemas, "marks": self.marks},
            sort_keys=True,
        )

    def locate(self, path: str) -> str:
        """Resolve a part's path to a URI. Only external files have absolute paths, so a store is relocatable."""
        return path if ":/" in path else f"{self.root}/{path}"

    def read(self, name: str, parts: Collection[Part] | None = None) -> DataFrame:
        """Read a table, or only the given parts. Return an empty DataFrame if the table was never written."""
        schema = TABLES[name]
        parts = self.parts.get(name, []) if parts is None else parts
        paths_by_replaced = defaultdict(list)
        for part in parts:
            paths_by_replaced[part.replaced].append(self.locate(part.path))
        scans = []
        for replaced, paths in paths_by_replaced.items():
            scan = self.spark.read.schema(schema.ddl).parquet(*paths)
            scans.append(
                scan.filter(~expr(schema.slice_key).isin(*replaced))
                if replaced
                else scan
            )
        df = union_all(scans) if scans else local_table(self.spark, [], schema.ddl)
        return (
            last_per_key(df, schema.keys[0], schema.newest)
            if schema.newest and len(parts) > 1
            else df
        )


class Commit:
    """A set of changes that is published atomically. Different tables may be written from different threads.

    Each write returns a DataFrame backed by the written files. Columns outside the table's schema are retained in
    the files for auditing, but are not part of the table.
    """

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot
        self.used_tables: set[str] = set()
        self.new_marks: dict[str, Any] = {}
        self._new_rows: list[tuple[str, DataFrame]] = []
        self._optional_parents: set[str] = set()

    def read(self, name: str) -> DataFrame:
        """Read a table, including this commit's pending changes."""
        self.used_tables.add(name)
        return self.snapshot.read(name)

    def has(self, name: str) -> bool:
        """Return whether a table has any parts."""
        self.used_tables.add(name)
        return bool(self.snapshot.parts.get(name))

    def next_id(self, name: str, id_col: str) -> int:
        """Return the table's maximum ID plus one, or 1 if the table is empty."""
        return (self.read(name).agg(F.max(id_col)).first()[0] or 0) + 1

    def mark(self, key: str, value: Any) -> None:
        """Set a JSON-serializable metadata value, such as a stream's last committed batch ID."""
        self.new_marks[key] = value

    def marked(self, key: str) -> Any:
        """Return a metadata value, including this commit's pending changes, or None if unset."""
        return {**self.snapshot.marks, **self.new_marks}.get(key)

    def allow_orphans(self, parent: str) -> None:
        """Skip validation of foreign keys that reference the given parent table."""
        self._optional_parents.add(parent)

    def create(self, name: str) -> None:
        """Create an empty table if it does not exist."""
        self._parts(name)

    def clear(self, name: str) -> None:
        """Truncate a table."""
        self._parts(name).clear()

    def adopt(self, name: str, path: str) -> None:
        """Initialize a table from external Parquet files, which are referenced in place and never modified."""
        self._parts(name)[:] = [Part(HadoopDirectory(self.snapshot.spark, path).url())]

    def adopt_from(self, name: str, source: Snapshot) -> None:
        """Shallow-clone a table from another store, referencing its files in place as ``adopt`` does."""
        self._parts(name)[:] = [
            part._replace(path=source.locate(part.path))
            for part in source.parts.get(name, [])
        ]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table."""
        return self._note_new(name, self._write(name, df))

    def append_batch(self, name: str, df: DataFrame) -> None:
        """Append a micro-batch, deduplicated to the latest row per key for changelog tables.

        Recent parts are compacted into one, sorted by key, once the oldest is at most twice the size of the others
        combined. This keeps both the part count and write amplification logarithmic in the table's size.
        """
        schema, parts = TABLES[name], self._parts(name)
        self.append(
            name,
            last_per_key(df, schema.keys[0], schema.newest) if schema.newest else df,
        )
        compaction_start, recent_bytes = len(parts), 0
        for part in reversed(parts):
            part_bytes = HadoopDirectory(
                self.snapshot.spark, self.snapshot.locate(part.path)
            ).size()
            if part_bytes <= 2 * recent_bytes:
                compaction_start = parts.index(part)
            recent_bytes += part_bytes
        if len(parts) - compaction_start >= COMPACTION_FAN_IN:
            compacted_df = self.snapshot.read(name, parts[compaction_start:])
            del parts[compaction_start:]
            self._write(
                name,
                (
                    compacted_df.orderBy(*schema.keys[0])
                    if schema.keys
                    else compacted_df.hint("rebalance")
                ),
            )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with new rows."""
        return self._note_new(name, self.rewrite(name, df))

    def rewrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with rows it already held, skipping validation so existing violations do not block it."""
        self._parts(name).clear()
        return self._write(name, df)

    def replace_slices(
        self, name: str, df: DataFrame, partitions: Collection[int]
    ) -> DataFrame:
        """Overwrite the given partitions, such as a few runs, without rewriting the rest. Some may end up empty."""
        path = _new_data_path(name)
        typed_df = _cast_to_schema(name, df)
        uri = self.snapshot.locate(path)
        typed_df.withColumn("slice", expr(TABLES[name].slice_key)).write.partitionBy(
            "slice"
        ).parquet(uri)
        entries = HadoopDirectory(df.sparkSession, uri).names()
        written = [
            int(entry.removeprefix("slice="))
            for entry in entries
            if entry.startswith("slice=")
        ]
        if unexpected := set(written) - set(partitions):
            raise IntegrityError(
                f"Rows for {name} belong to slices that are not being replaced: {sorted(unexpected)}."
            )
        self._parts(name)[:] = [
            (
                part._replace(replaced=tuple(sorted({*part.replaced, *partitions})))
                if part.slice is None
                else part
            )
            for part in self._parts(name)
            if part.slice not in partitions
        ]
        return self._note_new(
            name,
            self._add(
                name, typed_df, [Part(f"{path}/slice={key}", key) for key in written]
            ),
        )

    def validate(self) -> None:
        """Raise ``IntegrityError`` if new rows violate unique, not-null, allowed-value or foreign key constraints."""
        if not self._new_rows:
            return
        violation_counts = union_all(
            counts for name, df in self._new_rows for counts in self._findings(name, df)
        )
        if failed_checks := violation_counts.filter(col("violations") > 0).collect():
            raise IntegrityError(
                "; ".join(
                    f"{row.violations:,} rows break {row.rule}" for row in failed_checks
                )
            )

    def _findings(self, name: str, df: DataFrame) -> Iterator[DataFrame]:
        schema = TABLES[name]
        required_cols = [
            column for column in schema.columns if column not in schema.optional
        ]
        rules = [
            not_null(column, schema.excused_by.get(column)) for column in required_cols
        ]
        rules += [
            allowed_label(column, labels) for column, labels in schema.labels.items()
        ]
        rule_description = format_string(
            f"%s on {name}(%s)", "rule_name", "column_names"
        )
        yield count_violations(df, rules, schema.keys).select(
            rule_description.alias("rule"), "violations"
        )
        for column, parent in schema.parents.items():
            if parent in self._optional_parents:
                continue
            yield count_orphans(df, self.read(parent), [column]).select(
                lit(f"the link from {name} to {parent}").alias("rule"),
                col("orphan_rows").alias("violations"),
            )

    def _parts(self, name: str) -> list[Part]:
        self.used_tables.add(name)
        return self.snapshot.parts.setdefault(name, [])

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        path = _new_data_path(name)
        typed_df = _cast_to_schema(name, df)
        typed_df.write.parquet(self.snapshot.locate(path))
        return self._add(name, typed_df, [Part(path)])

    def _add(self, name: str, written_df: DataFrame, parts: list[Part]) -> DataFrame:
        self._parts(name).extend(parts)
        uris = [self.snapshot.locate(part.path) for part in parts]
        return self.snapshot.spark.read.schema(written_df.schema).parquet(*uris)

    def _note_new(self, name: str, df: DataFrame) -> DataFrame:
        self._new_rows.append((name, df))
        return df


class Store:
    """A directory of study tables. With ``validate``, new rows are checked against the schema before each commit."""

    def __init__(self, spark: SparkSession, root: str, validate: bool = False):
        self.spark = spark
        self.root = HadoopDirectory(spark, root).url()
        self.validate = validate
        self._log = HadoopDirectory(spark, f"{self.root}/_commits")
        versions = [
            name.removesuffix(".json")
            for name in self._log.names()
            if name.endswith(".json")
        ]
        self._version = max(map(int, versions), default=0)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several tables from the same snapshot."""
        snapshot = self.snapshot()
        return [snapshot.read(name) for name in names]

    def marked(self, key: str) -> Any:
        """Return a committed metadata value, or None if unset."""
        return self.snapshot().marks.get(key)

    def snapshot(self) -> Snapshot:
        """Return the snapshot of the latest commit."""
        return self._newest()[1]

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit the changes of a ``with`` block atomically on exit, or discard them if it raises.

        Concurrency is optimistic: raises ``ConflictError`` if another job changed a table that this commit uses.
        """
        base_snapshot = self.snapshot()
        commit = Commit(Snapshot(self.spark, self.root, base_snapshot.listing()))
        yield commit
        if self.validate:
            commit.validate()
        with _COMMIT_LOCK:
            self._publish(commit, base_snapshot)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest snapshot. Only delete them while no job is running."""
        referenced = {
            part.path for parts in self.snapshot().parts.values() for part in parts
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        candidates = []
        for name in TABLES:
            for directory in self._subfolders(name):
                candidates += (
                    self._subfolders(directory)
                    if directory in referenced_parents
                    else [directory]
                )
        return [
            f"{self.root}/{directory}"
            for directory in candidates
            if directory not in referenced
        ]

    def _subfolders(self, directory: str) -> list[str]:
        names = HadoopDirectory(self.spark, f"{self.root}/{directory}").names()
        return [
            f"{directory}/{name}"
            for name in names
            if MANAGED_DIR_PATTERN.fullmatch(name)
        ]

    def _publish(self, commit: Commit, base_snapshot: Snapshot) -> None:
        """Check for conflicts, merge the commit into the latest snapshot and write the next manifest."""
        version, merged = self._newest()
        if conflicts := [
            name
            for name in commit.used_tables
            if merged.parts.get(name) != base_snapshot.parts.get(name)
        ]:
            raise ConflictError(
                f"Another job has changed {', '.join(sorted(conflicts))}."
            )
        for name in commit.used_tables & commit.snapshot.parts.keys():
            merged.parts[name] = commit.snapshot.parts[name]
        merged.marks.update(commit.new_marks)
        self._log.create_text(_commit_file_name(version + 1), merged.listing())

    def _newest(self) -> tuple[int, Snapshot]:
        version = self._version
        while self._log.has(_commit_file_name(version + 1)):
            version += 1
        self._version = version
        manifest_json = (
            self._log.read_text(_commit_file_name(version)) if version else "{}"
        )
        return version, Snapshot(self.spark, self.root, manifest_json)


def create_sandbox_store(
    spark: SparkSession, data_dir: str | Store, *tables: str
) -> Store:
    """Create a scratch store with shallow clones of tables from a data directory or store, which is never modified."""
    store = Store(spark, new_scratch_path(spark, "store"))
    source = data_dir.snapshot() if isinstance(data_dir, Store) else None
    with store.commit() as commit:
        for name in tables:
            if source:
                commit.adopt_from(name, source)
            else:
                commit.adopt(name, table_path(data_dir, name))
    return store


def _new_data_path(name: str) -> str:
    return f"{name}/{uuid.uuid4().hex}"


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _cast_to_schema(name: str, df: DataFrame) -> DataFrame:
    columns = TABLES[name].columns
    extra_cols = [f"`{column}`" for column in df.columns if column not in columns]
    cast_exprs = [
        f"CAST(`{column}` AS {data_type}) AS `{column}`"
        for column, data_type in columns.items()
    ]
    return df.selectExpr(*cast_exprs, *extra_cols)
