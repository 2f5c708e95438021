"""Corpus-wide deduplication of lines and runs of consecutive lines, using only Spark SQL.

Single lines are grouped by hash, and only the first occurrence is kept. Longer runs are found by winnowing over the
line hashes, and are removed together with the blank lines inside them.

Winnowing selects a fingerprint inside every run of ``min_lines`` lines, the same one wherever the run occurs. The
positions are joined with the fingerprints that occur more than once, and each matching position is expanded to every
full run that contains it. A candidate run equal to an earlier one is a duplicate, and overlapping duplicates merge into
maximal repeated runs. Each position is compared with the first occurrence in its group, avoiding pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.arrays import (
    bind,
    items_between,
    items_from,
    positions,
    runs_of,
    winnow,
)
from riskloom.llm.staging import (
    broadcast_if_small,
    drops_its_steps,
    materialize,
    with_joined_fields,
)

WHITESPACE_CHARS = " \t\r\x0b\x0c"


@drops_its_steps
def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 2, gram: int = 1, single_lines: bool = True
) -> DataFrame:
    """Remove every line, and every run of at least ``min_lines`` lines, that also occurs earlier in the input.

    There is no minimum line length. If ``single_lines`` is false, a line is removed only as part of such a run.

    Occurrences are ordered by ``doc_id``, then by line number. Lines are trimmed and compared by 128-bit hashes;
    fingerprints are hashes of ``gram`` lines. Blank lines do not count towards a run's length, and are removed only
    inside a repeated run. Returns every row with its ``text`` deduplicated, plus ``n_lines``, ``n_lines_removed`` and
    ``removed_runs`` (zero-based line numbers, end exclusive).

    A null text stays null and has no lines, an empty one has one blank line, and texts of any length are searched in
    full. Rows with a null ``doc_id`` are excluded from matching and left unchanged. Rows that share a ``doc_id`` have
    no relative order, and a line number removed from one is removed from all. Other columns are preserved unless they
    share a name with an output column.
    """
    runs = repeated_runs(documents, min_lines, gram)
    if single_lines and min_lines > 1:
        runs = runs.unionByName(repeated_single_lines(documents))
    line_numbers = array_distinct(
        flatten(collect_list(sequence("first_line", "last_line")))
    )
    removals = materialize(runs.groupBy("doc_id").agg(line_numbers.alias("removed")))

    def remove_runs(lines: Column) -> Column:
        all_indices = positions(size(lines))
        removed_indices = array_intersect(
            all_indices, coalesce("removed", array().cast("array<int>"))
        )
        retained_lines = transform(
            array_except(all_indices, removed_indices), lambda index: lines[index]
        )
        return struct(
            when(lines.isNotNull(), array_join(retained_lines, "\n")).alias("text"),
            size(all_indices).cast("bigint").alias("n_lines"),
            size(removed_indices).cast("bigint").alias("n_lines_removed"),
            bind(removed_indices, runs_of).alias("removed_runs"),
        )

    def deduplicate_text(text: Column) -> Column:
        return bind(split(text, "\n"), remove_runs)

    lookup = broadcast_if_small(removals, 48 + 4 * size("removed"))
    return with_joined_fields(
        documents,
        lookup,
        deduplicate_text,
        "text",
        "n_lines",
        "n_lines_removed",
        "removed_runs",
    )


@drops_its_steps
def repeated_runs(documents: DataFrame, min_lines: int = 2, gram: int = 1) -> DataFrame:
    """Return each duplicate run of exactly ``min_lines`` lines, with the location of its first occurrence.

    The columns are ``doc_id``, ``first_line``, ``last_line``, ``source_id`` and ``source_line``.
    """
    if not 1 <= gram <= min_lines:
        raise ValueError(
            "A fingerprint takes at least one line and at most a whole run."
        )
    fingerprints = materialize(_fingerprints(documents, min_lines, gram))
    # Materialize both sides of each join so that Spark can split partitions skewed by very common lines.
    duplicate_keys = materialize(
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = fingerprints.join(
        broadcast_if_small(duplicate_keys, lit(32)), "fingerprint", "left_semi"
    )

    def build_candidate_run(start: Column) -> Column:
        run = F.slice("neighbours", start + 1, min_lines)
        return struct(
            xxhash64(run["hash"]).alias("hash"),
            xxhash64(run["check"]).alias("check"),
            run[0]["number"].alias("first_line"),
            run[min_lines - 1]["number"].alias("last_line"),
        )

    candidate_runs = transform(
        positions(size("neighbours") - min_lines + 1), build_candidate_run
    )
    return _find_duplicate_runs(
        materialize(matches.select("doc_id", inline(candidate_runs)).distinct())
    )


@drops_its_steps
def repeated_single_lines(documents: DataFrame) -> DataFrame:
    """Return each duplicate non-blank line as a one-line run, with the same schema as ``repeated_runs``."""
    lines = (
        documents.select("doc_id", "text")
        .dropna()
        .select("doc_id", inline(_hashed_lines()))
    )
    return _find_duplicate_runs(
        materialize(lines).withColumns(
            {"first_line": col("number"), "last_line": col("number")}
        )
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Group materialized runs by ``hash`` and ``check``, and return all but the first, which becomes their source."""
    location = struct("doc_id", "first_line")
    groups = runs.groupBy("hash", "check").agg(
        F.min(location).alias("source"), count("*").alias("n")
    )
    sources = materialize(groups.filter("n > 1").drop("n"))
    duplicates = runs.join(
        broadcast_if_small(sources, lit(80)), ["hash", "check"]
    ).filter(location > col("source"))
    source_columns = [
        col("source.doc_id").alias("source_id"),
        col("source.first_line").alias("source_line"),
    ]
    return duplicates.select("doc_id", "first_line", "last_line", *source_columns)


def _fingerprints(documents: DataFrame, min_lines: int, gram: int) -> DataFrame:
    """Return each selected ``fingerprint`` with its ``neighbours``: the hashed lines of all runs that contain it."""

    def select_fingerprints(lines: Column) -> Column:
        def build_fingerprint(position: Column) -> Column:
            start = greatest(position - (min_lines - gram), lit(0))
            return struct(
                xxhash64(
                    *[line["hash"] for line in items_from(lines, position, gram)]
                ).alias("fingerprint"),
                items_between(lines, start, position + min_lines).alias("neighbours"),
            )

        return transform(
            bind(lines["hash"], lambda hashes: winnow(hashes, gram, min_lines)),
            build_fingerprint,
        )

    texts = documents.select("doc_id", "text").dropna()
    return texts.select("doc_id", inline(bind(_hashed_lines(), select_fingerprints)))


def _hashed_lines() -> Column:
    """Return the ``number`` and the two 64-bit hash halves of each non-blank line in ``text``."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashes = [xxhash64(line).alias("hash"), xxhash64(lit(1), line).alias("check")]
        return when(line != "", struct(line_number.alias("number"), *hashes))

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS))
    )
    return F.filter(transform(trimmed, hash_line), lambda line: line.isNotNull())
