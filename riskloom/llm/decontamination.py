"""Detect benchmark passages in training documents by winnowing, using only Spark SQL.

Documents and benchmark items are fingerprinted with the smallest n-gram hash of each sliding window, so a shared
window has the same fingerprint in both. The fingerprints are joined, and each hit is expanded to the surrounding words
and compared as text with the benchmark's windows. The result is exact: hashes are only used to find candidates.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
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

# ASCII letters, digits and all non-ASCII characters. Java matches this far faster than the negated class.
WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


@drops_its_steps
def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Flag the words of each document that are part of ``window`` consecutive words shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item shorter than the
    window must match in full. Returns every row with ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word indices,
    end exclusive) and the sorted ``item_ids`` that matched.

    Null and empty texts have no words, and long texts are never truncated. Duplicate items count once. An item without
    an ``item_id`` flags words but is not listed. A row without a ``doc_id`` is not searched and has no hits, and rows
    with the same ``doc_id`` share their hits. Other columns are preserved unless they share a name with an output.
    """
    hit_positions = flatten(
        transform("starts", lambda start: sequence(start, start + col("length") - 1))
    )
    hits = materialize(
        benchmark_matches(documents, benchmark, window)
        .groupBy("doc_id")
        .agg(
            array_distinct(flatten(collect_set(hit_positions))).alias("hit"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )

    def build_outputs(text: Column) -> Column:
        word_indices, item_ids = (
            coalesce(name, array().cast(hits.schema[name].dataType))
            for name in ("hit", "items")
        )
        return struct(
            coalesce(regexp_count(text, lit(WORD)), lit(0))
            .cast("bigint")
            .alias("n_words"),
            size(word_indices).cast("bigint").alias("n_hit"),
            bind(word_indices, runs_of).alias("hit_spans"),
            item_ids.alias("item_ids"),
        )

    hit_lookup = broadcast_if_small(
        hits, 64 + 4 * size("hit") + 4 * octet_length(col("items").cast("string"))
    )
    return with_joined_fields(
        documents,
        hit_lookup,
        build_outputs,
        "n_words",
        "n_hit",
        "hit_spans",
        "item_ids",
    )


@drops_its_steps
def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` would flag any word, leaving the rest unchanged."""
    contaminated = materialize(
        benchmark_matches(documents, benchmark, window).select("doc_id").distinct()
    )
    contaminated = broadcast_if_small(contaminated, lit(32))
    return documents.join(
        contaminated, documents["doc_id"] == contaminated["doc_id"], "left_anti"
    )


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return one row per ``doc_id``, matching ``passage`` and ``item_id``, with ``length`` and ``starts`` in words."""
    if window < 1:
        raise ValueError("A window takes at least one word.")
    texts = documents.select("doc_id", "text").dropna()
    windows = materialize(_item_windows(benchmark, window))
    # Items shorter than the window need denser fingerprints. Search them separately so the rest can use long n-grams.
    searches = [(window, windows.filter(col("length") == window))]
    min_length = windows.agg(F.min("length")).first()[0] or window
    if min_length < window:
        searches.append((min_length, windows.filter(col("length") < window)))
    hits = reduce(
        DataFrame.unionByName,
        [_fingerprint_hits(texts, targets, span) for span, targets in searches],
    )
    candidates = materialize(
        hits.groupBy("doc_id").agg(
            collect_set(struct("start", "length")).alias("places")
        )
    )

    def extract_passages(words: Column) -> Column:
        def add_passage(candidate: Column) -> Column:
            passage = array_join(
                items_between(
                    words, candidate.start, candidate.start + candidate.length
                ),
                " ",
            )
            return candidate.withField("passage", passage)

        return transform("places", add_passage)

    return (
        texts.join(broadcast_if_small(candidates, 48 + 32 * size("places")), "doc_id")
        .select("doc_id", inline(bind(_words(col("text")), extract_passages)))
        .groupBy("doc_id", "passage", "length")
        .agg(sort_array(collect_set("start")).alias("starts"))
        .join(
            broadcast_if_small(windows, 64 + 2 * octet_length("passage")),
            ["passage", "length"],
        )
        .select("doc_id", "passage", "item_id", "length", "starts")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), lit(WORD), 0
    )


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        length = least(size(words), lit(window))

        def extract_passage(start: Column) -> Column:
            passage = array_join(items_between(words, start, start + length), " ")
            return struct(passage.alias("passage"), length.alias("length"))

        return transform(
            positions(when(length > 0, size(words) - length + 1)), extract_passage
        )

    items = benchmark.filter(col("text").isNotNull())
    return items.select(
        "item_id", inline(bind(_words(col("text")), build_windows))
    ).distinct()


def _fingerprint_hits(texts: DataFrame, windows: DataFrame, span: int) -> DataFrame:
    """Return the ``start`` and ``length`` of each candidate match for a window of at least ``span`` words."""
    ngram_size = (span + 1) // 2

    def compute_fingerprints(words: Column) -> Column:
        def hash_ngram(position: Column) -> Column:
            return struct(
                xxhash64(*items_from(words, position, ngram_size)).alias("key"),
                position.alias("position"),
            )

        return transform(winnow(words, ngram_size, span), hash_ngram)

    first_fingerprint = bind(split("passage", " "), compute_fingerprints)[0].alias(
        "first"
    )
    benchmark_keys = windows.select(first_fingerprint, "length").select(
        "first.key", col("first.position").alias("offset"), "length"
    )
    return (
        texts.select("doc_id", inline(bind(_words(col("text")), compute_fingerprints)))
        .join(
            broadcast_if_small(materialize(benchmark_keys.distinct()), lit(48)), "key"
        )
        .select("doc_id", (col("position") - col("offset")).alias("start"), "length")
        .filter("start >= 0")
    )
