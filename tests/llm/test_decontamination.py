import random
import re

import pytest

from riskloom.llm import staging
from riskloom.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    find_contamination,
)
from riskloom.operators.small_tables import local_table
from tests.llm.corpora import (
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return local_table(spark, items, "item_id bigint, text string")


def brute_force_matches(
    text: str, items: list[tuple[int, str]], ngram_size: int
) -> tuple[int, set[int], list[int]]:
    def tokenize(source: str) -> list[bytes]:
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", source.encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(source)) for item_id, source in items
    ):
        size = min(len(item_words), ngram_size)
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids)


@pytest.mark.parametrize(
    "lengths, broadcast_bytes", [([10, 11, 25, 40], 10**6), ([0, 4, 6, 9, 12, 30], 0)]
)
def test_contamination_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, lengths, broadcast_bytes
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    items = [
        (item_id, random_text(size, 900 + item_id, vocabulary=2))
        for item_id, size in enumerate(lengths)
    ]
    texts = [
        random_text(random.Random(seed).randrange(70), seed, vocabulary=2)
        for seed in range(150)
    ]
    rows_by_id = collect_by_id(
        find_contamination(documents(spark, texts), make_benchmark_df(spark, items))
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        hit_positions = {
            position for start, end in row.hit_spans for position in range(start, end)
        }
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_matches(
            text, items, 10
        )
        assert row.n_hit == len(hit_positions)


def test_matching_ignores_only_ascii_case_and_punctuation(spark):
    benchmark_df = make_benchmark_df(
        spark, [(1, "one two three four five six seven eight nine été"), (2, "Lonely")]
    )
    texts = [
        "ONE, two_three\nfour-five six seven eight nine éTé!",
        "one two three four five six seven eight nine Été",
        "two three four five six seven eight nine été",
        "so lonely.",
        "lonely2",
    ]
    assert set(
        collect_by_id(drop_contaminated(documents(spark, texts), benchmark_df))
    ) == {1, 2, 4}
    assert not uses_python_udf(benchmark_matches(documents(spark, texts), benchmark_df))


def test_decontamination_handles_edge_cases_and_long_text(spark):
    first = random_text(12, 1)
    second = random_text(10, 2)
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(
            spark, [(7, first), (7, first), (None, second), (8, None), (9, "?!")]
        )
    )
    texts = [
        None,
        "",
        first,
        first,
        first,
        second,
        f"{random_text(200_000, 3)} {first}",
    ]
    edge_case_df = with_conflicting_columns(
        documents(spark, texts, [1, 2, None, 4, 4, 5, 6]), "n_hit"
    )
    rows = find_contamination(edge_case_df, benchmark_df).collect()
    expected = [
        (1, 0, 0, []),
        (2, 0, 0, []),
        (None, 12, 0, []),
        (5, 10, 10, []),
        (6, 200_012, 12, [7]),
    ]
    actual = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in rows]
    assert sorted(actual, key=repr) == sorted(
        expected + 2 * [(4, 12, 12, [7])], key=repr
    )
    assert preserves_conflicting_columns(rows)
    assert find_contamination(edge_case_df.limit(0), benchmark_df).count() == 0
    assert drop_contaminated(edge_case_df, benchmark_df.limit(0)).count() == len(texts)
