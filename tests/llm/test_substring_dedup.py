import random

import pytest

from riskloom.llm.substring_dedup import difference_cover, remove_repeated_substrings
from tests.llm.corpora import (
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    words,
)


def brute_force_removed_positions(texts: list[str], window: int) -> list[set[int]]:
    seen, removed = set(), []
    for tokens in map(str.split, texts):
        removed.append(set())
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                removed[-1].update(range(start, start + window))
            seen.add(ngram)
    return removed


def assert_matches_brute_force(spark, texts, window, **options):
    actual = collect_by_id(
        remove_repeated_substrings(documents(spark, texts), window, **options)
    )
    for doc_id, removed in enumerate(brute_force_removed_positions(texts, window)):
        row, original_words = actual[doc_id], texts[doc_id].split()
        assert {
            position
            for start, end in row.removed_spans
            for position in range(start, end)
        } == removed
        assert (row.n_words, row.n_removed) == (len(original_words), len(removed))
        assert row.text.split() == [
            word
            for position, word in enumerate(original_words)
            if position not in removed
        ]


@pytest.mark.parametrize("period, size", [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5)])
def test_difference_cover_covers_every_offset(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert all(
        any((position + offset) % period in cover for position in cover)
        for offset in range(period)
    )


def test_detects_full_window_at_every_alignment_and_ignores_shorter_matches(spark):
    texts = []
    for first_offset in range(13):
        for second_offset in range(13):
            for size in (19, 20):
                passage = words(size, seed=1000 + len(texts))
                texts += [
                    " ".join([f"a{len(texts)}"] * first_offset + passage),
                    " ".join(["b"] * second_offset + passage + ["c"]),
                ]
    assert sum(map(bool, brute_force_removed_positions(texts, 20))) == 169
    assert_matches_brute_force(spark, texts, 20)


@pytest.mark.parametrize("window, period", [(8, 7), (9, 3), (1, 1)])
def test_removes_overlapping_duplicates_with_small_vocabulary_and_many_groups(
    spark, window, period
):
    texts = [
        random_text(random.Random(seed).randrange(60), seed, vocabulary=3)
        for seed in range(120)
    ]
    assert_matches_brute_force(
        spark, texts, window, period=period, records_per_group=50
    )


def test_handles_data_skew_and_very_long_texts(spark):
    frequent_passage = random_text(60, 1)
    long_text = random_text(150_000, 2)
    texts = [
        f"{random_text(7, seed)} {frequent_passage}" for seed in range(10, 400)
    ] + [long_text, f"x {long_text}", "same " * 50_000]
    assert_matches_brute_force(spark, texts, 20, records_per_group=20_000)


def test_handles_edge_case_rows(spark):
    passage = random_text(20, 1)
    texts = [
        None,
        "",
        " \n",
        passage,
        passage,
        passage,
        f"é\t{passage}\n\nend \n",
        "short",
    ]
    edge_case_df = with_conflicting_columns(
        documents(spark, texts, [1, 2, 3, None, -4, -4, 6, 6]), "n_words"
    )
    rows = remove_repeated_substrings(edge_case_df).collect()
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, " \n", 0),
        (None, passage, 20),
        (6, "é\tend \n", 22),
        (6, "short", 1),
    ]
    actual = [(row.doc_id, row.text, row.n_words) for row in rows]
    assert sorted(actual, key=repr) == sorted(
        expected + 2 * [(-4, passage, 20)], key=repr
    )
    assert preserves_conflicting_columns(rows)
    assert remove_repeated_substrings(edge_case_df.limit(0)).count() == 0
