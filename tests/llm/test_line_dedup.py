import random

import pytest

from riskloom.llm import staging
from riskloom.llm.line_dedup import remove_repeated_lines, repeated_runs
from tests.llm.corpora import (
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    uses_python_udf,
    with_conflicting_columns,
    words,
)


def brute_force_line_dedup(
    texts: list[str], min_lines: int, single_lines: bool
) -> list[str]:
    seen, deduplicated = set(), []
    for lines in (text.split("\n") for text in texts):
        non_blank_indices, removed = [
            i for i, line in enumerate(lines) if line.strip()
        ], set()
        for length in {min_lines, 1} if single_lines else {min_lines}:
            for start in range(len(non_blank_indices) - length + 1):
                run_indices = non_blank_indices[start : start + length]
                run = tuple(lines[i].strip() for i in run_indices)
                if run in seen:
                    removed.update(range(run_indices[0], run_indices[-1] + 1))
                seen.add(run)
        deduplicated.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return deduplicated


@pytest.mark.parametrize(
    "min_lines, gram, broadcast_bytes", [(1, 1, 10**6), (2, 1, 10**6), (5, 2, 0)]
)
@pytest.mark.parametrize("single_lines", [True, False])
def test_random_lines_match_brute_force(
    spark, monkeypatch, min_lines, gram, broadcast_bytes, single_lines
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(min_lines)
    line_pool = ["", " ", "a", " a\r", *words(40 // min_lines**2 + 1, seed=1)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(25))) for _ in range(80)]
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, texts), min_lines, gram, single_lines)
    )
    assert (
        [actual[doc_id].text for doc_id in range(80)]
        == brute_force_line_dedup(texts, min_lines, single_lines)
        != texts
    )


def test_removes_isolated_duplicate_lines(spark):
    paragraph = " ".join(words(150, seed=2))
    texts = [f"a\n{paragraph}\n\nHome", f"b\n\n {paragraph}\r\n\nc\nHome\nd\nb", "Home"]
    actual = collect_by_id(remove_repeated_lines(documents(spark, texts)))
    assert [actual[doc_id].text for doc_id in range(3)] == [texts[0], "b\n\n\nc\nd", ""]
    assert (actual[1].n_lines_removed, actual[1].removed_runs) == (
        3,
        [(2, 3), (5, 6), (7, 8)],
    )


def test_match_extends_in_both_directions_and_reports_source(spark):
    docs_df = documents(spark, ["x\na\nb\nc\nd", "y\nz\na\nb\n\nc\nd\nw\na"])
    row = collect_by_id(remove_repeated_lines(docs_df))[1]
    assert (row.text, row.n_lines, row.n_lines_removed, row.removed_runs) == (
        "y\nz\nw",
        9,
        6,
        [(2, 7), (8, 9)],
    )
    row = collect_by_id(remove_repeated_lines(docs_df, single_lines=False))[1]
    assert (row.text, row.n_lines, row.n_lines_removed, row.removed_runs) == (
        "y\nz\nw\na",
        9,
        5,
        [(2, 7)],
    )
    assert sorted(repeated_runs(docs_df).collect()) == [
        (1, 2, 3, 0, 1),
        (1, 3, 5, 0, 2),
        (1, 5, 6, 0, 3),
    ]
    assert not uses_python_udf(remove_repeated_lines(docs_df))


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    texts = [None, "", "a\nb", "a\nb", "a\nb", "a\nb", long_text, f"top\n{long_text}"]
    edge_case_df = with_conflicting_columns(
        documents(spark, texts, [1, 2, None, 4, 4, 5, 6, 7]), "n_lines"
    )
    rows = remove_repeated_lines(edge_case_df).collect()
    expected = [
        (1, None, 0),
        (2, "", 1),
        (None, "a\nb", 2),
        (5, "", 2),
        (6, long_text, 60_000),
        (7, "top", 60_001),
    ]
    actual = [(row.doc_id, row.text, row.n_lines) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected + 2 * [(4, "a\nb", 2)], key=repr)
    assert preserves_conflicting_columns(rows)
    assert remove_repeated_lines(edge_case_df.limit(0)).count() == 0
