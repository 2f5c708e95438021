import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import jaccard_join, staging, tiles
from riskloom.llm.cliques import proven_cliques
from riskloom.llm.jaccard_join import (
    band_layout,
    drop_near_duplicates,
    similarity_classes,
)
from riskloom.llm.shingles import (
    Shingles,
    posterior_tail_probability,
    matches_needed,
    prune_candidate_pairs,
)
from riskloom.operators.small_tables import local_table
from tests.llm.corpora import (
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(
    texts: list[str], shingle_size: int, threshold: float
) -> list[tuple[int, int]]:
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        }
        for tokens in tokenized
    ]
    adjacency = [
        {
            i
            for i, right in enumerate(shingle_sets)
            if len(left & right) / len(left | right) >= threshold
        }
        for left in shingle_sets
    ]
    labels = list(range(len(texts)))
    while labels != (
        new_labels := [
            min(labels[neighbor] for neighbor in neighbors) for neighbors in adjacency
        ]
    ):
        labels = new_labels
    return [(label, len(neighbors) - 1) for label, neighbors in zip(labels, adjacency)]


def make_near_duplicates(count: int, seed: int) -> list[str]:
    """Generate texts with similarities on both sides of the threshold by changing up to three words of an earlier text."""
    rng = random.Random(seed)
    cluster = [words(80, seed)]
    while len(cluster) < count:
        cluster.append(list(rng.choice(cluster)))
        for _ in range(rng.randrange(4)):
            cluster[-1][rng.randrange(80)] = f"x{rng.random()}"
    return [" ".join(tokens) for tokens in cluster]


@pytest.mark.parametrize(
    "size, threshold, cell_documents, broadcast_bytes",
    [(5, 0.8, 16, 0), (2, 0.6, 512, 10**6)],
)
def test_near_duplicate_clusters_match_brute_force(
    spark, monkeypatch, size, threshold, cell_documents, broadcast_bytes
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(tiles, "CELLS_PER_LIST", 3)
    texts = make_near_duplicates(130, 1) + [
        text
        for seed in range(2, 40)
        for text in make_near_duplicates(seed % 5 + 1, seed)
    ]
    random.Random(0).shuffle(texts)
    actual = collect_by_id(
        similarity_classes(
            documents(spark, texts), size, threshold, cell_documents=cell_documents
        )
    )
    expected = brute_force_clusters(texts, size, threshold)
    assert [
        (actual[doc_id].class_id, actual[doc_id].n_links)
        for doc_id in range(len(texts))
    ] == expected


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record the number of tile visits planned by each join in the test."""
    counts = []

    def all_visits_spy(*args):
        visits_df = tiles.all_visits(*args)
        counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(jaccard_join, "all_visits", all_visits_spy)
    return counts


def make_large_clusters() -> list[str]:
    """Generate two large clusters. The second is a pure clique, so only links between its own cells connect it."""
    texts = [
        f"{random_text(79, seed)} x{i}"
        for seed, size in ((1, 400), (2, 160))
        for i in range(size)
    ]
    texts += make_near_duplicates(30, 1)
    random.Random(0).shuffle(texts)
    return texts


def test_large_cluster_is_deduplicated_exactly_without_full_self_join(spark, visits):
    texts = make_large_clusters()
    deduplicated = collect_by_id(
        drop_near_duplicates(documents(spark, texts), cell_documents=16)
    )
    assert (
        set(deduplicated) == {label for label, _ in brute_force_clusters(texts, 5, 0.8)}
        and len(deduplicated) > 3
    )
    assert visits[0] < 400**2 / 16 / 4


def test_large_cluster_link_counts_are_exact_without_full_self_join(
    spark, monkeypatch, visits
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    # The smallest id is linked to the whole first cluster, but is too far from its centre to be in its clique.
    texts = [
        " ".join(words(68, 1)),
        *make_large_clusters(),
        *make_large_clusters()[:40],
    ]
    docs_df = documents(spark, texts)
    actual = collect_by_id(
        similarity_classes(
            docs_df.union(docs_df.filter("doc_id < 9")), cell_documents=16
        ).distinct()
    )
    expected = brute_force_clusters(texts, 5, 0.8)
    assert [
        (actual[doc_id].class_id, actual[doc_id].n_links)
        for doc_id in range(len(texts))
    ] == expected
    assert expected[0][1] > 400 and visits[0] < 400**2 / 16 / 4


def test_clique_excludes_members_whose_similarity_could_fall_below_threshold(spark):
    # Of 100 shingles, two texts missing 9 each share at least 82, but two missing 11 each may share only 78.
    base_tokens = words(104, 1)
    variants = [
        base_tokens[11:],
        base_tokens[:-11],
        base_tokens[9:],
        base_tokens[:-9],
        *[base_tokens] * 5,
        words(104, 2),
    ]
    texts = [" ".join(tokens) for tokens in variants]
    digests = Shingles.of(pa.array(texts), 5).digests()[0].tolist()
    rows = [(doc_id, 0, 2, digests[doc_id]) for doc_id in range(len(texts))]
    members_df = local_table(
        spark, rows, "doc_id bigint, family bigint, copies bigint, digest bigint"
    )
    # The last id has a second row containing the cluster's central text, but that row is not its representative.
    docs_df = documents(spark, [*texts, texts[4]], [*range(10), 9])
    assert sorted(proven_cliques(docs_df, members_df, 5, 0.8).collect()) == [
        (doc_id, 2, 12) for doc_id in range(2, 9)
    ]
    assert proven_cliques(docs_df, members_df.limit(0), 5, 0.8).count() == 0


def test_pair_is_linked_at_threshold_but_not_below(spark):
    at_threshold = words(104, 1)
    below_threshold = words(104, 2)
    texts = [
        " ".join(tokens)
        for tokens in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    assert set(collect_by_id(drop_near_duplicates(documents(spark, texts)))) == {
        0,
        2,
        3,
    }


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**20 * (1 - grid) ** 12
    assert posterior_tail_probability(0.8, 20, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-6
    )
    (min_matches,) = matches_needed(0.8, 32, 1e-3)
    assert (
        posterior_tail_probability(0.8, min_matches - 1, 32)
        < 1e-3
        <= posterior_tail_probability(0.8, min_matches, 32)
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    texts = [
        " ".join(words(104, seed)[:size])
        for seed in range(200)
        for size in (104, 84, 44)
    ]
    bands, rows_per_band = band_layout(0.8, 1e-8)
    assert (1 - 0.8**rows_per_band) ** bands <= 1e-8
    minhashes = Shingles.of(pa.array(texts), 5).minhashes(bands * rows_per_band)
    full_text_ids = np.arange(0, 600, 3)
    min_matches = matches_needed(0.8, bands * rows_per_band, 1e-8)
    assert (
        minhashes[full_text_ids] == minhashes[full_text_ids + 1]
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert (
        len(
            prune_candidate_pairs(
                minhashes, full_text_ids, full_text_ids + 1, min_matches
            )
        )
        == 200
    )
    assert (
        len(
            prune_candidate_pairs(
                minhashes, full_text_ids, full_text_ids + 2, min_matches
            )
        )
        == 0
    )


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = random_text(120_000, 1)
    unrelated_text = random_text(40, 2)
    short_texts = ["Two words", "two\nwords", "two words", "two words", "two"]
    texts = [
        None,
        None,
        "",
        " ",
        *short_texts,
        long_text,
        f"{long_text} end",
        unrelated_text,
    ]
    edge_case_df = with_conflicting_columns(
        documents(spark, texts, [1, 2, 3, 4, 5, 6, 6, None, 7, 8, 9, 10]), "class_id"
    )
    rows = similarity_classes(
        edge_case_df.unionByName(edge_case_df.filter("doc_id = 9"))
    ).collect()
    singletons = [(doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4, None, 7, 10)]
    expected = [
        *singletons,
        (5, 5, 1),
        (6, 5, 1),
        (6, 5, 1),
        (8, 8, 1),
        (9, 8, 1),
        (9, 8, 1),
    ]
    assert sorted(
        [(row.doc_id, row.class_id, row.n_links) for row in rows], key=repr
    ) == sorted(expected, key=repr)
    assert preserves_conflicting_columns(rows)
    assert similarity_classes(edge_case_df.limit(0)).count() == 0
