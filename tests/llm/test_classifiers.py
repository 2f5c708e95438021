import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm.language_id import (
    fit_language_identifier,
    fit_svm,
    identify_languages,
)
from riskloom.llm.quality import FEATURES, Ranker, score_quality
from riskloom.llm.samples import balanced_sample
from riskloom.operators.small_tables import local_table
from tests.llm.corpora import (
    collect_by_id,
    documents,
    random_text_from_syllables,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

# Synthetic languages labelled with real language codes. Languages in the same family share most syllables.
SYLLABLES = {
    "de": "sch ein ung ver ich st ü",
    "nl": "sch ein ung ver ij aa oe",
    "es": "la ra do que mi ción ñ",
    "it": "la ra do que mi zio gli",
    "xx": "ко ля ми ту ж",
}


def make_multilingual_df(spark, ids: range):
    codes = [list(SYLLABLES)[doc_id % 5] for doc_id in ids]
    rows = [
        (doc_id, random_text_from_syllables(SYLLABLES[code], 25, doc_id), code)
        for doc_id, code in zip(ids, codes)
    ]
    return local_table(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(
        make_multilingual_df(spark, range(400)), max_examples=200
    )


def test_predicts_family_and_language_for_held_out_texts(spark, identifier):
    assert [classifier.classes for classifier in identifier.within] == [
        ("de", "nl"),
        ("es", "it"),
        ("xx",),
    ]
    rows = identify_languages(
        make_multilingual_df(spark, range(1000, 1300)), identifier
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.lang_score <= 1 for row in rows)
    assert {row.lang_family for row in rows if row.lang in ("es", "it")} == {"romance"}


def test_svm_maximizes_margin():
    features = np.array([[0.6, 0.8], [1, 0], [-0.6, 0.8], [-1, 0]], np.float32)
    assert fit_svm(
        features, np.arange(4), np.array([1.0, 1, -1, -1]), seed=0
    ) == pytest.approx([1 / 0.6, 0], abs=0.05)


def test_language_identification_handles_edge_cases(spark, identifier):
    mostly_italian = f"{random_text_from_syllables(SYLLABLES['de'], 2000, 1)} {random_text_from_syllables(SYLLABLES['it'], 100_000, 2)}"
    texts = [None, "", "12 ?! ½", mostly_italian, "коля", "коля", "коля"]
    edge_case_df = with_conflicting_columns(
        documents(spark, texts, [1, 2, 3, 4, 5, 5, None]), "lang_pred"
    )
    rows = identify_languages(edge_case_df, identifier).collect()
    assert {row.doc_id: row.lang_pred for row in rows} == {
        1: "und",
        2: "und",
        3: "und",
        4: "it",
        5: "xx",
        None: "xx",
    }
    assert len(rows) == 7 and preserves_conflicting_columns(rows)
    assert {row.lang_score for row in rows if row.lang_pred == "und"} == {0}
    assert identify_languages(edge_case_df.limit(0), identifier).count() == 0


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0)), ("de", ("de", 1))])
def test_fits_identifier_with_zero_or_one_language(spark, lang, expected):
    df = make_multilingual_df(spark, range(10)).withColumn(
        "lang", lit(lang).cast("string")
    )
    rows = identify_languages(df, fit_language_identifier(df)).collect()
    assert {(row.lang_pred, row.lang_score) for row in rows} == {expected}


def test_balanced_sample_caps_rows_per_class(spark):
    df = spark.range(3000).select(
        col("id").alias("doc_id"), (col("id") < 20).alias("rare")
    )
    assert dict(
        balanced_sample(df, "rare", 100, seed=1).groupBy("rare").count().collect()
    ) == {True: 20, False: 50}


def graded_text(doc_id: int) -> str:
    """Generate synthetic prose, deliberately corrupted in one of three ways for every fourth ID."""
    text = random_text_from_syllables(
        "an er th on re in st ou ed ly",
        random.Random(doc_id).randrange(30, 200),
        doc_id,
    )
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[0]} " * 80,
    ]
    return text if doc_id % 4 else corrupted_texts[doc_id % 3]


def labels(spark, rows):
    return local_table(spark, rows, "doc_id bigint, quality int")


def test_predicts_quality_for_unlabelled_documents(spark):
    corpus_df = documents(spark, [graded_text(doc_id) for doc_id in range(400)])
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)])
    rows = collect_by_id(score_quality(corpus_df, labels_df, max_examples=80))
    assert all(
        row.predicted == (doc_id % 4 > 0) == (row.score >= 0.7)
        for doc_id, row in rows.items()
    )

    ranked = sorted(
        score_quality(corpus_df, labels_df, drop_share=0.6).collect(),
        key=lambda row: row.strength,
    )
    assert [row.predicted for row in ranked] == [0] * 240 + [1] * 160


def test_ranker_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, len(FEATURES)))
    true_weights = np.linspace(-1, 1, len(FEATURES))
    first, second = rng.integers(20_000, size=(2, 40_000))
    first_wins = (
        rng.logistic(size=40_000) < (features[first] - features[second]) @ true_weights
    )
    ranker = Ranker.fit(
        features,
        np.where(first_wins, first, second),
        np.where(first_wins, second, first),
    )
    assert ranker.weights == pytest.approx(true_weights, abs=0.05)


def test_quality_scoring_handles_edge_cases(spark):
    text_with_corrupt_suffix = f"{graded_text(1)} {graded_text(12) * 3000}"
    texts = [
        *map(graded_text, range(40)),
        None,
        "",
        text_with_corrupt_suffix,
        graded_text(1),
        graded_text(1),
    ]
    edge_case_df = with_conflicting_columns(
        documents(spark, texts, [*range(40), 50, 51, 52, 1, None]), "score", "quality"
    )
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(40)] + [
        (0, 1),
        (3, None),
        (None, 1),
        (5, 7),
        (99, 0),
    ]
    rows = score_quality(
        edge_case_df, with_conflicting_columns(labels(spark, label_rows), "text")
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(texts) and all(0 <= score <= 1 for score in scores.values())
    assert scores[50] == scores[51] and scores[52] < 0.7 <= scores[None] == scores[1]
    assert {
        (row.score, row.predicted)
        for row in score_quality(edge_case_df, labels(spark, [])).collect()
    } == {(0.7, 1)}
    assert score_quality(edge_case_df.limit(0), labels(spark, label_rows)).count() == 0
