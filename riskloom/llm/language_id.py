"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting with linear SVMs on hashed byte n-grams of the full text. Each classifier within a
family is trained on only two languages, so it learns the features that distinguish them rather than those they share.
"""

import itertools
import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from riskloom.llm.samples import balanced_sample
from riskloom.llm.staging import drops_its_steps, limit_python_batches, with_fields
from riskloom.llm.words import flat_bytes, text_slices

UNDETERMINED = "und"
LETTER = r"\p{L}"
FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
SLICE_BYTES = 1 << 18
SLICE_ROWS = 256
MAX_EXAMPLES = 4000
SVM_COST = 10.0
SVM_EPOCHS = 50
SVM_TOLERANCE = 0.05
# Lower bound on the odds at the margin, so that a model trained on few examples is not underconfident.
MIN_ODDS = 9

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "uz"),
}


@dataclass(frozen=True)
class OneVersusOne:
    """One linear SVM per pair of ``classes``. Each outputs the log-odds of the pair's first class."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, rows: np.ndarray, seed: int
    ) -> "OneVersusOne":
        """Fit on the given row indices, scaling weights so the margin maps to the odds of Platt's smoothed target."""
        classes = tuple(sorted(set(labels[rows])))
        pairs = list(itertools.combinations(classes, 2))
        weights = np.zeros((len(pairs), FEATURES))
        for coefs, (first, second) in zip(weights, pairs):
            pair_rows = rows[(labels[rows] == first) | (labels[rows] == second)]
            signs = np.where(labels[pair_rows] == first, 1.0, -1.0)
            coefs[:] = fit_svm(features, pair_rows, signs, seed) * math.log(
                max(len(pair_rows) / 2 + 1, MIN_ODDS)
            )
        return cls(classes, weights)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most votes and its probability from pairwise coupling.

        Ties are broken by probability, then by class order.
        """
        n_classes = len(self.classes)
        votes = np.zeros((n_classes, len(features)))
        odds_against = np.zeros((n_classes, len(features)))
        for (first, second), log_odds in zip(
            itertools.combinations(range(n_classes), 2), self.weights @ features.T
        ):
            for class_id, margin in ((first, log_odds), (second, -log_odds)):
                votes[class_id] += margin > 0
                odds_against[class_id] += np.exp(-margin)
        probs = 1 / (1 + odds_against)
        predicted_ids = np.argmax(votes + probs / 2, axis=0)
        return predicted_ids, probs[predicted_ids, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier, plus one language classifier per family."""

    family: OneVersusOne
    within: tuple[OneVersusOne, ...]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred``, ``lang_family`` and ``lang_score`` for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        families = np.full(len(texts), None, object)
        scores = np.zeros(len(texts))
        if self.within:
            valid_rows = np.flatnonzero(
                pc.match_substring_regex(texts, LETTER).fill_null(False)
            )
            features = ngram_features(texts.take(valid_rows))
            family_ids, family_probs = self.family.predict(features)
            for family_id, (family, classifier) in enumerate(
                zip(self.family.classes, self.within)
            ):
                language_ids, language_probs = classifier.predict(
                    features[family_ids == family_id]
                )
                rows = valid_rows[family_ids == family_id]
                languages[rows], families[rows] = (
                    np.array(classifier.classes, object)[language_ids],
                    family,
                )
                scores[rows] = family_probs[family_ids == family_id] * language_probs
        columns = [
            pa.array(languages, pa.string()),
            pa.array(families, pa.string()),
            scores,
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "lang_family", "lang_score"]
        )


@drops_its_steps
def fit_language_identifier(
    documents: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    seed: int = 42,
) -> LanguageIdentifier:
    """Train on the full ``text`` and the ``lang`` of at most ``max_examples`` documents, balanced by language.

    Rows with a null ``doc_id``, a null ``lang`` or no letters are skipped. If none remain, the model has no classes.
    """

    @arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        batches = (
            ngram_features(texts[rows])
            for rows in text_slices(texts, SLICE_BYTES, SLICE_ROWS)
        )
        return pa.array(
            [zlib.compress(vector, 1) for batch in batches for vector in batch],
            pa.binary(),
        )

    limit_python_batches(documents.sparkSession)
    valid_docs = documents.select("doc_id", "lang", "text").filter(
        col("text").rlike(LETTER)
    )
    sample = balanced_sample(valid_docs, "lang", max_examples, seed)
    examples = sorted(
        sample.select(
            "doc_id", "lang", encode_features(make_valid_utf8("text"))
        ).collect()
    )
    features = np.empty((len(examples), FEATURES), np.float32)
    for vector, (_, _, compressed) in zip(features, examples):
        vector[:] = np.frombuffer(zlib.decompress(compressed), np.float32)
    languages = np.array([example.lang for example in examples], object)
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    family_labels = np.array(
        [family_by_language.get(language, language) for language in languages], object
    )

    family_model = OneVersusOne.fit(
        features, family_labels, np.arange(len(family_labels)), seed
    )
    language_models = (
        OneVersusOne.fit(
            features, languages, np.flatnonzero(family_labels == name), seed
        )
        for name in family_model.classes
    )
    return LanguageIdentifier(family_model, tuple(language_models))


def identify_languages(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, ``lang_family`` and ``lang_score`` (a confidence from 0 to 1), using only ``text``.

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the model has no
    classes. Texts are never truncated, and ties go to the first label in sort order. Rows are independent, so ids may
    be null or duplicated. Other columns are preserved unless they share a name with an output column.
    """

    @arrow_udf("lang_pred string, lang_family string, lang_score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.predict(texts[rows])
                for rows in text_slices(texts, SLICE_BYTES, SLICE_ROWS)
            ]
        )

    limit_python_batches(documents.sparkSession)
    # Mark the UDF nondeterministic so it is evaluated once, even if the caller both filters on and selects its result.
    prediction = predict.asNondeterministic()(make_valid_utf8("text"))
    return with_fields(documents, prediction, "lang_pred", "lang_family", "lang_score")


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square roots of the relative frequencies of hashed within-word byte 2-4-grams."""
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), "  ", ""
        )
    )
    is_letter = (data >= 128) | (data - np.uint8(ord("a")) < 26)
    data = np.append(data * is_letter, np.zeros(4, np.uint8))
    starts = np.flatnonzero(is_letter) - 1
    fourgrams = np.ndarray(len(is_letter) + 1, "<u4", data, strides=(1,))[starts]
    trigrams = fourgrams & np.uint32(0xFFFFFF)
    row_offsets = np.repeat(
        np.arange(len(texts)) * FEATURES, np.diff(np.searchsorted(starts, offsets))
    )
    counts = np.zeros(len(texts) * FEATURES, np.float32)
    for ngrams in (
        trigrams >> np.uint32(8),
        trigrams,
        np.where(trigrams >> np.uint32(16), fourgrams, trigrams),
    ):
        buckets = ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)
        counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(
    features: np.ndarray, rows: np.ndarray, signs: np.ndarray, seed: int
) -> np.ndarray:
    """Fit a linear SVM with hinge loss by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Each feature vector must have unit L2 norm.
    """
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(SVM_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            vector, sign = features[rows[i]], signs[i]
            step = (
                min(max(duals[i] + 1 - sign * float(weights @ vector), 0), SVM_COST)
                - duals[i]
            )
            if step:
                duals[i] += step
                weights += np.float32(step * sign) * vector
                max_step = max(max_step, abs(step))
        if max_step < SVM_TOLERANCE:
            break
    return weights
