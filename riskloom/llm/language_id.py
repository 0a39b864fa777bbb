"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams.
Each SVM trains on only two classes, so it can focus on the features that distinguish closely
related languages. Each SVM is fitted in its own task.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    size,
    when,
    xxhash64,
)

from riskloom.llm.characters import CodePointBatch, lower_code, apply_text_udf
from riskloom.llm.documents import is_sample_candidate, pack_row, unpack_row
from riskloom.sources.scratch import materialize, scratch_scope
from riskloom.sources.tables import create_literal_table

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

FEATURE_BITS = 13

# Sigmoid slope that maps an SVM margin of 1 to a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0

# For reference, a confidence of 0.5 at both stages gives a score of 0.25.
MIN_SCORE = 0.3

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. Each SVM uses at most ``max_texts_per_side`` distinct texts per class.

    Texts are sampled by hash. Only the ``max_languages`` most frequent labels are learned.
    """

    max_texts_per_side: int = 2000
    max_languages: int = 200
    cost: float = 4.0
    epochs: int = 10
    seed: int = 42


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class labels (``rivals``) and a weight row per pair. Positive margins favour the first."""

    rivals: Sequence[str]
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's class with the most votes and that class's lowest pairwise confidence.

        Ties are broken by the largest minimum margin, then by class order.
        """
        n_classes = len(self.rivals)
        first, second = np.triu_indices(n_classes, 1)
        margins = np.full((len(features), n_classes, n_classes), np.inf)
        margins[:, first, second] = np.einsum("tf,pf->tp", features, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        confidences = 1 / (1 + np.exp(-CONFIDENCE_SLOPE * margins.min(axis=2)))
        preds = ((margins > 0).sum(axis=2) + confidences / 2).argmax(axis=1)
        return (
            np.array(self.rivals, object)[preds],
            confidences[range(len(preds)), preds],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: list[str]) -> pa.StructArray:
        """Predict the ``family``, ``language`` and ``score`` of each text."""
        features = _extract_ngram_features(texts)
        families, languages = np.full((2, len(texts)), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        has_letters = features.any(axis=1)
        if self.languages:
            families[has_letters], scores[has_letters] = self.families.play(
                features[has_letters]
            )
        for family, classifier in self.languages.items():
            in_family = has_letters & (families == family)
            languages[in_family], confidences = classifier.play(features[in_family])
            scores[in_family] *= confidences
        names = ["family", "language", "score"]
        return pa.StructArray.from_arrays([families, languages, scores], names)


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using labelled documents that contain at least one letter."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    with scratch_scope():
        sample = materialize(_build_training_sample(docs, settings))
        members: dict[str, list[str]] = {}
        for (code,) in sorted(sample.select("lang").distinct().collect()):
            members.setdefault(family_by_code.get(code, code), []).append(code)
        # One mapping per classifier, from each class label to the language codes it covers.
        class_maps = [
            members,
            *({code: [code] for code in codes} for codes in members.values()),
        ]
        pairs = [list(combinations(classes.values(), 2)) for classes in class_maps]
        weights = _fit_pairwise_classifiers(
            sample, [pair for group in pairs for pair in group], settings
        )
    blocks = np.split(weights, np.cumsum([len(group) for group in pairs]))
    family_clf, *lang_clfs = (
        OneVsOneClassifier(list(classes), block)
        for classes, block in zip(class_maps, blocks)
    )
    return LanguageModel(family_clf, dict(zip(members, lang_clfs)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``family_pred``, predicted from the text alone.

    The score, from 0 to 1, is the product of both stages' confidences. A text that is null or has
    no letters gets ``und`` and 0, as does every text if the model had no training data.
    """
    pred = apply_text_udf(model.predict, "family string, language string, score double")
    results = {
        "lang_pred": "found.language",
        "score": "found.score",
        "family_pred": "found.family",
    }
    return unpack_row(
        pack_row(docs, found=pred), {name: col(path) for name, path in results.items()}
    )


def _build_training_sample(docs: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample each language's lowest-hash texts, with sparse ``features`` and a 1-based ``rank``."""
    labelled = docs.select("lang", "text").filter(col("lang") != UNDETERMINED_LANGUAGE)
    hashed = labelled.withColumn("draw", xxhash64("text", lit(settings.seed)))
    # Duplicates and texts without letters are dropped, so they must not lower the sampling rate.
    n_texts = count_distinct(when(col("text").rlike(r"\p{L}"), col("draw")))
    lang_counts = hashed.groupBy("lang").agg(
        count("*").alias("n_rows"), n_texts.alias("n_texts")
    )
    top_languages = lang_counts.orderBy(desc("n_rows"), "lang").limit(
        settings.max_languages
    )
    candidates = (
        hashed.join(broadcast(top_languages), "lang")
        .filter(
            is_sample_candidate(
                col("draw"), col("n_texts"), settings.max_texts_per_side
            )
        )
        .dropDuplicates(["lang", "draw"])
    )
    features = apply_text_udf(
        _extract_sparse_features, "positions array<int>, values array<float>"
    )
    return (
        candidates.select("lang", "draw", features.alias("features"))
        .filter(size("features.positions") > 0)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= settings.max_texts_per_side)
    )


def _fit_pairwise_classifiers(
    sample: DataFrame, pairs: Sequence[tuple], settings: LanguageSettings
) -> np.ndarray:
    """Fit one weight row per class pair. Each class's quota is split evenly over its languages."""
    weights = np.zeros((len(pairs), 2**FEATURE_BITS), np.float32)
    if not pairs:
        return weights
    quota_rows = [
        (pair_id, code, sign, max(1, settings.max_texts_per_side // len(codes)))
        for pair_id, pair in enumerate(pairs)
        for sign, codes in zip((1, -1), pair)
        for code in codes
    ]
    schema = "duel int, lang string, sign int, quota int"
    quotas = create_literal_table(sample.sparkSession, quota_rows, schema)

    def fit(examples: pa.Table) -> pa.Table:
        ordered = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
        return pa.table(
            {"duel": examples["duel"][:1], "weights": [_fit_svm(ordered, settings)]}
        )

    examples = (
        sample.join(broadcast(quotas), "lang").filter("rank <= quota").groupBy("duel")
    )
    models = examples.applyInArrow(fit, "duel int, weights array<float>").toArrow()
    flat_weights = models["weights"].combine_chunks().flatten().to_numpy()
    weights[models["duel"].to_numpy()] = flat_weights.reshape(weights.shape)
    return weights


def _fit_svm(examples: pa.Table, settings: LanguageSettings) -> np.ndarray:
    """Fit a hinge-loss SVM on unit-norm rows by dual coordinate descent (Hsieh et al., 2008)."""
    positions, values = examples["features"].combine_chunks().flatten()
    rows = [
        (indices.values.to_numpy().astype(np.intp), sign * row_values.values.to_numpy())
        for indices, row_values, sign in zip(
            positions, values, examples["sign"].to_pylist()
        )
    ]
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    alphas = [0.0] * len(rows)
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for i in rng.permutation(len(rows)).tolist():
            (indices, signed), alpha = rows[i], alphas[i]
            new_alpha = min(
                max(alpha + 1 - float(weights[indices] @ signed), 0.0), settings.cost
            )
            if new_alpha != alpha:
                weights[indices] += (new_alpha - alpha) * signed
                alphas[i] = new_alpha
    return weights


def _extract_ngram_features(texts: list[str]) -> np.ndarray:
    """Return square-rooted relative frequencies of each text's hashed within-word 1- to 3-grams."""
    batch = CodePointBatch(texts)
    codes = batch.mapped(_normalize_code_point, np.uint32)
    positions = np.flatnonzero(codes)
    row_offsets = batch.owners(positions) << FEATURE_BITS
    hashes = np.zeros(len(positions), np.uint32)
    flat_indices = []
    for offset in (0, -1, 1):
        hashes = (
            (hashes ^ hashes >> np.uint32(15)) + codes.take(positions + offset)
        ) * _HASH_MULTIPLIER
        flat_indices.append(row_offsets + (hashes >> np.uint32(32 - FEATURE_BITS)))
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) << FEATURE_BITS
    )
    counts = counts.reshape(len(texts), -1).astype(np.float32)
    counts[[not any(map(str.isalpha, text)) for text in texts]] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _normalize_code_point(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for a word separator."""
    return lower_code(character) if unicodedata.category(character)[0] in "LM" else 0


def _extract_sparse_features(texts: list[str]) -> pa.StructArray:
    features = _extract_ngram_features(texts)
    rows, positions = np.nonzero(features)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    flat_arrays = (positions.astype(np.int32), features[rows, positions])
    list_arrays = [pa.ListArray.from_arrays(offsets, array) for array in flat_arrays]
    return pa.StructArray.from_arrays(list_arrays, ["positions", "values"])
