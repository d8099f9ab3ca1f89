"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 bits, and one binary logistic classifier per bit is trained on hashed
byte n-grams. Decoding picks the codeword with the lowest loss, weighting each bit by its classifier's accuracy on
that language (Escalera et al., "Loss-Weighted Decoding for Error-Correcting Output Coding", 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.corpus import map_texts, deduplicate_by_id

UNDETERMINED = "und"

_BUCKET_BITS = 12
_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_MASKS = (0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF)
_SLICE_BYTES = 1 << 20
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_MIN_PASSAGE_LENGTH = 12


def ngram_features(text: str) -> np.ndarray:
    """Return the square-root relative frequencies of hashed byte 1- to 4-grams, a unit vector for any text length."""
    data = b" " + text.lower().encode().translate(_LETTERS_ONLY) + b"   "
    ngrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(ngrams), _SLICE_BYTES):
        chunk = ngrams[start : start + _SLICE_BYTES].copy()
        for mask in _NGRAM_MASKS:
            counts += np.bincount(
                (chunk & mask) * 0x9E3779B1 >> 32 - _BUCKET_BITS, minlength=_BUCKETS
            )
    return np.sqrt(counts / (len(ngrams) * len(_NGRAM_MASKS)), dtype=np.float32)


def design_codewords(num_classes: int, seed: int = 0) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language.

    Uses an exhaustive code for up to six languages, and otherwise the best-separated of 200 random codes.
    """
    if num_classes <= 6:
        splits = np.arange(1, 1 << max(num_classes - 1, 0))
        return 2.0 * (splits >> np.arange(num_classes)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(
        2.0 * (np.arange(num_classes) % 2)[:, None] - 1,
        math.ceil(10 * math.log2(num_classes)),
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max()
    )


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model with per-language codewords and bit reliabilities, and per-bit classifier weights and biases."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins to language probabilities using each codeword's weighted logistic loss."""
        losses = np.logaddexp(0, -margins) @ (self.reliability * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (self.reliability * (self.codewords < 0)).T
        exp_scores = np.exp(
            -self.codewords.shape[1] * (losses - losses.min(axis=1, keepdims=True))
        )
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _fit_bit_classifiers(
    features: np.ndarray, labels: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per column of +1/-1 `labels` with AdaGrad, and return the weights and biases."""
    rng = np.random.default_rng(seed)
    feature_means = features.mean(axis=0)
    weights = np.zeros((_BUCKETS, labels.shape[1]), np.float32)
    biases = np.zeros(labels.shape[1], np.float32)
    accumulators = [np.full_like(weights, 1e-6), np.full_like(biases, 1.0)]
    for _ in range(12):
        for batch in np.array_split(
            rng.permutation(len(features)), math.ceil(len(features) / 64)
        ):
            inputs = features[batch] - feature_means
            targets = labels[batch].astype(np.float32)
            errors = (np.tanh((inputs @ weights + biases) / 2) - targets) / (
                2 * len(batch)
            )
            gradients = inputs.T @ errors + 1e-5 * weights, errors.sum(axis=0)
            for parameters, gradient, accumulator in zip(
                (weights, biases), gradients, accumulators
            ):
                accumulator += gradient**2
                parameters -= 0.5 * gradient / np.sqrt(accumulator)
    return weights, biases - feature_means @ weights


def _training_features(texts: pa.Array) -> Iterable:
    """Extract training features, cropping about half the texts to short passages so the model handles short inputs."""

    def random_crop(text: str) -> str:
        rng = np.random.default_rng(xxhash.xxh64_intdigest(text.encode()))
        length = (
            len(text)
            if rng.random() < 0.5
            else int(_MIN_PASSAGE_LENGTH * 2 ** rng.uniform(0, 4))
        )
        start = rng.integers(max(len(text) - length, 0) + 1)
        return text[start : start + length]

    return [
        [
            ngram_features(random_crop(text)).astype(np.float16).tobytes()
            for text in texts.to_pylist()
        ]
    ]


def fit_language_model(
    labelled: DataFrame,
    max_training_rows: int = 8000,
    rows_per_language: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train on the `text` and `lang` columns of a seeded, stratified sample with an equal quota per language.

    Samples about `rows_per_language` rows per language, or all rows of a rarer language, up to `max_training_rows`
    in total. Rows with a null ID, a null language or no letters are ignored.
    """
    valid_df = (
        deduplicate_by_id(labelled.select("doc_id", "lang", "text"))
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    lang_counts = dict(
        valid_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_training_rows + 1)
        .collect()
    )
    if len(lang_counts) > max_training_rows:
        raise ValueError(
            f"There are more languages than the {max_training_rows} training rows."
        )
    if not lang_counts:
        return LanguageModel(
            [], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros((_BUCKETS, 0)), np.zeros(0)
        )

    # Apply per-language sampling rates during the scan so a dominant language does not become a hot key.
    quota = min(max_training_rows // len(lang_counts), rows_per_language)
    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    sample_df = valid_df.filter(F.pmod(sample_hash, lang_count) < quota)
    features_df = map_texts(
        sample_df, _training_features, "features binary", keep=("doc_id", "lang")
    )
    rows = features_df.orderBy(sample_hash, "doc_id").limit(max_training_rows).collect()

    languages, classes = np.unique([row.lang for row in rows], return_inverse=True)
    features = np.array(
        [np.frombuffer(row.features, np.float16) for row in rows], np.float32
    )
    codewords = design_codewords(len(languages), seed)
    weights, biases = _fit_bit_classifiers(features, codewords[classes], seed)
    is_correct = (features @ weights + biases) * codewords[classes] > 0
    hits = np.array(
        [
            1.0 + is_correct[classes == index].sum(axis=0)
            for index in range(len(languages))
        ]
    )
    return LanguageModel(
        languages.tolist(),
        codewords,
        hits / hits.sum(axis=1, keepdims=True),
        weights,
        biases,
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_margin: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict each row's language, returning the `keep` columns, `lang_pred`, its probability `score` and `ambiguous`.

    Each prediction uses the full text and is independent of other rows. It is ambiguous if the top two probabilities
    differ by less than `min_margin`; ties go to the language that sorts first. If the text has no letters or the
    model has no languages, the result is `und` with score 0 and is flagged as ambiguous.
    """

    def predict(text: str) -> tuple[str, float, bool]:
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        probabilities = model.decode(
            (ngram_features(text) @ model.weights + model.biases)[None]
        )[0].tolist()
        *_, second_best, best = sorted([0.0, *probabilities])
        return (
            model.languages[probabilities.index(best)],
            best,
            best - second_best < min_margin,
        )

    schema = "lang_pred string, score double, ambiguous boolean"
    return map_texts(
        documents, lambda texts: zip(*map(predict, texts.to_pylist())), schema, keep
    )
