"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword of +1/-1 bits. One binary classifier on character n-grams predicts each bit, and
loss-weighted decoding (Escalera et al., 2010) picks the nearest codeword, which tolerates a few bit errors.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from arpent.llm.documents import chunk_by_size
from arpent.llm.learning import (
    collect_texts,
    sample_balanced,
    hashed_ngrams,
    minimize_adam,
)

UNDETERMINED = "und"

_FEATURE_BITS = 12
_NGRAM_LENGTHS = range(1, 4)
_BYTES_PER_CHUNK = 1 << 20
_SNIPPET_WORDS = (2, 4, 8, 16)
_L2_PENALTY = 1e-4


def build_codewords(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language: an exhaustive code for up to five languages, otherwise a Hadamard code."""
    if num_languages <= 5:
        bits = (
            np.arange(1, 2 ** max(num_languages - 1, 0))
            >> np.arange(num_languages)[:, None]
            & 1
        )
    else:
        bits = (
            np.bitwise_count(
                np.arange(1, 1 << (num_languages - 1).bit_length())
                & np.arange(num_languages)[:, None]
            )
            & 1
        )
    return np.where(bits, 1.0, -1.0)


def _extract_features(texts: list[str]) -> np.ndarray:
    """Return the square roots of each text's n-gram frequencies, which form a unit vector for any text length."""
    counts = np.zeros((len(texts), 1 << _FEATURE_BITS), np.float32)
    for text_idx, bucket in hashed_ngrams(
        [f" {text.lower()} " for text in texts], _NGRAM_LENGTHS, _FEATURE_BITS
    ):
        np.add.at(counts.reshape(-1), text_idx << _FEATURE_BITS | bucket, np.float32(1))
    counts /= counts.sum(1, keepdims=True)
    return np.sqrt(counts, out=counts)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one column of ``weights`` per bit of ``codes`` and per-language decoding weights in ``trust``."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language scores: the inverse squared weighted exponential loss, normalized to sum to 1."""
        scores = np.ones((len(texts), max(len(self.languages), 1)))
        if len(self.languages) > 1:
            # Even an empty text allocates a feature row, so count that towards the chunk size.
            for rows in chunk_by_size(
                pc.add(pc.binary_length(texts), 1 << _FEATURE_BITS), _BYTES_PER_CHUNK
            ):
                margins = (
                    _extract_features(texts[rows].to_pylist()) @ self.weights
                    + self.bias
                ) / 2
                loss = sum(
                    np.exp(-sign * margins) @ (self.trust * (self.codes == sign)).T
                    for sign in (1, -1)
                )
                scores[rows] = loss**-2
        return scores / scores.sum(1, keepdims=True)


def fit_language_model(
    labelled: DataFrame,
    label_col: str = "lang",
    max_rows: int = 2000,
    max_bytes: int = 32 << 20,
    steps: int = 60,
) -> LanguageModel:
    """Fit a logistic classifier for each bit on a sample of at most ``max_rows`` rows and ``max_bytes`` of text.

    Rows with a null label or no text are skipped. The sample is augmented with the first few words of each text so
    that the classifiers also handle short texts.
    """
    sampled_df = sample_balanced(
        labelled.select("doc_id", "text", col(label_col).alias("label")), max_rows
    )
    sample = collect_texts(sampled_df, max_rows, max_bytes)
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    codes = build_codewords(len(languages))
    weights = np.zeros((1 << _FEATURE_BITS, codes.shape[1]), np.float32)
    bias = np.zeros(codes.shape[1], np.float32)
    if len(languages) < 2:
        return LanguageModel(tuple(languages), codes, weights, bias, codes)

    texts = sample["text"].to_pylist()
    snippets = [
        re.match(rf"(?:\s*\S+){{0,{_SNIPPET_WORDS[row % len(_SNIPPET_WORDS)]}}}", text)[
            0
        ]
        for row, text in enumerate(texts)
    ]
    features, labels = _extract_features(texts + snippets), np.tile(labels, 2)
    feature_mean = features.mean(0)
    features -= feature_mean
    targets = codes[labels].astype(np.float32)
    class_counts = np.bincount(labels)
    sample_weight = (1 / len(languages) / class_counts)[labels, None].astype(np.float32)

    def compute_gradients(weights: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
        error = (
            -targets
            * sample_weight
            * np.exp(-np.logaddexp(0, targets * (features @ weights + bias)))
        )
        return [(error.T @ features).T + _L2_PENALTY * weights, error.sum(0)]

    minimize_adam(compute_gradients, [weights, bias], [0.5, 0.1], steps)
    is_correct = targets * (features @ weights + bias) > 0
    decoding_weights = (np.eye(len(languages))[labels].T @ is_correct + 1) / (
        class_counts[:, None] + 2
    )
    decoding_weights /= decoding_weights.sum(1, keepdims=True)
    return LanguageModel(
        tuple(languages),
        codes,
        weights.astype(float),
        bias - feature_mean @ weights,
        decoding_weights,
    )


def predict_language(
    model: LanguageModel, text_col: str = "text", min_margin: float = 0.05
) -> Column:
    """Predict the language of the full text as a struct of ``lang``, ``score`` (0 to 1), ``ambiguous`` and ``accepted``.

    A text is ambiguous if the top score exceeds the second by less than ``min_margin``; ties are broken by language
    name. A text that is null, empty or has no letters is ``und`` with score 0. Any unambiguous text containing a
    letter is accepted, so a model trained on no languages predicts ``und`` but rejects no such text.
    Identical texts get identical predictions, and no shuffle is required.
    """
    languages = np.array(model.languages or [UNDETERMINED], object)

    def identify(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Round off floating-point noise in the matrix products, which varies with a text's position in its batch.
        scores = model.chances(texts).round(9)
        second_best, best = np.sort(np.pad(scores, [(0, 0), (1, 0)]))[:, -2:].T
        ambiguous = has_letter & (best - second_best < min_margin)
        fields = {
            "lang": pa.array(
                np.where(has_letter, languages[scores.argmax(1)], UNDETERMINED),
                pa.string(),
            ),
            "score": pa.array(best * has_letter * bool(model.languages)),
            "ambiguous": pa.array(ambiguous),
            "accepted": pa.array(has_letter & ~ambiguous),
        }
        return pa.StructArray.from_arrays(fields.values(), names=list(fields))

    return arrow_udf(
        identify, "lang string, score double, ambiguous boolean, accepted boolean"
    )(text_col)
