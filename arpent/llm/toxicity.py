"""Toxicity scoring with averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017).

Each text is represented as a bag of words and their character n-grams. A misspelling unseen in training still shares
n-grams with the intended word, so it gets a similar vector.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from arpent.kernels.arrays import expand_groups, offsets
from arpent.llm.documents import chunk_by_size
from arpent.llm.learning import (
    collect_texts,
    sample_balanced,
    hashed_ngrams,
    minimize_adam,
)

_BUCKET_BITS = 21
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_LENGTHS = range(3, 7)
_BYTES_PER_CHUNK = 1 << 20
_SLOW_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class _SubwordBags:
    """Texts as bags of hashed subwords. Each distinct word is split once, and texts reference words by index."""

    texts: int
    words: int
    use_text: np.ndarray
    use_word: np.ndarray
    subword_word: np.ndarray
    subword_bucket: np.ndarray

    def sums(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-bucket ``values`` over each text's subwords, or count the subwords if ``values`` is None."""
        per_word = np.bincount(
            self.subword_word,
            None if values is None else values[self.subword_bucket],
            self.words,
        )
        return np.bincount(self.use_text, per_word[self.use_word], self.texts)

    def shares(
        self, bucket_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct (text, bucket) pairs for ``bucket_mask``, with the bucket's relative frequency in the text."""
        selected = np.flatnonzero(bucket_mask[self.subword_bucket])
        selected = selected[np.argsort(self.subword_word[selected], kind="stable")]
        sizes = np.bincount(self.subword_word[selected], minlength=self.words)
        word_keys, word_counts = np.unique(
            self.use_text * self.words + self.use_word, return_counts=True
        )
        text_idx, word_idx = np.divmod(word_keys, self.words)
        group_idx, position = expand_groups(sizes[word_idx])
        bucket = self.subword_bucket[selected][
            offsets(sizes)[word_idx][group_idx] + position
        ]
        bucket_keys, inverse = np.unique(
            text_idx[group_idx] * _NUM_BUCKETS + bucket, return_inverse=True
        )
        text_idx, bucket = np.divmod(bucket_keys, _NUM_BUCKETS)
        return (
            text_idx,
            bucket,
            np.bincount(inverse, word_counts[group_idx]) / self.sums()[text_idx],
        )


def _iter_subword_bags(texts: pa.Array) -> Iterator[tuple[int, _SubwordBags]]:
    """Yield the start index and subword bags of each size-limited chunk of ``texts``."""
    for rows in chunk_by_size(pc.binary_length(texts), _BYTES_PER_CHUNK):
        token_lists = pc.utf8_split_whitespace(
            pc.utf8_lower(pc.fill_null(texts[rows], ""))
        )
        tokens = pc.ascii_trim(
            token_lists.flatten(), string.punctuation
        ).dictionary_encode()
        words = [word and f"<{word}>" for word in tokens.dictionary.to_pylist()]
        word_buckets = np.array(
            [zlib.crc32(word.encode()) % _NUM_BUCKETS for word in words], np.int32
        )
        non_empty = np.flatnonzero(
            pc.binary_length(tokens.dictionary).to_numpy()
        ).astype(np.int32)
        subwords = zip(
            (non_empty, word_buckets[non_empty]),
            *hashed_ngrams(words, _NGRAM_LENGTHS, _BUCKET_BITS),
        )
        text_idx = pc.list_parent_indices(token_lists).to_numpy()
        word_idx = tokens.indices.to_numpy()
        yield rows.start, _SubwordBags(
            len(token_lists),
            len(words),
            text_idx,
            word_idx,
            *map(np.concatenate, subwords),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A clean/toxic softmax classifier over subword embeddings. Buckets not in ``buckets`` have a zero embedding."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. The linear layer commutes with averaging, so it is applied first."""
        logits = np.zeros(_NUM_BUCKETS, np.float32)
        logits[self.buckets] = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        means = [
            bags.sums(logits) / np.maximum(bags.sums(), 1)
            for _, bags in _iter_subword_bags(texts)
        ]
        margin = np.concatenate([[], *means]) + self.bias[1] - self.bias[0]
        return np.exp(-np.logaddexp(0, -margin))


def _log_likelihood_ratios(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of each bucket overrepresented in toxic texts, and zero for all others."""
    doc_freq = np.zeros(_NUM_BUCKETS, np.int32)
    toxic_freq = np.zeros(_NUM_BUCKETS, np.int32)
    all_buckets = np.ones(_NUM_BUCKETS, bool)
    for start, bags in _iter_subword_bags(texts):
        text_idx, bucket, _ = bags.shares(all_buckets)
        np.add.at(doc_freq, bucket, np.int32(1))
        np.add.at(toxic_freq, bucket[is_toxic[start + text_idx] == 1], np.int32(1))
    base_rate = toxic_freq.sum() / max(doc_freq.sum(), 1)
    overrepresented = np.flatnonzero(toxic_freq > doc_freq * base_rate)
    total = doc_freq[overrepresented]
    toxic = toxic_freq[overrepresented]
    clean = total - toxic
    llr = np.zeros(_NUM_BUCKETS, np.float32)
    llr[overrepresented] = toxic * np.log(toxic / total / base_rate) + clean * np.log(
        np.maximum(clean, 1) / total / (1 - base_rate)
    )
    return llr


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 6000,
    max_bytes: int = 32 << 20,
    max_features: int = 4096,
    embedding_dim: int = 8,
    num_steps: int = 100,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax on a sample of at most ``max_rows`` rows and ``max_bytes`` of text.

    ``labels`` contains ``doc_id`` and ``label_col``, where any nonzero value means toxic. Null labels and labels
    without text are dropped. Duplicate or conflicting labels count as separate examples. Both classes are weighted
    equally.

    The signal from a few abusive words is diluted by the rest of a text, so only the ``max_features`` buckets with
    the highest log-likelihood ratio get an embedding, each with a learning rate proportional to its ratio. To avoid
    overfitting a small sample to spurious subwords, the number of buckets trained at the full rate is capped at the
    number of examples. If no feature separates the classes, every text gets the smoothed fraction of toxic rows,
    which is 1/3 for an empty sample.
    """
    binary_labels = labels.select(
        "doc_id", (col(label_col).cast("int") != 0).cast("int").alias("label")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sample_balanced(binary_labels, max_rows)), "doc_id"
    )
    sample = collect_texts(sampled_docs, max_rows, max_bytes)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy()
    llr = _log_likelihood_ratios(texts, is_toxic)
    buckets = np.flatnonzero(llr > 0)
    buckets = np.sort(buckets[np.argsort(-llr[buckets], kind="stable")[:max_features]])
    embeddings = np.zeros((len(buckets), embedding_dim))
    output = np.random.default_rng(0).normal(0, embedding_dim**-0.5, (embedding_dim, 2))
    if not len(buckets):
        return ToxicityModel(
            buckets,
            embeddings,
            output,
            np.log(np.bincount(is_toxic, minlength=2) + [2, 1]),
        )

    bucket_mask = np.zeros(_NUM_BUCKETS, bool)
    feature_chunks = []
    bucket_mask[buckets] = True
    for start, bags in _iter_subword_bags(texts):
        text_idx, bucket, term_freq = bags.shares(bucket_mask)
        feature_chunks.append(
            (start + text_idx, np.searchsorted(buckets, bucket), term_freq)
        )
    text_idx, feature_idx, term_freq = map(np.concatenate, zip(*feature_chunks))
    targets = np.eye(2)[is_toxic]
    sample_weight = (0.5 / np.bincount(is_toxic))[is_toxic, None]

    def compute_gradients(
        embeddings: np.ndarray, output: np.ndarray, bias: np.ndarray
    ) -> list[np.ndarray]:
        logits = np.stack(
            [
                np.bincount(text_idx, column[feature_idx] * term_freq, len(is_toxic))
                for column in (embeddings @ output).T
            ],
            1,
        )
        logits += bias
        error = (
            np.exp(logits - np.logaddexp(*logits.T)[:, None]) - targets
        ) * sample_weight
        bucket_grads = np.stack(
            [
                np.bincount(feature_idx, column[text_idx] * term_freq, len(buckets))
                for column in error.T
            ],
            1,
        )
        return [bucket_grads @ output.T, embeddings.T @ bucket_grads, error.sum(0)]

    rank = np.argsort(np.argsort(-llr[buckets], kind="stable"))
    lr_scale = (
        llr[buckets]
        / llr.max()
        * np.where(rank < len(is_toxic), 1, _SLOW_LEARNING_RATE)
    )
    # Each subword is a tiny fraction of its text, so embeddings need a high learning rate to affect the score.
    bias = np.zeros(2)
    learning_rates = [50 * lr_scale[:, None], 0.01, 0.1]
    minimize_adam(
        compute_gradients, [embeddings, output, bias], learning_rates, num_steps
    )
    return ToxicityModel(buckets, embeddings, output, bias)


def predict_toxicity(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the probability that the text as a whole is toxic. Scoring is deterministic and needs no shuffle.

    A text that is null, empty or has no words produces an empty bag and is scored from the bias alone.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return arrow_udf(score, "double")(text_col)
