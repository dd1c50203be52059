"""Load tokenizers on executors and encode texts, tokenizing each distinct word only once."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from arpent.kernels.arrays import offsets
from arpent.llm.documents import chunk_by_size

_BYTES_PER_CALL = 1 << 16
_WORDS_PER_CALL = 128
_WORDS_PER_CHUNK = 1 << 17
_BYTES_PER_DICTIONARY = 48 << 20

# The published pre-tokenizer pattern for word-level BPE vocabularies. Its matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# These letters remain letters after normalization, so they form one pre-token, separate from trailing punctuation.
_SIMPLE_WORD_PATTERN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿΑ-ΡΣ-ώЀ-џ]+)(?P<rest>[[:punct:]]*)$"


def read_tokenizer_definition(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition. The file only needs to exist on the driver.

    ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Its parallelism is off by default, as Spark manages the cores."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encodes_words_independently(definition: str) -> bool:
    """Return whether the tokenizer is known to drop whitespace, so that a text can be encoded word by word."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    word_splitter = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    no_whitespace_tokens = all(
        token["content"].split() == [token["content"]]
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer == word_splitter
        and no_whitespace_tokens
        and bool(config["model"].get("end_of_word_suffix"))
    )


def iter_encodings(tokenizer: Tokenizer, strings: pa.Array) -> Iterator:
    """Yield an ``Encoding`` for each string, tokenizing in small batches without adding special tokens."""
    for rows in chunk_by_size(pc.binary_length(strings), _BYTES_PER_CALL):
        yield from tokenizer.encode_batch_fast(
            strings[rows].to_pylist(), add_special_tokens=False
        )


def encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the token IDs of each text."""
    return (
        np.array(encoding.ids, np.uint32)
        for encoding in iter_encodings(tokenizer, texts)
    )


def _gather_lists(
    ids: np.ndarray, starts: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the lists at ``indices`` from ``ids``, delimited by ``starts``. Return their flat values and offsets."""
    new_starts = offsets(starts[indices + 1] - starts[indices])
    return (
        ids[
            np.repeat(starts[indices] - new_starts[:-1], np.diff(new_starts))
            + np.arange(new_starts[-1])
        ],
        new_starts,
    )


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of ``words`` and the start offset of each word.

    Most words are an alphabetic stem with optional trailing punctuation. Distinct stems are joined, encoded in bulk
    and split again at end-of-word tokens. Only the distinct remainders have to be encoded individually.
    """
    stems, remainders = pc.extract_regex(words, _SIMPLE_WORD_PATTERN).flatten()
    stems = stems.dictionary_encode()
    remainders = pc.coalesce(remainders, words).dictionary_encode()
    batch_offsets = np.append(
        np.arange(0, len(stems.dictionary), _WORDS_PER_CALL), len(stems.dictionary)
    )
    joined_stems = pc.binary_join(
        pa.LargeListArray.from_arrays(batch_offsets, stems.dictionary),
        pa.scalar(" ", words.type),
    )
    stem_ids = np.concatenate(
        [np.empty(0, np.uint32), *encode_whole(tokenizer, joined_stems)]
    )
    remainder_ids = list(encode_whole(tokenizer, remainders.dictionary))

    suffix = tokenizer.model.end_of_word_suffix
    end_of_word_ids = [
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token.endswith(suffix)
    ]
    stem_sizes = np.diff(np.flatnonzero(np.isin(stem_ids, end_of_word_ids)), prepend=-1)
    # List 0 is an empty placeholder for words without a stem.
    starts = offsets(
        np.concatenate([[0], stem_sizes, [len(ids) for ids in remainder_ids]])
    )
    list_indices = [
        1 + pc.fill_null(stems.indices, -1).to_numpy(),
        1 + len(stem_sizes) + remainders.indices.to_numpy(),
    ]
    ids, starts = _gather_lists(
        np.concatenate([stem_ids, *remainder_ids]),
        starts,
        np.column_stack(list_indices).ravel(),
    )
    return ids, starts[::2]


def encode_by_words(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the token IDs of each text, deduplicating words before encoding them.

    Equivalent to ``encode_whole`` when ``encodes_words_independently`` is true, and several times faster.
    """
    for rows in chunk_by_size(pc.binary_length(texts), _BYTES_PER_DICTIONARY):
        words = pc.ascii_split_whitespace(texts[rows])
        word_counts = words.value_lengths()
        words = words.flatten().dictionary_encode()
        encoded_words = _encode_words(tokenizer, words.dictionary)
        word_offsets = offsets(word_counts.to_numpy())
        for chunk in chunk_by_size(word_counts, _WORDS_PER_CHUNK):
            bounds = word_offsets[chunk.start : chunk.stop + 1]
            ids, starts = _gather_lists(
                *encoded_words, words.indices[bounds[0] : bounds[-1]].to_numpy()
            )
            yield from np.split(ids, starts[bounds[1:-1] - bounds[0]])
