"""Exact token counts for a byte-level BPE tokenizer, without encoding whole documents.

BPE merges never cross pre-token boundaries, so a document's token count is the sum over its pre-tokens. Each distinct
pre-token in the corpus is tokenized once, and its token count is joined to the per-document pre-token frequencies.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    split,
    when,
)

from arpent.kernels.arrays import offsets
from arpent.llm.documents import chunk_by_size
from arpent.llm.tokenizing import iter_encodings, load_tokenizer
from arpent.storage import materialize

# The standard pre-tokenization regex for byte-level BPE.
_PRE_TOKEN_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A single space before an ASCII letter always starts a pre-token, regardless of the surrounding text.
_SAFE_SPLIT_PATTERN = r"(?<=[!-~])(?= [A-Za-z])"
_PRE_TOKENS_PER_CHUNK = 1 << 20
_MAX_COMMON_LENGTH = 32


def pre_tokenize(tokenizer: str, text_col: str = "text") -> Column:
    """Split text into an array of segments that ``tokenizer`` encodes independently.

    Text containing a special token, or characters newer than the JVM's Unicode tables, is split only at guaranteed
    pre-token boundaries. The tokenizer splits these longer segments further when they are counted.
    """
    config = json.loads(tokenizer)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_plain_byte_level
        or config["normalizer"]
        or any(token["rstrip"] or " " in token["content"] for token in added_tokens)
    ):
        raise ValueError(
            "Counting by pre-tokens needs a plain byte-level tokenizer without a normalizer"
        )
    text = coalesce(text_col, lit(""))
    needs_safe_split = reduce(
        Column.__or__,
        (text.contains(token["content"]) for token in added_tokens),
        text.rlike(r"\p{Cn}"),
    )
    pre_tokens = regexp_extract_all(text, lit(_PRE_TOKEN_PATTERN), 0)
    return when(needs_safe_split, split(text, _SAFE_SPLIT_PATTERN)).otherwise(
        pre_tokens
    )


def build_pre_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``uses``) and token count (``pieces``)."""

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_tokenizer = None
        for batch in batches:
            loaded_tokenizer = loaded_tokenizer or load_tokenizer(tokenizer)
            yield batch.append_column(
                "pieces",
                pa.array(
                    map(len, iter_encodings(loaded_tokenizer, batch["pre_token"])),
                    pa.int32(),
                ),
            )

    pre_tokens = docs.select(explode(pre_tokenize(tokenizer)).alias("pre_token"))
    vocabulary = pre_tokens.groupBy("pre_token").agg(count("*").alias("uses"))
    return vocabulary.mapInArrow(
        add_token_counts, "pre_token string, uses long, pieces int"
    )


def _is_common(vocabulary: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most ``limit`` of the most frequent short pre-tokens."""
    is_short = octet_length("pre_token") <= _MAX_COMMON_LENGTH
    frequency_bin = floor(4 * log2("uses"))
    for cutoff_bin, num_entries in (
        vocabulary.filter(is_short)
        .groupBy(frequency_bin)
        .count()
        .orderBy(frequency_bin.desc())
        .collect()
    ):
        if (limit := limit - num_entries) < 0:
            return is_short & (frequency_bin > cutoff_bin)
    return is_short


def _sum_common_tokens(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, sum the ``tokens`` of its common pre-tokens and collect the frequencies of its ``rare`` ones."""
    common_pre_tokens, common_counts = (
        column.combine_chunks() for column in common.value.columns
    )
    for input_batch in batches:
        for row_slice in chunk_by_size(
            input_batch["pre_tokens"].value_lengths(), _PRE_TOKENS_PER_CHUNK
        ):
            batch = input_batch[row_slice]
            pre_tokens = batch["pre_tokens"].flatten().dictionary_encode()
            num_distinct = max(len(pre_tokens.dictionary), 1)
            parent_idx = pc.list_parent_indices(batch["pre_tokens"]).to_numpy()
            pair_keys, frequency = np.unique(
                parent_idx * num_distinct + pre_tokens.indices.to_numpy(),
                return_counts=True,
            )
            doc_idx, dict_idx = np.divmod(pair_keys, num_distinct)
            token_counts = pc.fill_null(
                common_counts.take(
                    pc.index_in(pre_tokens.dictionary, common_pre_tokens)
                ),
                -1,
            ).to_numpy()[dict_idx]
            is_rare = token_counts < 0
            common_totals = np.bincount(
                doc_idx[~is_rare], (frequency * token_counts)[~is_rare], len(batch)
            ).astype(np.int64)
            rare_entries = pa.StructArray.from_arrays(
                [
                    pre_tokens.dictionary.take(dict_idx[is_rare]),
                    pa.array(frequency[is_rare]),
                ],
                ["pre_token", "frequency"],
            )
            rare_offsets = offsets(
                np.bincount(doc_idx[is_rare], minlength=len(batch))
            ).astype(np.int32)
            output_batch = batch.drop_columns("pre_tokens").append_column(
                "tokens", pa.array(common_totals)
            )
            yield output_batch.append_column(
                "rare", pa.ListArray.from_arrays(rare_offsets, rare_entries)
            )


def count_tokens(
    docs: DataFrame, tokenizer: str, max_common_entries: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, using ``tokenizer`` (a JSON definition).

    Token counts for at most ``max_common_entries`` pre-tokens are broadcast and joined map-side. This removes all hot
    keys and most of the data from the shuffle join that handles the remaining pre-tokens.

    No special tokens are added, and any that appear in the text count as one token each. Null text is treated as empty
    and counts as 0. Rows are counted independently, including duplicates and rows with a null id.
    """
    vocabulary = materialize(build_pre_token_counts(docs, tokenizer))
    is_common = _is_common(vocabulary, max_common_entries)
    common = docs.sparkSession.sparkContext.broadcast(
        vocabulary.filter(is_common).drop("uses").toArrow()
    )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    pre_tokenized = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), pre_tokenize(tokenizer).alias("pre_tokens")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, tokens long, rare array<struct<pre_token: string, frequency: long>>"
    partial_counts = pre_tokenized.mapInArrow(
        partial(_sum_common_tokens, common), schema
    )
    partial_counts = materialize(
        partial_counts.withColumn("row", monotonically_increasing_id())
    )

    rare_pre_tokens = partial_counts.select("row", inline("rare")).join(
        vocabulary.filter(~is_common), "pre_token"
    )
    rare_totals = rare_pre_tokens.groupBy("row").agg(
        expr("sum(frequency * pieces) AS rest")
    )
    return partial_counts.join(rare_totals, "row", "left").selectExpr(
        "doc_id", "n_bytes", "tokens + coalesce(rest, 0) AS n_tokens"
    )
