"""Production operator settings shared by the standalone jobs and the corpus pipeline."""

from pyspark.sql import DataFrame

from arpent.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from arpent.llm.mixing import mix_sources, prose_quality, round_robin_weights
from arpent.llm.packing import pack_documents
from arpent.llm.simhash import find_simhash_duplicates
from arpent.llm.tokenizing import read_tokenizer_definition


def strip_boilerplate(docs: DataFrame) -> DataFrame:
    """Remove every line that appears in ten or more documents."""
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents=10, keep_first=False)
    )


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Cluster documents whose SimHash fingerprints over four-word shingles are within Hamming distance 4."""
    return find_simhash_duplicates(docs, shingle_words=4, radius=4)


def plan_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size with round-robin source weights of 5, 2 and 1, preferring prose."""
    return mix_sources(
        docs,
        round_robin_weights([5, 2, 1]),
        budget=1.5,
        max_epochs=2,
        quality=prose_quality(),
    )


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens, using token id 1 as the end-of-document marker."""
    return pack_documents(
        docs, read_tokenizer_definition("word_bpe_49k.json"), capacity=4096, end_id=1
    )
