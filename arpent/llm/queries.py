"""Predefined jobs that each apply one operator, with production settings, to a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from arpent.llm import recipe
from arpent.llm.embedding_dedup import find_embedding_duplicates
from arpent.llm.language import fit_language_model, predict_language
from arpent.llm.neighbours import nearest_neighbours
from arpent.llm.token_counts import count_tokens
from arpent.llm.tokenizing import read_tokenizer_definition
from arpent.llm.toxicity import fit_toxicity_model, predict_toxicity
from arpent.operators.partitioning import repartition_if_needed


def _read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    return repartition_if_needed(spark.read.parquet(f"{folder}/{table_name}.parquet"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = recipe.plan_mix(_read_table(spark, folder))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = _read_table(spark, folder)
    held_out = _in_fold(2, 4)
    model = fit_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), predict_language(model).alias("verdict")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "verdict.ambiguous",
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    return recipe.find_near_duplicates(_read_table(spark, folder)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's number of near-duplicates with the same label, and its cluster representative."""
    return find_embedding_duplicates(
        _read_table(spark, folder, "embeddings"), threshold=0.98, within="label"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a checksum of the remaining text."""
    return recipe.strip_boilerplate(_read_table(spark, folder)).selectExpr(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return recipe.pack_training_sequences(_read_table(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        _read_table(spark, folder), read_tokenizer_definition("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", col("n_tokens") > 512)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels of the 20% marked ``held_out`` are excluded from training."""
    docs = _read_table(spark, folder)
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), predict_toxicity(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = _read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
