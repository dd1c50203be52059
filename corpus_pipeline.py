"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table folder. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from arpent.llm import recipe
from arpent.llm.documents import DOC_KEY, replicate_rows
from arpent.llm.language import fit_language_model, predict_language
from arpent.llm.mixing import apply_mix
from arpent.operators.partitioning import repartition_if_needed
from arpent.storage import scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null or contains no letters, or whose language is ambiguous.

    The model is trained on documents with a ``lang`` label and classifies every document from its text alone.
    """
    return repartition_if_needed(docs).filter(
        predict_language(fit_language_model(docs))["accepted"]
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip boilerplate lines and update ``n_chars`` where the text changed. Rows are kept even if no text remains."""
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    stripped = recipe.strip_boilerplate(docs)
    return stripped.select(
        when(col("n_dropped") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form a single cluster."""
    canonical_keys = (
        recipe.find_near_duplicates(repartition_if_needed(docs))
        .filter("kept")
        .select(*DOC_KEY)
        .distinct()
    )
    return replicate_rows(docs, canonical_keys.withColumn("copies", lit(1)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mixture weights. Each appears zero, one or two times and keeps its original id."""
    return apply_mix(docs, recipe.plan_mix(repartition_if_needed(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into training sequences. A document that appears twice is packed twice."""
    return recipe.pack_training_sequences(repartition_if_needed(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        output_path = f"{scratch_folder(spark, name)}/rows"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
