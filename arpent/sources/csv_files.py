"""Read and write UTF-8 CSV files with a header. An unquoted empty field is null; a quoted one is an empty string."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv
from pyspark.sql.types import StructType

from arpent.functions.binding import evaluate_once
from arpent.operators.partitioning import repartition_by_keys
from arpent.schemas import TABLE_SCHEMAS
from arpent.sources.records import CSV_LINES, split_records
from arpent.storage import get_file_size

GZIP_BYTES_PER_TASK = 128 << 20

# Spark needs a dedicated nullValue to distinguish null from an empty string. These noncharacters never occur in text.
_SENTINEL_CHARS = "\ufffe\uffff"


class MalformedFileError(ValueError):
    """Raised when a file-level error prevents a CSV file from being loaded."""


@dataclass(frozen=True)
class SourceFormat:
    """CSV format settings for one of the four source tables."""

    table: str
    separator: str = ","
    compression: str | None = None

    @property
    def schema(self) -> StructType:
        return TABLE_SCHEMAS[self.table]


SOURCE_FORMATS = {
    "addresses": SourceFormat("addresses", ";", "gzip"),
    "zones": SourceFormat("zones"),
    "registry": SourceFormat("postal_registry"),
    "municipalities": SourceFormat("municipalities"),
}


def quote_count_sql(text: str) -> str:
    return f"""(octet_length({text}) - octet_length(replace({text}, '"')))"""


def write_csv(
    df: DataFrame,
    path: str,
    separator: str = ",",
    compression: str | None = None,
    **options,
) -> None:
    """Write CSV files with headers to a new folder, preserving leading and trailing whitespace."""
    df.write.options(**options).csv(
        path,
        header=True,
        sep=separator,
        escape='"',
        lineSep="\n",
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _has_multiline_records(lines: DataFrame) -> bool:
    """Check for multiline records. Raise on an unclosed quote, which would parse the rest of the file as one value."""
    quoted_lines = lines.filter(col("value").contains('"'))
    unbalanced_counts = (
        quoted_lines.filter(f"{quote_count_sql('value')} % 2 = 1")
        .groupBy("_metadata.file_path")
        .count()
    )
    multiline_file_count, malformed_path = unbalanced_counts.selectExpr(
        "count(*)", "min(file_path) FILTER (WHERE count % 2 = 1)"
    ).first()
    if malformed_path:
        raise MalformedFileError(f"A quote is never closed in {malformed_path}")
    return multiline_file_count > 0


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read CSV files, applying ``schema`` by position. A malformed record fails any job that reads all columns.

    Large files are split across tasks. Spark's built-in reader can only split uncompressed files with one record per
    line, so files with quoted line breaks and large gzip files are split into records before parsing.
    """
    options = {
        "sep": separator,
        "escape": '"',
        "mode": "FAILFAST",
        "nullValue": _SENTINEL_CHARS,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    lines = spark.read.text(path)
    gzip_sizes = (
        get_file_size(spark, file)
        for file in lines.inputFiles()
        if file.endswith(".gz")
    )
    if not _has_multiline_records(lines) and all(
        size <= GZIP_BYTES_PER_TASK for size in gzip_sizes
    ):
        return spark.read.schema(schema).csv(path, header=True, **options)
    records = (
        split_records(spark, path, CSV_LINES)
        .filter("number > 0")
        .selectExpr(r"btrim(text, '\r\n') AS text")
    )
    parsed = from_csv(
        "text", schema if isinstance(schema, str) else schema.simpleString(), options
    )
    return (
        repartition_by_keys(records.filter("text != ''"))
        .select(evaluate_once(parsed).alias("record"))
        .select("record.*")
    )
