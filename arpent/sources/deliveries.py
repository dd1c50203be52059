"""Validate deliveries of raw source files with one record per line: report malformed lines and load valid files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType

from arpent.functions.binding import evaluate_once
from arpent.operators.partitioning import join_summary, union_all
from arpent.sources.csv_files import SOURCE_FORMATS, SourceFormat, quote_count_sql
from arpent.sources.folders import file_name_sql
from arpent.sources.tables import with_geometry
from arpent.storage import materialize

MAX_LINES_PER_FILE = 1_000_000
_DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"

log = logging.getLogger(__name__)


def _parse_lines(lines: DataFrame, source: SourceFormat) -> DataFrame:
    """Parse ``line_text`` into a typed ``record`` and add a rejection ``reason``, which is null for valid lines."""
    separator = source.separator
    fields = source.schema.fields
    split_expr = f"""IF(contains(line_text, '"'),
        regexp_extract_all(line_text || '{separator}', '((?:[^"{separator}]++|"[^"]*+")*+){separator}'),
        split(line_text, '{separator}'))"""
    unquote_expr = """CASE WHEN contains(raw, '"') THEN replace(regexp_replace(raw, '"((?:[^"]++|"")*+)"', '$1'), '""', '"')
        WHEN raw != '' THEN raw END"""
    parsed = lines.withColumn(
        "fields", evaluate_once(expr(f"transform({split_expr}, raw -> {unquote_expr})"))
    )

    field_exprs = [
        f"try_cast(get(fields, {i}) AS {field.dataType.simpleString()}) AS {field.name}"
        for i, field in enumerate(fields)
    ]
    error_conditions = {
        "open_quote": f"{quote_count_sql('line_text')} % 2 = 1",
        "field_count": f"size(fields) != {len(fields)}",
    }
    if numeric_indices := [
        i for i, field in enumerate(fields) if field.dataType == DoubleType()
    ]:
        error_conditions["bad_number"] = " OR ".join(
            f"get(fields, {i}) NOT RLIKE r'{_DECIMAL_PATTERN}'" for i in numeric_indices
        )
    if "wkt" in source.schema.names:
        wkt_expr = f"get(fields, {source.schema.names.index('wkt')})"
        parsed = with_geometry(parsed, wkt_expr)
        field_exprs = [*field_exprs, "geom"]
        error_conditions["bad_geometry"] = f"{wkt_expr} IS NOT NULL AND geom IS NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in error_conditions.items()
    )
    return parsed.selectExpr(
        *lines.columns,
        f"CASE {when_clauses} END AS reason",
        f"struct({', '.join(field_exprs)}) AS record",
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines (``dataset``, ``line_no``, ``line_text``) that would fail a load, with the ``reason``."""
    validated_dfs = (
        _parse_lines(
            lines.filter(f"dataset = '{dataset}' AND line_no != 1"), source
        ).drop("record")
        for dataset, source in SOURCE_FORMATS.items()
    )
    return union_all(validated_dfs).filter("reason IS NOT NULL")


def write_delivery_files(
    lines: DataFrame,
    dataset: str,
    folder: str,
    lines_per_volume: int = MAX_LINES_PER_FILE,
) -> None:
    """Write the lines of one dataset, in line order, to files under ``folder/file_name=<name>``.

    Large files are split into ``volume`` partitions, each with a header line, so they can be processed in parallel.
    """
    source = SOURCE_FORMATS[dataset]
    line_expr = "struct(line_no AS place, line_text AS value)"
    header_expr = (
        f"struct(0L AS place, '{source.separator.join(source.schema.names)}' AS value)"
    )
    volumes = lines.filter(col("dataset") == dataset).selectExpr(
        "file_name",
        f"(line_no - 1) DIV {lines_per_volume} AS volume",
        f"inline(IF(line_no > 1 AND (line_no - 1) % {lines_per_volume} = 0, array({header_expr}, {line_expr}), array({line_expr})))",
    )
    sorted_lines = volumes.repartition("file_name", "volume").sortWithinPartitions(
        "file_name", "volume", "place"
    )
    writer = (
        sorted_lines.drop("place")
        .write.partitionBy("file_name", "volume")
        .option("maxRecordsPerFile", 0)
    )
    writer.text(folder, compression=source.compression)


@dataclass(frozen=True)
class Delivery:
    """The ``records`` from all valid files, and the ``rejected`` files with their malformed line counts."""

    records: DataFrame
    rejected: DataFrame


def read_delivery(spark: SparkSession, folder: str, dataset: str) -> Delivery:
    """Load all uncompressed and gzip files under ``folder``, rejecting any file that contains a malformed line."""
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place",
        "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line_text",
    )
    staged = materialize(_parse_lines(lines, SOURCE_FORMATS[dataset]).drop("line_text"))
    file_stats = materialize(
        staged.groupBy("path")
        .agg(
            expr("min(place) AS header"),
            expr("count(reason) - int(min_by(reason IS NOT NULL, place)) AS faults"),
        )
        .selectExpr(
            "path",
            "header",
            f"{file_name_sql('path')} AS file_name",
            "sum(faults) OVER (PARTITION BY regexp_replace(path, '/volume=[^/]*/[^/]*$', '')) AS faulty_lines",
        )
    )
    rejected = (
        file_stats.filter("faulty_lines > 0")
        .select("file_name", "faulty_lines")
        .distinct()
    )
    if examples := rejected.take(20):
        log.warning(
            "Rejected %s files, among them: %s",
            dataset,
            ", ".join(sorted(row.file_name for row in examples)),
        )
    records = join_summary(
        staged, file_stats.filter("faulty_lines = 0"), ["path"]
    ).filter("NOT place <=> header")
    return Delivery(records.select("file_name", "record.*"), rejected)
