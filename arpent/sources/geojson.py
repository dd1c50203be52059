"""Read and write GeoJSON files, each containing one complete FeatureCollection."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit

from arpent.functions.binding import evaluate_once
from arpent.functions.geojson import from_geojson
from arpent.operators.partitioning import (
    join_summary,
    repartition_if_needed,
    repartition_by_keys,
)
from arpent.sources.folders import file_name_sql
from arpent.sources.records import JSON_MEMBERS, split_records
from arpent.storage import materialize

OPENING, CLOSING = '{"type":"FeatureCollection","features":[', "]}"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _serialize_feature_collections(
    batches: Iterator[pa.RecordBatch], in_folders: bool
) -> Iterator[pa.RecordBatch]:
    """Stream each group of consecutive rows with the same ``folder`` as the numbered lines of one FeatureCollection."""
    line_count = 0

    def make_line_batch(folder: str, lines: pa.Array) -> pa.RecordBatch:
        nonlocal line_count
        line_count += len(lines)
        line_numbers = pa.array(range(line_count - len(lines), line_count), pa.int64())
        return pa.record_batch(
            {
                "folder": pa.repeat(folder, len(lines)),
                "place": line_numbers,
                "value": lines,
            }
        )

    def iter_folder_runs() -> Iterator[tuple[str, pa.Array]]:
        for batch in batches:
            folder_runs = pc.run_end_encode(batch["folder"])
            bounds = itertools.pairwise([0, *folder_runs.run_ends.to_pylist()])
            for folder, (start, end) in zip(folder_runs.values.to_pylist(), bounds):
                yield folder, batch["feature"][start:end].cast(pa.string())

    for folder, group in itertools.groupby(iter_folder_runs(), key=lambda run: run[0]):
        yield make_line_batch(folder, pa.array([OPENING]))
        for run_index, (_, features) in enumerate(group):
            if run_index == 0:
                yield make_line_batch(folder, features[:1])
                features = features[1:]
            yield make_line_batch(
                folder, pc.binary_join_element_wise(",", features, "")
            )
        yield make_line_batch(folder, pa.array([CLOSING]))
    # Spark writes a file for the first partition even when it has no rows, so emit an empty collection.
    if not line_count and not in_folders and TaskContext.get().partitionId() == 0:
        yield make_line_batch("", pa.array([OPENING + CLOSING]))


def write_feature_collections(
    features: DataFrame,
    path: str,
    folder_by: str | None = None,
    single_file: bool = False,
    compression: str | None = None,
    line_end: str = "\n",
) -> None:
    """Write a ``feature`` column to a new folder, one Feature per line and one collection per file.

    ``folder_by`` names a non-null string column to partition the output by. ``single_file`` streams each folder's
    features through one task; otherwise each task writes its own files. Set ``line_end`` to a space to write each
    file as a single line.
    """
    if folder_by is None and features.isEmpty():
        features.sparkSession.range(1, numPartitions=1).select(
            lit(OPENING + CLOSING)
        ).write.text(path, compression)
        return
    features = features.selectExpr(f"{folder_by or repr('')} AS folder", "feature")
    if single_file:
        features = (
            features.repartition("folder") if folder_by else features.repartition(1)
        )
    serialize = partial(_serialize_feature_collections, in_folders=bool(folder_by))
    schema = "folder string, place bigint, value string"
    if folder_by:
        lines = (
            features.sortWithinPartitions("folder")
            .mapInArrow(serialize, schema)
            .withColumnRenamed("folder", folder_by)
        )
        writer = (
            lines.sortWithinPartitions(folder_by, "place")
            .drop("place")
            .write.partitionBy(folder_by)
        )
    else:
        writer = features.mapInArrow(serialize, schema).select("value").write
    writer.option("maxRecordsPerFile", 0).text(path, compression, line_end)


def parse_features(df: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Replace the ``feature`` JSON with ``feature_id``, string ``properties``, ``geometry`` JSON and ``geom``."""
    schema = f"id STRING, geometry STRING, properties STRUCT<{', '.join(f'{name}: STRING' for name in properties)}>"
    passthrough_cols = [name for name in df.columns if name != "feature"]
    return (
        df.withColumn("feature", evaluate_once(from_json("feature", schema)))
        .selectExpr(
            *passthrough_cols,
            "feature.id AS feature_id",
            "feature.properties.*",
            "feature.geometry",
        )
        .withColumn("geom", evaluate_once(from_geojson("geometry")))
    )


def read_raw_feature_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ``write_feature_collections`` output as ``path`` and raw ``feature`` JSON. Large files are splittable."""
    lines = spark.read.text(paths).selectExpr(
        "_metadata.file_path AS path", "trim(LEADING ',' FROM value) AS feature"
    )
    return lines.filter("""startswith(feature, '{"type":"Feature",')""")


def read_feature_lines(
    spark: SparkSession, paths: str | list[str], properties: Sequence[str]
) -> DataFrame:
    """Read and parse the Features written by ``write_feature_collections``, keeping their source ``path``."""
    return parse_features(read_raw_feature_lines(spark, paths), properties)


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write each ``geojson`` string to its own file under ``folder/file_name=<name>``."""
    repartition_if_needed(documents).selectExpr(
        "file_name", "coalesce(geojson, '')"
    ).write.partitionBy("file_name").text(folder)


@dataclass(frozen=True)
class ParsedDocuments:
    """The ``features`` from readable documents, and all ``files`` with a failure ``reason`` for unreadable ones."""

    features: DataFrame
    files: DataFrame

    @property
    def unreadable(self) -> DataFrame:
        return self.files.filter("reason IS NOT NULL").distinct()


def _parse_json_sql(text: str, fields_ddl: str = "") -> str:
    """Build SQL to parse ``text`` as ``document``. ``complete`` detects trailing content, which the parser ignores."""
    wrapped = f"""'{{"document":' || {text} || ',"complete":true}}'"""
    return (
        f"from_json({wrapped}, '{fields_ddl} complete BOOLEAN', {_STRICT_JSON_OPTIONS})"
    )


def _validate_documents(records: DataFrame) -> DataFrame:
    """Return each file's failure ``reason`` or, if it is readable, the record number ``span`` of its features.

    To keep the parsed JSON small, each document is reduced to a skeleton without the members of its nested arrays and
    objects. Each array's contents are replaced by the numbers of its first and closing records.
    """
    placeholder_expr = """CASE mark WHEN '[' THEN '[' || (number + int(is_blank)) || ',' WHEN '{' THEN '{"":'
        WHEN '' THEN body ELSE number || mark || body END"""
    files = records.groupBy("path").agg(
        expr(
            f"sort_array(collect_list(struct(number, is_blank, {placeholder_expr} AS text)) FILTER (WHERE mark != ','))"
        ).alias("frame"),
        expr("bool_and(is_sound) AS is_sound"),
    )
    skeleton_expr = _parse_json_sql(
        "array_join(frame.text, '')", "document STRUCT<features: ARRAY<BIGINT>>,"
    )
    missing_members_expr = "filter(frame, (part, i) -> part.is_blank AND get(frame, i + 1).number != part.number + 1)"
    reason_expr = f"""CASE WHEN NOT is_sound OR size({missing_members_expr}) > 0 OR outline.complete IS NULL THEN 'not_json'
        WHEN outline.document.features IS NULL THEN 'no_features' END"""
    return files.withColumn("outline", evaluate_once(expr(skeleton_expr))).selectExpr(
        "path",
        f"{file_name_sql('path')} AS file_name",
        f"{reason_expr} AS reason",
        "outline.document.features AS span",
    )


def read_documents(
    spark: SparkSession, path: str, properties: Sequence[str]
) -> ParsedDocuments:
    """Read each file at or under ``path`` as a FeatureCollection, regardless of formatting. ``feature_no`` is 1-based.

    Large documents are split across tasks, and each task holds at most one feature or chunk in memory at a time.
    """
    is_value, is_member = (
        f"{_parse_json_sql(text)}.complete IS NOT NULL"
        for text in ("body", "'{' || body || '}'")
    )
    records = materialize(
        repartition_by_keys(split_records(spark, path, JSON_MEMBERS))
        .selectExpr("*", "IF(number = 0, '', left(text, 1)) AS mark")
        .selectExpr("path", "number", "mark", "substr(text, 1 + length(mark)) AS body")
        .selectExpr(
            "*", r"mark IN ('[', '{', ',') AND body RLIKE r'^\s*+$' AS is_blank"
        )
        .selectExpr(
            "*",
            f"IF(is_blank, mark != ',', mark IN ('', ']', '}}') OR {is_value} OR {is_member}) AS is_sound",
        )
    )
    files = materialize(_validate_documents(records))
    features = join_summary(records, files.filter("reason IS NULL"), ["path"]).filter(
        "number >= span[0] AND number < span[1]"
    )
    features = features.selectExpr(
        "file_name", "number - span[0] + 1 AS feature_no", "body AS feature"
    )
    return ParsedDocuments(
        parse_features(features, properties), files.select("file_name", "reason")
    )
