"""Exports a boundaries table as CSV and GeoJSON."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arpent.functions.geojson import to_feature
from arpent.functions.wkt import to_wkt
from arpent.session import run_concurrently
from arpent.sources.csv_files import read_csv, write_csv
from arpent.sources.geojson import (
    read_raw_feature_lines,
    read_feature_lines,
    write_feature_collections,
)
from arpent.sources.tables import with_geometry
from arpent.storage import Versions, materialize, scratch_scope

WKT_DECIMALS = 15

_CSV_SCHEMA = "code_postal string, wkt_geom string"


@dataclass(frozen=True)
class ExportFormat:
    """An export format: CSV with WKT geometries or GeoJSON, optionally gzipped and optionally as a single file."""

    file_format: str
    compressed: bool = False
    single_file: bool = False

    def __post_init__(self):
        if self.file_format not in ("csv", "geojson"):
            raise ValueError(
                f"Boundaries are exported as csv or geojson, not as {self.file_format}"
            )

    @property
    def file_name(self) -> str:
        """The file name used when the export is delivered as a single file."""
        return f"contours.{self.file_format}{'.gz' if self.compressed else ''}"

    def folder(self, base_path: str) -> str:
        return f"{base_path}/{self.file_format}{'_gzip' if self.compressed else ''}"

    def records(self, boundaries: DataFrame) -> DataFrame:
        """Serialize the boundaries to text. This is the expensive step and is the same for all exports of a format."""
        if self.file_format == "csv":
            return boundaries.select(
                "code_postal", to_wkt(decimals=WKT_DECIMALS).alias("wkt_geom")
            )
        return boundaries.select(to_feature(["code_postal"]).alias("feature"))

    def write(self, boundaries: DataFrame, base_path: str) -> None:
        self.write_records(self.records(boundaries), base_path)

    def write_records(self, records: DataFrame, base_path: str) -> None:
        folder = self.folder(base_path)
        compression = "gzip" if self.compressed else None
        if self.file_format == "csv":
            write_csv(
                records.repartition(1) if self.single_file else records,
                folder,
                compression=compression,
            )
        else:
            write_feature_collections(
                records, folder, single_file=self.single_file, compression=compression
            )

    def read_records(self, spark: SparkSession, base_path: str) -> DataFrame:
        """Read the exported ``records`` without parsing their geometry."""
        if self.file_format == "csv":
            return read_csv(spark, self.folder(base_path), _CSV_SCHEMA)
        return read_raw_feature_lines(spark, self.folder(base_path)).select("feature")

    def read(self, spark: SparkSession, base_path: str) -> DataFrame:
        return self.read_files(spark, self.folder(base_path))

    def read_files(self, spark: SparkSession, path: str) -> DataFrame:
        """Read exported files, returning ``code_postal``, the geometry text and the parsed ``geom``."""
        if self.file_format == "csv":
            return with_geometry(read_csv(spark, path, _CSV_SCHEMA), "wkt_geom")
        return read_feature_lines(spark, path, ["code_postal"]).select(
            "code_postal", "geometry", "geom"
        )


CSV = ExportFormat("csv")
GEOJSON = ExportFormat("geojson")
ALL_EXPORT_FORMATS = (
    CSV,
    GEOJSON,
    ExportFormat("csv", compressed=True),
    ExportFormat("geojson", compressed=True),
)


def write_exports(
    boundaries: DataFrame, base_path: str, exports: tuple[ExportFormat, ...]
) -> None:
    """Write the exports under ``base_path``, serializing the boundaries once per file format."""
    spark = boundaries.sparkSession

    def write_format(file_format: str) -> None:
        variants = [export for export in exports if export.file_format == file_format]
        records = variants[0].records(boundaries)
        records = materialize(records) if len(variants) > 1 else records
        run_concurrently(
            spark,
            *(partial(export.write_records, records, base_path) for export in variants),
        )

    with scratch_scope(spark):
        run_concurrently(
            spark,
            *(
                partial(write_format, name)
                for name in {export.file_format for export in exports}
            ),
        )


def publish_exports(
    boundaries: DataFrame,
    output: Versions,
    exports: tuple[ExportFormat, ...] = ALL_EXPORT_FORMATS,
) -> str:
    """Publish the exports as a new version that fully supersedes earlier ones, and return its folder."""
    with output.new() as folder:
        write_exports(boundaries, folder, exports)
    return folder
