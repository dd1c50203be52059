"""End-to-end pipeline from source files to exports, in stages that can be stopped, resumed and run by name."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull
from pyspark.sql.types import IntegerType

from arpent.functions.geometry import area
from arpent.operators.keys import validate_keys
from arpent.operators.labeling import label_zones
from arpent.operators.partitioning import union_all
from arpent.operators.projection import (
    build_default_crs_definitions,
    build_default_crs_lookup,
)
from arpent.plans.boundaries import BoundaryBuild, Settings, dissolve_zones
from arpent.plans.exports import ALL_EXPORT_FORMATS, ExportFormat, write_exports
from arpent.plans.loading import (
    SOURCE_TABLES,
    load_sources,
    read_loaded_sources,
    source_paths,
    write_source_files,
)
from arpent.schemas import GEOMETRY, make_struct_type
from arpent.session import run_concurrently
from arpent.sources.tables import Sources, read_table
from arpent.storage import (
    Versions,
    get_job_input_path,
    get_job_output,
    compute_listing_digest,
    commit_file,
    read_text_file,
    scratch_folder,
    scratch_scope,
    write_text_file,
)

STAGES = ("load", "label", "dissolve", "complete", "export")

# Pointer files in the result folder: the latest export, and the export published under the fixed file names.
CURRENT, PUBLISHED = "CURRENT", "PUBLISHED"
_LINEAGE_FILE = "_MADE_FROM"

_LABELLED_SHAPES_SCHEMA = make_struct_type("code_postal geom", geom=GEOMETRY)
_BOUNDARIES_SCHEMA = make_struct_type(
    "code_postal tier geom", tier=IntegerType(), geom=GEOMETRY
)

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """A stage failed. Its output was not published, and no downstream stage ran."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(
            f"The stage '{stage}' failed: {str(cause).strip().partition('\n')[0]}"
        )
        self.stage = stage


@contextmanager
def _wrap_stage_errors(stage: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageFailedError(stage, error) from error


def _collect_sorted_rows(small_table: DataFrame) -> list[str]:
    return sorted(map(repr, small_table.collect()))


@dataclass(frozen=True)
class Release:
    """A pipeline that reads the four sources from their paths and writes each stage to ``<result_folder>/<stage>``.

    The two CRS tables default to those for France and its overseas regions.
    """

    spark: SparkSession
    source_paths: Mapping[str, str]
    result_folder: str
    settings: Settings = Settings()
    exports: tuple[ExportFormat, ...] = ALL_EXPORT_FORMATS
    strict_wkt: bool = False
    crs_lookup: DataFrame | None = None
    crs_definitions: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "Release":
        """Create a release in the job output folder from Parquet tables, converted to their raw source formats."""
        raw_sources = Versions(spark, get_job_input_path(spark, "release-sources"))
        digest = compute_listing_digest(
            spark, [f"{folder}/{name}.parquet" for name in SOURCE_TABLES]
        )
        if (
            not raw_sources.number()
            or read_text_file(spark, f"{raw_sources.current()}/{_LINEAGE_FILE}")
            != digest
        ):
            with raw_sources.new() as source_folder:
                write_source_files(
                    {name: read_table(spark, folder, name) for name in SOURCE_TABLES},
                    source_folder,
                )
                write_text_file(spark, f"{source_folder}/{_LINEAGE_FILE}", digest)
        crs_tables = {
            name: read_table(spark, folder, name)
            for name in ("crs_lookup", "crs_definitions")
        }
        return cls(
            spark,
            source_paths(raw_sources.current()),
            get_job_output(spark, "release").root,
            **crs_tables,
        )

    def output(self, stage: str) -> Versions:
        if stage not in STAGES:
            raise ValueError(
                f"There is no stage '{stage}'; the stages are {', '.join(STAGES)}"
            )
        return Versions(self.spark, f"{self.result_folder}/{stage}")

    def run(self, until: str = STAGES[-1]) -> dict[str, bool]:
        """Run each stage whose output is incomplete, older than its input, or built from different files or settings.

        Returns whether each stage was reused. Updates the ``CURRENT`` pointer file to the latest export folder.
        """
        reused, input_version = {}, 0
        for stage in STAGES[: STAGES.index(until) + 1]:
            output = self.output(stage)
            lineage = self._made_from(stage)
            is_newer = output.number() > input_version
            reused[stage] = (
                is_newer
                and read_text_file(self.spark, f"{output.current()}/{_LINEAGE_FILE}")
                == lineage
            )
            if not reused[stage]:
                self._run_stage(stage, lineage)
            input_version = output.number()
        self._point_at_export(CURRENT)
        return reused

    def run_stage(self, stage: str) -> None:
        """Run one stage on the stored output of its upstream stages."""
        self._run_stage(stage, self._made_from(stage))
        self._point_at_export(CURRENT)

    def publish(self) -> None:
        """Run all stages and publish each export as a single file with a fixed name.

        All files are staged before any is committed, so a failed write leaves the previous release intact.
        """
        self.run()
        if (
            read_text_file(self.spark, f"{self.result_folder}/{PUBLISHED}")
            == self._newest_export()
        ):
            return
        exports = tuple(replace(export, single_file=True) for export in self.exports)
        with _wrap_stage_errors("export"), scratch_scope(self.spark):
            staging_folder = scratch_folder(
                self.spark, "drafts", within=self.result_folder
            )
            export_folder = self.output("export").current()

            def stage_exports(file_format: str) -> None:
                format_exports = [
                    export for export in exports if export.file_format == file_format
                ]
                records = format_exports[0].read_records(self.spark, export_folder)
                run_concurrently(
                    self.spark,
                    *(
                        partial(export.write_records, records, staging_folder)
                        for export in format_exports
                    ),
                )

            run_concurrently(
                self.spark,
                *(
                    partial(stage_exports, name)
                    for name in {export.file_format for export in exports}
                ),
            )
            for export in exports:
                commit_file(
                    self.spark,
                    f"{export.folder(staging_folder)}/part-*",
                    self.fixed_path(export),
                )
        self._point_at_export(PUBLISHED)

    def fixed_path(self, export: ExportFormat) -> str:
        return f"{self.result_folder}/{export.file_name}"

    def sources(self) -> Sources:
        return read_loaded_sources(
            self.spark, self.output("load").current(), self._definitions()
        )

    def describe(self, reused: dict[str, bool]) -> DataFrame:
        """Return each stage's row count, postal code count and total area. ``reused`` is the result of a full run."""
        sources = self.sources()
        with_codes = [
            table.select("code_postal")
            for table in (sources.addresses, sources.postal_registry)
        ]
        without_codes = [
            table.selectExpr("string(NULL) AS code_postal")
            for table in (sources.zones, sources.municipalities)
        ]
        outputs = {
            "load": union_all(with_codes + without_codes),
            **{
                stage: self.output(stage).read()
                for stage in ("label", "dissolve", "complete")
            },
            "export": self.exports[0].read(self.spark, self.output("export").current()),
        }
        null_area = expr("double(NULL)")
        total_area = zeroifnull(F.sum(area()))
        return union_all(
            output.select(
                lit(stage).alias("stage"),
                lit(reused[stage]).alias("reused"),
                expr("count(*) AS row_count"),
                expr("count(DISTINCT code_postal) AS codes"),
                (null_area if stage in ("load", "label") else total_area).alias(
                    "total_area"
                ),
            )
            for stage, output in outputs.items()
        )

    def _lookup(self) -> DataFrame:
        return (
            build_default_crs_lookup(self.spark)
            if self.crs_lookup is None
            else self.crs_lookup
        )

    def _definitions(self) -> DataFrame:
        return (
            build_default_crs_definitions(self.spark)
            if self.crs_definitions is None
            else self.crs_definitions
        )

    def _made_from(self, stage: str) -> str:
        """Return a stage's lineage: a fingerprint of all its dependencies other than upstream stages."""
        with _wrap_stage_errors(stage):
            if stage == "load":
                paths = [self.source_paths[name] for name in SOURCE_TABLES]
                return repr(
                    (
                        paths,
                        compute_listing_digest(self.spark, paths),
                        self.strict_wkt,
                        _collect_sorted_rows(self._lookup()),
                    )
                )
            if stage == "complete":
                return repr(
                    (
                        tuple(map(float, astuple(self.settings))),
                        _collect_sorted_rows(self._definitions()),
                    )
                )
            return repr(self.exports) if stage == "export" else ""

    def _run_stage(self, stage: str, lineage: str) -> None:
        output = self.output(stage)
        stage_fn = dict(
            zip(
                STAGES,
                (self._load, self._label, self._dissolve, self._complete, self._export),
            )
        )[stage]
        log.info("Running the stage '%s'", stage)
        # All stages share one version sequence, so comparing versions shows which output is newer.
        next_version = max(self.output(name).number() for name in STAGES) + 1
        with _wrap_stage_errors(stage), scratch_scope(self.spark), output.new(
            next_version
        ) as folder:
            stage_fn(folder)
            write_text_file(self.spark, f"{folder}/{_LINEAGE_FILE}", lineage)

    def _newest_export(self) -> str | None:
        history = self.output("export").history(limit=1)
        return history[0].removeprefix(f"{self.result_folder}/") if history else None

    def _point_at_export(self, pointer_name: str) -> None:
        latest_export = self._newest_export()
        pointer_path = f"{self.result_folder}/{pointer_name}"
        if latest_export and read_text_file(self.spark, pointer_path) != latest_export:
            with scratch_scope(self.spark):
                staging_path = f"{scratch_folder(self.spark, 'drafts', within=self.result_folder)}/{pointer_name}"
                write_text_file(self.spark, staging_path, latest_export)
                commit_file(self.spark, staging_path, pointer_path)

    def _load(self, folder: str) -> None:
        load_sources(self.source_paths, folder, self._lookup(), self.strict_wkt)

    def _label(self, folder: str) -> None:
        sources = self.sources()
        label_zones(
            sources.zones, sources.postal_registry, sources.addresses
        ).write.parquet(folder)

    def _dissolve(self, folder: str) -> None:
        dissolve_zones(
            self.output("label").read(_LABELLED_SHAPES_SCHEMA)
        ).write.parquet(folder)
        validate_keys(
            self.spark.read.schema(_BOUNDARIES_SCHEMA).parquet(folder), "code_postal"
        )

    def _complete(self, folder: str) -> None:
        build = BoundaryBuild(
            self.sources(),
            self.settings,
            existing=self.output("dissolve").read(_BOUNDARIES_SCHEMA),
        )
        build.store(folder)

    def _export(self, folder: str) -> None:
        write_exports(
            self.output("complete").read(_BOUNDARIES_SCHEMA), folder, self.exports
        )
