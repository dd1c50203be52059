"""Intermediate and output tables on the cluster's shared file system.

Outputs are replaced atomically: writers add a version and readers use the latest committed one, so an interruption
leaves either the old data or the new. Only scratch folders created by this application are ever deleted.
"""

import itertools
import logging
import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_DIR_CONF = "spark.arpent.outputDir"

_FINISHED = "_FINISHED"
_VERSION_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)

log = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path including its file system scheme."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def create_new_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``location``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory()
    )


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def commit_file(spark: SparkSession, staging_glob: str, location: str) -> None:
    """Atomically rename the fully written file matching ``staging_glob`` to ``location``, replacing any existing file."""
    (fs, pattern), (_, target) = _resolve_hadoop_path(
        spark, staging_glob
    ), _resolve_hadoop_path(spark, location)
    (source,) = (status.getPath() for status in fs.globStatus(pattern))
    # A plain rename overwrites the target on a mounted file system. Others need the explicit OVERWRITE option.
    if not fs.rename(source, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source, target, rename_options
        )


def compute_listing_digest(spark: SparkSession, locations: Sequence[str]) -> str:
    """Return a short digest that changes when a file under ``locations`` is added, removed or modified."""
    listing = spark.read.format("binaryFile").load(
        list(locations), recursiveFileLookup=True
    )
    count, checksum = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count} files, {checksum}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="arpent-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_root(spark)}/arpent-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str, within: str | None = None) -> str:
    """Create a temporary folder, deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.

    It is created under the shared checkpoint folder, or as a hidden subfolder of ``within`` if given.
    """
    location = (
        f"{within}/_{prefix}-{uuid.uuid4().hex}"
        if within
        else new_work_folder(spark, prefix)
    )
    create_new_folder(spark, location)
    fs, path = _resolve_hadoop_path(spark, location)
    fs.deleteOnExit(path)
    if (scope_folders := _scratch_folders.get()) is not None:
        scope_folders.append(location)
    return location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit. Data needed afterwards must be written elsewhere."""
    scope_folders: list[str] = []
    token = _scratch_folders.set(scope_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for fs, path in (
            _resolve_hadoop_path(spark, location) for location in scope_folders
        ):
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in a scratch folder and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    """
    location = f"{scratch_folder(df.sparkSession, 'step')}/rows"
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_for_joins(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize ``df`` bucketed by ``keys``, so a join on exactly those keys shuffles only the other side.

    Bucketing requires a catalog table. The table is external, so dropping it immediately leaves the files in place.
    """
    spark = df.sparkSession
    table_name = f"arpent_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=qualify_path(spark, f"{scratch_folder(spark, 'step')}/rows"),
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@dataclass(frozen=True)
class Versions:
    """An output folder whose current data is its latest committed ``v<number>-<attempt>`` subfolder."""

    spark: SparkSession
    root: str

    def _finished(self, before: float = math.inf) -> Iterator[tuple[int, str]]:
        matches = filter(
            None,
            map(_VERSION_PATTERN.fullmatch, list_subfolders(self.spark, self.root)),
        )
        for number, name in sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        ):
            if number < before and exists(
                self.spark, f"{self.root}/{name}/{_FINISHED}"
            ):
                before = number
                yield number, f"{self.root}/{name}"

    def history(self, before: float = math.inf, limit: int | None = None) -> list[str]:
        """Return one committed folder per version number below ``before``, newest first."""
        return [folder for _, folder in itertools.islice(self._finished(before), limit)]

    def number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next(self._finished(), (0, None))[0]

    def current(self, before: float = math.inf) -> str:
        """Return the folder of the latest committed version numbered below ``before``."""
        for _, folder in self._finished(before):
            return folder
        raise FileNotFoundError(f"{self.root} holds no finished version")

    @contextmanager
    def new(self, number: int | None = None) -> Iterator[str]:
        """Yield the folder for a new version, and commit it only if the context exits without an error."""
        folder = (
            f"{self.root}/v{number or self.number() + 1:06d}-{uuid.uuid4().hex[:12]}"
        )
        yield folder
        write_text_file(self.spark, f"{folder}/{_FINISHED}", "")
        log.info("Stored %s", folder)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed version. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.current())

    def write(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write ``df`` as version ``number`` (the next version by default) and read it back."""
        with self.new(number) as folder:
            df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)


def get_job_output(spark: SparkSession, name: str) -> Versions:
    """Return a built-in job's output ``name``, under ``spark.arpent.outputDir`` if set, else in a new work folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    return Versions(
        spark, f"{root.rstrip('/')}/{name}" if root else new_work_folder(spark, name)
    )


def get_job_input_path(spark: SparkSession, name: str) -> str:
    """Return a resumable job's input staging path, under ``spark.arpent.outputDir`` if set, else a scratch folder."""
    return (
        get_job_output(spark, name).root
        if spark.conf.get(OUTPUT_DIR_CONF, None)
        else scratch_folder(spark, name)
    )
