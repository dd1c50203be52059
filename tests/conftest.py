import functools
import inspect
import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from arpent.__main__ import discover_jobs
from arpent.operators.projection import (
    build_default_crs_definitions,
    build_default_crs_lookup,
)
from arpent.plans.boundaries import BoundaryBuild, Settings
from arpent.schemas import TABLE_SCHEMAS
from arpent.session import get_or_create_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that the jobs are checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many short jobs that do not benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def uncoalesced(configure):
    """Disable AQE shuffle partition coalescing to simulate a large input."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def watch(monkeypatch, tmp_path):
    """Spy on a kernel, recording a metric for each non-null value in its first argument.

    Installing the spy returns a function that lists the recorded metrics.
    """

    def install_spy(module, name, metric_fn):
        kernel = getattr(module, name)

        def spy(values, *args, **kwargs):
            metrics = [metric_fn(value) for value in values.drop_null()]
            (tmp_path / f"{name}-{uuid.uuid4()}").write_text(json.dumps(metrics))
            return kernel(values, *args, **kwargs)

        monkeypatch.setattr(module, name, spy)
        return lambda: [
            value
            for file in tmp_path.glob(f"{name}-*")
            for value in json.loads(file.read_text())
        ]

    return install_spy


@pytest.fixture(scope="session")
def folder(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def table(folder):
    """Return a cached function that reads the rows of an input table by name."""
    return functools.cache(
        lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    )


@pytest.fixture(scope="session")
def result(spark, folder, request):
    """Return a function that collects a job's output rows for the input tables.

    Each job runs once, and all jobs share a cached boundary build. Jobs referenced by the selected tests run up
    front in a small thread pool, since a single job leaves most cores idle.
    """
    cached_build = functools.cache(
        functools.partial(BoundaryBuild.from_folder, spark, folder)
    )
    futures = {}

    def run_jobs(jobs):
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
            patch.setattr(
                BoundaryBuild,
                "from_folder",
                lambda _, __, settings=Settings(): cached_build(settings),
            )
            for job in jobs:
                if job not in futures:
                    futures[job] = pool.submit(
                        lambda job: job(spark, folder).toArrow().to_pylist(), job
                    )

    def get_job_rows(job):
        run_jobs([job])
        return futures[job].result()

    selected_test_source = " ".join(
        item.name + inspect.getsource(item.function) for item in request.session.items
    )
    run_jobs(
        [job for name, job in discover_jobs().items() if name in selected_test_source]
    )
    return get_job_rows


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes dict rows as Parquet input tables in a new directory.

    Omitted tables are empty, except for the CRS tables, which use the defaults.
    """
    default_crs_tables = {
        "crs_lookup": build_default_crs_lookup(spark).toArrow().to_pylist(),
        "crs_definitions": build_default_crs_definitions(spark).toArrow().to_pylist(),
    }

    def write_tables(**rows_by_table):
        output_dir = tmp_path_factory.mktemp("tables")
        for name, schema in TABLE_SCHEMAS.items():
            arrow_table = pa.Table.from_pylist(
                (default_crs_tables | rows_by_table).get(name, []),
                to_arrow_schema(schema),
            )
            pq.write_table(arrow_table, output_dir / f"{name}.parquet")
        return str(output_dir)

    return write_tables
