"""Command-line interface. Run ``python -m arpent --help`` for usage."""

import argparse
import inspect
import logging
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from arpent.operators.projection import build_default_crs_definitions
from arpent.plans.boundaries import Settings
from arpent.plans.layers import flatten_document, prepare_zone_file, zone_file_path
from arpent.plans.loading import SOURCE_TABLES, source_paths
from arpent.plans.release import STAGES, Release
from arpent.queries import (
    addresses,
    boundaries,
    clusters,
    files,
    labels,
    maps,
    quality,
    shapes,
    streams,
    zones,
)
from arpent.schemas import ZONE_ATTRIBUTES
from arpent.session import get_or_create_session
from arpent.sources.geopackage import read_geopackages
from arpent.storage import (
    OUTPUT_DIR_CONF,
    Versions,
    get_job_output,
    compute_listing_digest,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: job
        for module in (
            files,
            labels,
            boundaries,
            clusters,
            zones,
            shapes,
            quality,
            maps,
            addresses,
            streams,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _release(args: argparse.Namespace) -> None:
    spark = get_or_create_session()
    paths = source_paths(args.sources) if args.sources else {}
    paths |= {name: path for name in SOURCE_TABLES if (path := getattr(args, name))}
    if zone_source := args.layers or args.zone_document:
        source_checksum = zlib.crc32(
            compute_listing_digest(spark, [zone_source]).encode()
        )
        zone_output = Versions(spark, f"{args.results}/zones/{source_checksum:08x}")
        if args.layers:
            features = read_geopackages(spark, zone_source, ZONE_ATTRIBUTES).features
            prepare_zone_file(
                features, build_default_crs_definitions(spark), zone_output
            )
        elif not zone_output.number():
            flatten_document(zone_source, zone_output)
        paths["zones"] = zone_file_path(zone_output)
    if missing := sorted(set(SOURCE_TABLES) - paths.keys()):
        raise SystemExit(
            f"Name a source folder, or a path for each of: {', '.join(missing)}"
        )
    settings = Settings(args.radius, args.min_points, args.hull_ratio)
    release = Release(spark, paths, args.results, settings, strict_wkt=args.strict)
    if args.stage:
        release.run_stage(args.stage)
    elif args.single_file:
        release.publish()
    else:
        release.run()
    print(release.output(args.stage or STAGES[-1]).current())


def _run(args: argparse.Namespace) -> None:
    spark = get_or_create_session()
    job = discover_jobs()[args.job]
    if args.output:
        spark.conf.set(OUTPUT_DIR_CONF, args.output)
        get_job_output(spark, args.job).write(job(spark, args.tables))
    else:
        job(spark, args.tables).show()


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "arpent", description="Postal boundaries from addresses, zones and a registry."
    )
    subparsers = parser.add_subparsers(required=True)

    release = subparsers.add_parser(
        "release", help="build and export the boundaries, resuming after any stop"
    )
    release.set_defaults(command=_release)
    release.add_argument(
        "sources",
        nargs="?",
        help="folder with addresses, zones, postal_registry and municipalities as .csv[.gz]",
    )
    release.add_argument("results", help="folder for the output of every stage")
    for name in SOURCE_TABLES:
        release.add_argument(
            f"--{name.replace('_', '-')}",
            metavar="PATH",
            help=f"in place of SOURCES/{name}.csv",
        )
    release.add_argument(
        "--layers", help="folder of regional GeoPackage layers, in place of zones.csv"
    )
    release.add_argument(
        "--zone-document",
        help="one GeoJSON document of any size, in place of zones.csv",
    )
    release.add_argument(
        "--stage", choices=STAGES, help="run only this stage, even if it is finished"
    )
    release.add_argument(
        "--radius",
        type=float,
        default=Settings.radius_m,
        help="cluster radius in metres",
    )
    release.add_argument(
        "--min-points",
        type=int,
        default=Settings.min_points,
        help="neighbours of a core point",
    )
    release.add_argument(
        "--hull-ratio",
        type=float,
        default=Settings.hull_ratio,
        help="0 is tightest, 1 convex",
    )
    release.add_argument(
        "--single-file",
        action="store_true",
        help="also deliver RESULTS/contours.csv and the like",
    )
    release.add_argument("--strict", action="store_true", help="fail on malformed WKT")

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("tables")
    run.add_argument(
        "--output",
        help="folder for the result and all that the job stores; without it, show some rows",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("arpent").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


if __name__ == "__main__":
    main()
