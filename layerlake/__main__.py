"""Command-line interface: ``python -m layerlake list | run | refresh | compact | expire``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from layerlake.operators.silver import CastOptions
from layerlake.plans.maintenance import compact_bronze
from layerlake.plans.refresh import refresh_layers
from layerlake.plans.retention import expire_extracts
from layerlake.queries import all_jobs, inputs
from layerlake.session import build_session
from layerlake.sources.descriptors import Conventions, build_layer_spec
from layerlake.sources.lake import Lake
from layerlake.sources.landing import discover_files
from layerlake.spec import ZONE_LAYERS, LayerSpec


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return all_jobs()[options.job](spark, options.data)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, options.lake)
    places = inputs.places(spark, options.data, options.zone_layers)
    discover_files(lake)
    return refresh_layers(
        lake,
        inputs.descriptors(spark, options.data),
        places,
        options.layers,
        CastOptions(strict=options.strict, keep_offset=options.keep_offset),
        filters=dict(options.where),
    )


def _load_layer_spec(spark: SparkSession, options: argparse.Namespace) -> LayerSpec:
    conventions = Conventions(zone_layers=tuple(options.zone_layers))
    return build_layer_spec(
        inputs.descriptors(spark, options.data), options.layer, conventions
    )


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return compact_bronze(Lake(spark, options.lake), _load_layer_spec(spark, options))


def _run_expire(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return expire_extracts(
        Lake(spark, options.lake), _load_layer_spec(spark, options), options.recent
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="layerlake")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        action=None
    )

    def add_command(name: str, action, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--out", help="a new folder for the result; without it, rows are shown"
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run_job, "run a ready-made job")
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    refresh_parser = add_command(
        "refresh", _run_refresh, "load a lake's new files and rebuild its silver tables"
    )
    refresh_parser.add_argument(
        "lake", help="the folder that holds gis-raw/<layer>/<extract>/"
    )
    refresh_parser.add_argument(
        "--layers", nargs="+", help="the layers to refresh, instead of all"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="fail on unconvertible values"
    )
    refresh_parser.add_argument(
        "--keep-offset", action="store_true", help="give dates their UTC offset"
    )
    refresh_parser.add_argument(
        "--where",
        nargs=2,
        action="append",
        default=[],
        metavar=("LAYER", "CONDITION"),
        help="load only the features of a layer that meet a SQL condition on its fields",
    )
    compact_parser = add_command(
        "compact", _run_compact, "rewrite a layer's bronze files into few large ones"
    )
    expire_parser = add_command(
        "expire", _run_expire, "move a layer's old extracts to the archive"
    )
    expire_parser.add_argument(
        "--recent", type=int, default=2, help="how many newest extracts to keep"
    )
    for maintenance_parser in (compact_parser, expire_parser):
        maintenance_parser.add_argument("lake")
        maintenance_parser.add_argument("layer")
    for lake_parser in (refresh_parser, compact_parser, expire_parser):
        lake_parser.add_argument(
            "--zone-layers",
            nargs="+",
            default=ZONE_LAYERS,
            help="the lake's boundary layers",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and either show its result or write it as Parquet."""
    options = _build_parser().parse_args(argv)
    if options.action is None:
        for name, job in all_jobs().items():
            print(f"{name:26} {job.__doc__.splitlines()[0]}")
        return
    result_df = options.action(
        SparkSession.getActiveSession() or build_session(), options
    )
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(50, truncate=40)


if __name__ == "__main__":
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("layerlake").setLevel(logging.INFO)
    main()
