"""Command-line interface with one subcommand per job. All jobs use the lake at `--output`."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from riskmesh.functions.hexgrid import RESOLUTION
from riskmesh.functions.privacy import Secrets
from riskmesh.ml.boosting import BoostingSettings
from riskmesh.operators.frames import repartition_small_scan
from riskmesh.plans import (
    businesses,
    deliveries,
    dossier,
    evaluation,
    features,
    forecast,
    grids,
    incidents,
    maps,
    mesh,
    publishing,
    refresh,
    roads,
    training,
    zoom,
)
from riskmesh.plans.geocoding import Geocoder
from riskmesh.session import build_session
from riskmesh.sources.lake import Lake
from riskmesh.sources.landing import read_folder
from riskmesh.sources.tables import read_table, stream_table
from riskmesh.streaming import inbox
from riskmesh.streaming import reports as streams
from riskmesh.streaming.sinks import StreamOptions

# Read secrets from the environment because arguments are visible in process lists and cluster UIs.
PEPPER_VARIABLE = "RISKMESH_PEPPER"
SALT_VARIABLE = "RISKMESH_SALT"


def _read_secret(env_var: str) -> str:
    if not os.environ.get(env_var):
        raise SystemExit(f"set the environment variable {env_var}")
    return os.environ[env_var]


def _load_secrets() -> Secrets:
    return Secrets(_read_secret(PEPPER_VARIABLE), _read_secret(SALT_VARIABLE))


def _read_input_table(lake: Lake, args: Namespace, name: str) -> DataFrame:
    return repartition_small_scan(read_table(lake.spark, args.input, name))


def _build_geocoder(lake: Lake, args: Namespace) -> Geocoder | None:
    if args.gps_only:
        return None
    if not lake.has(mesh.GAZETTEER):
        raise SystemExit(
            f"{lake.root} has no gazetteer: build the mesh first, or pass --gps-only"
        )
    return Geocoder.build(mesh.read_stored_streets(lake))


def _run_refresh(lake: Lake, args: Namespace) -> None:
    boosting = BoostingSettings(round_limit=args.round_limit)
    settings = boosting, args.database, args.forecast_day, args.resolution
    context = refresh.RefreshContext(args.input, lake, _load_secrets(), *settings)
    stages = refresh.STAGES_FROM_FILES if args.from_files else refresh.STAGES
    refresh.run_refresh(context, args.force, stages)
    refresh.build_operations_report(lake, stages)


def _export_businesses(lake: Lake, args: Namespace) -> None:
    tables = (_read_input_table(lake, args, name) for name in refresh.COMPANY_TABLES)
    businesses.export_businesses(*tables, lake, _load_secrets(), args.force)


def _merge_registry(lake: Lake, args: Namespace) -> None:
    businesses.upsert_extracts(
        _read_input_table(lake, args, "company_registry"), lake, _load_secrets()
    )


def _build_mesh(lake: Lake, args: Namespace) -> None:
    tables = (_read_input_table(lake, args, name) for name in refresh.MESH_TABLES)
    business_export = (
        businesses.read_export(lake) if lake.has(businesses.EXPORT) else None
    )
    mesh.build_mesh(*tables, business_export, lake, args.resolution)


def _load_incidents(lake: Lake, args: Namespace) -> None:
    pepper = _read_secret(PEPPER_VARIABLE)
    reports = _read_input_table(lake, args, "police_reports")
    geocoder = _build_geocoder(lake, args)
    incidents.build_incidents(
        reports, geocoder, lake, pepper, args.years, args.resolution
    )


def _build_features(lake: Lake, _: Namespace) -> None:
    features.build_training_table(mesh.read_cell_universe(lake), lake)


def _train(lake: Lake, args: Namespace) -> None:
    settings = BoostingSettings(round_limit=args.round_limit)
    training.train_risk_model(lake.read(features.TRAINING_TABLE), lake, settings)


def _score(lake: Lake, args: Namespace) -> None:
    dossier.build_dossier(lake.read(features.TRAINING_TABLE), lake, args.forecast_day)


def _publish(lake: Lake, args: Namespace) -> None:
    scored = lake.read(dossier.DOSSIER)
    areas = lake.read(dossier.AREA_ATTRIBUTION)
    publishing.publish_report(scored, areas, lake, args.database)


def _publish_scores(lake: Lake, args: Namespace) -> None:
    area_names = lake.read(mesh.CELL_SOCIAL).select("cell", *mesh.AREA)
    scores = publishing.cell_scores(lake.read(dossier.DOSSIER), area_names)
    publishing.publish_cell_scores(scores, lake, args.database)


def _read_training_with_year(lake: Lake) -> DataFrame:
    return lake.read(features.TRAINING_TABLE).selectExpr(
        "*", "year(dataocorrencia) AS event_year"
    )


def _forecast(lake: Lake, args: Namespace) -> None:
    universe = mesh.read_cell_universe(lake)
    forecast.forecast_severity(
        _read_training_with_year(lake), universe, lake, args.year
    )


def _evaluate(lake: Lake, _: Namespace) -> None:
    training_df = _read_training_with_year(lake)
    lake.write_audit(evaluation.HIT_RATE, evaluation.hotspot_hit_rate(training_df))
    lake.write_audit(evaluation.DRIFT, evaluation.feature_drift(training_df))


def _score_roads(lake: Lake, args: Namespace) -> None:
    map_features = _read_input_table(lake, args, "map_features")
    training_df = lake.read(features.TRAINING_TABLE)
    lake.write(roads.ROAD_SCORES, roads.score_roads(map_features, training_df))


def _build_zoom_levels(lake: Lake, args: Namespace) -> None:
    tables = (
        _read_input_table(lake, args, name)
        for name in ("police_reports", *refresh.MESH_TABLES)
    )
    zoom.build_zoom_levels(*tables, lake, args.resolutions)


def _build_auxiliary_grids(lake: Lake, args: Namespace) -> None:
    table_names = ("sector_shapes", "employers", "map_features")
    for name in table_names:
        _read_input_table(lake, args, name).createOrReplaceTempView(name)
    grids.build_master_grid(lake, *table_names)
    grids.build_poi_grid(lake.spark.table("map_features"), lake)


def _clip_map(lake: Lake, args: Namespace) -> None:
    tables = (
        read_table(lake.spark, args.input, name) for name in ("map_nodes", "way_nodes")
    )
    maps.clip_extract(*tables, lake)


def _load_workbooks(lake: Lake, args: Namespace) -> None:
    pepper = _read_secret(PEPPER_VARIABLE)
    files = read_folder(lake.spark, args.input)
    geocoder = _build_geocoder(lake, args)
    incidents.ingest_workbooks(
        files, geocoder, lake, pepper, args.years, args.resolution
    )


def _load_changed(lake: Lake, args: Namespace) -> None:
    pepper = _read_secret(PEPPER_VARIABLE)
    files = read_folder(lake.spark, args.input)
    geocoder = _build_geocoder(lake, args)
    deliveries.load_changed_years(
        files, geocoder, lake, pepper, args.force, args.resolution
    )


def _build_poi_grid_from_files(lake: Lake, args: Namespace) -> None:
    grids.build_poi_grid_from_files(read_folder(lake.spark, args.input), lake)


def _build_mesh_from_files(lake: Lake, args: Namespace) -> None:
    mesh.build_mesh_from_files(
        read_folder(lake.spark, args.input), lake, args.resolution
    )


def _compact_shards(lake: Lake, args: Namespace) -> None:
    businesses.compact_shards(read_folder(lake.spark, args.input), lake)


def _drain_inbox(lake: Lake, args: Namespace) -> None:
    inbox.drain_business_inbox(read_folder(lake.spark, args.input), lake)


def _run_stream(lake: Lake, args: Namespace) -> None:
    reports = stream_table(lake.spark, args.input, "police_reports")
    options = StreamOptions(args.interval, args.state_partitions)
    if args.table == streams.DAILY_CITY_COUNTS:
        streams.maintain_daily_city_counts(reports, lake, options)
    elif args.table == streams.CELL_HISTORY:
        streams.maintain_cell_history(
            reports, _build_geocoder(lake, args), lake, options
        )
    elif args.table == incidents.INCIDENTS:
        pepper = _read_secret(PEPPER_VARIABLE)
        streams.ingest_incidents(
            reports, _build_geocoder(lake, args), lake, pepper, options
        )
    else:
        universe = mesh.read_cell_universe(lake)
        history = lake.read(features.YEARLY_HISTORY)
        streams.score_reports(
            reports, _build_geocoder(lake, args), universe, history, lake, options
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "riskmesh", description="Crime-risk mapping on a hexagonal grid."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    tables_help = "folder of raw tables"
    landing_help = "landing folder"

    def add_command(
        name: str, handler: Callable, summary: str, input_help: str | None = None
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        if input_help:
            command.add_argument("--input", required=True, help=input_help)
        command.add_argument("--output", required=True, help="root folder of the lake")
        command.set_defaults(run=handler)
        return command

    refresh_cmd = add_command(
        "refresh",
        _run_refresh,
        "run every unfinished stage up to the report view",
        tables_help,
    )
    export_cmd = add_command(
        "export-businesses", _export_businesses, "export located companies", tables_help
    )
    add_command(
        "merge-registry",
        _merge_registry,
        "merge extracts into one row per company",
        tables_help,
    )
    add_command(
        "compact-shards", _compact_shards, "compact all company shards", landing_help
    )
    add_command(
        "drain-inbox",
        _drain_inbox,
        "compact the company shards that are new",
        landing_help,
    )
    mesh_cmd = add_command(
        "mesh", _build_mesh, "build the mesh, with any exported companies", tables_help
    )
    mesh_files_cmd = add_command(
        "mesh-from-files",
        _build_mesh_from_files,
        "build the mesh from files",
        landing_help,
    )
    incidents_cmd = add_command(
        "load-incidents", _load_incidents, "load report rows as incidents", tables_help
    )
    workbooks_cmd = add_command(
        "load-workbooks", _load_workbooks, "load workbooks as incidents", landing_help
    )
    changed_cmd = add_command(
        "load-changed",
        _load_changed,
        "reload the years with new workbooks",
        landing_help,
    )
    add_command("features", _build_features, "build the training table")
    train_cmd = add_command("train", _train, "train, validate and store the model")
    score_cmd = add_command(
        "score", _score, "score history and scenarios with the stored model"
    )
    publish_cmd = add_command(
        "publish", _publish, "publish the dossier as catalog tables and a view"
    )
    publish_scores_cmd = add_command(
        "publish-scores", _publish_scores, "check and publish the risk per cell"
    )
    forecast_cmd = add_command(
        "forecast", _forecast, "forecast a year's severity per cell and day period"
    )
    add_command(
        "evaluate", _evaluate, "audit hotspot hit rates and the drift of features"
    )
    add_command(
        "score-roads",
        _score_roads,
        "total the crime against motorists along each road",
        tables_help,
    )
    zoom_cmd = add_command(
        "zoom-levels",
        _build_zoom_levels,
        "build crime maps at several cell sizes",
        tables_help,
    )
    add_command(
        "poi-grid-from-files",
        _build_poi_grid_from_files,
        "count amenities in landed layers",
        landing_help,
    )
    add_command(
        "side-grids",
        _build_auxiliary_grids,
        "build the grids of residents, jobs and amenities",
        tables_help,
    )
    add_command(
        "clip-map", _clip_map, "cut the map extract down to the state", tables_help
    )
    stream_cmd = add_command(
        "stream", _run_stream, "keep a table current as reports arrive", tables_help
    )

    refresh_cmd.add_argument(
        "--from-files", action="store_true", help="the input is a landing folder"
    )
    stream_tables = [
        incidents.INCIDENTS,
        streams.CELL_HISTORY,
        streams.DAILY_CITY_COUNTS,
    ]
    stream_cmd.add_argument("table", choices=[*stream_tables, streams.LIVE_SCORES])
    stream_cmd.add_argument(
        "--interval", help="keep polling, e.g. '5 minutes', instead of stopping"
    )
    stream_cmd.add_argument(
        "--state-partitions", type=int, help="fixed by the first run"
    )
    forecast_cmd.add_argument("--year", type=int, default=forecast.FORECAST_YEAR)
    zoom_cmd.add_argument(
        "--resolutions", type=int, nargs="+", default=zoom.RESOLUTIONS
    )
    for command in (
        refresh_cmd,
        mesh_cmd,
        mesh_files_cmd,
        incidents_cmd,
        workbooks_cmd,
        changed_cmd,
    ):
        command.add_argument(
            "--resolution", type=int, default=RESOLUTION, help="higher is finer"
        )
    for command in (refresh_cmd, export_cmd, changed_cmd):
        command.add_argument("--force", action="store_true", help="redo finished work")
    for command in (refresh_cmd, train_cmd):
        command.add_argument(
            "--round-limit", type=int, default=BoostingSettings.round_limit
        )
    for command in (refresh_cmd, score_cmd):
        command.add_argument(
            "--forecast-day", type=date.fromisoformat, default=dossier.FORECAST_DAY
        )
    for command in (refresh_cmd, publish_cmd, publish_scores_cmd):
        command.add_argument("--database", default=publishing.DEFAULT_DATABASE)
    for command in (incidents_cmd, workbooks_cmd):
        command.add_argument(
            "--years", type=int, nargs="+", help="delivery years; default all"
        )
    for command in (incidents_cmd, workbooks_cmd, changed_cmd, stream_cmd):
        command.add_argument(
            "--gps-only", action="store_true", help="do not match addresses"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskmesh").setLevel(logging.INFO)
    args.run(Lake(build_session(), args.output), args)
