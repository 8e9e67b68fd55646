"""Run the jobs of the racing warehouse.

Exits with 0 on success, 1 if an audit fails or a request has no result, and 2 on a bad request.
"""

import logging
import sys
from argparse import ArgumentParser, FileType, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stintworks.errors import RequestError, StintworksError
from stintworks.operators.frames import literal_frame
from stintworks.plans.audit.repair import repair_store
from stintworks.plans.audit.sessions import audit_store, audit_stores
from stintworks.plans.chain.queries import feed_to_standings
from stintworks.plans.cubes.cube import (
    AGGREGATES,
    CUBES,
    build_all_reports,
    build_podium_report,
)
from stintworks.plans.cubes.layer import register_views
from stintworks.plans.cubes.slicing import DIMENSION_COLUMNS, RACE_DIMENSIONS, Slice
from stintworks.plans.load import loader
from stintworks.plans.load.requests import request_session
from stintworks.plans.load.schedule import ALL_RACES, Schedule
from stintworks.plans.merge.spec import RACING_SCHEMA, schema_from_json
from stintworks.plans.merge.warehouse import OUTPUT_FORMATS, merge_stores
from stintworks.plans.mining.rules import OUTCOME_HINTS, mine_rules
from stintworks.plans.pit.model import (
    DEFAULT_MAX_DEPTH,
    PitModel,
    predict_advice,
    load_or_fit_model,
)
from stintworks.plans.publish.export import publish_catalog, publish_folders
from stintworks.plans.publish.typed import publish_typed
from stintworks.plans.styles.clusters import cluster_styles
from stintworks.plans.styles.profiles import SEGMENTS
from stintworks.session import build_session
from stintworks.sources.store import Store, get_failure_reason
from stintworks.streaming import feed, pit_advice, stores
from stintworks.streaming.live_table import TriggerConfig

MAX_DISPLAY_ROWS = 100

STREAMS = {
    "telemetry": feed.load_telemetry,
    "lap-samples": feed.link_samples_to_laps,
    "drivers": feed.upsert_drivers,
    "completeness": feed.monitor_completeness,
    "standings": stores.maintain_standings,
    "styles": stores.maintain_style_profiles,
}

# A command returns False to signal a failed check or an empty result (exit code 1).
Command = Callable[[SparkSession, Namespace], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stintworks").setLevel(logging.INFO)
    try:
        return (
            1 if options.command(build_session(options.master), options) is False else 0
        )
    except (StintworksError, AnalysisException) as error:
        print(f"error: {get_failure_reason(error)}", file=sys.stderr)
        return 2


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=80)


def _cmd_load(spark: SparkSession, options: Namespace) -> None:
    """Load the landed feed into one store per season."""
    loader.load_stores(
        Store(spark, options.feed),
        options.stores,
        Schedule(options.seasons, options.session_number),
        with_telemetry=not options.no_telemetry,
        sample_step=options.sample_step,
        reset=options.reset,
    )
    _write_or_show(
        loader.count_stored_rows(spark, options.stores).orderBy("season", "table_name"),
        options,
    )


def _cmd_add_session(spark: SparkSession, options: Namespace) -> None:
    """Add one landed session to its season's store."""
    loader.add_session(
        Store(spark, options.feed),
        options.stores,
        options.feed_id,
        with_telemetry=not options.no_telemetry,
        sample_step=options.sample_step,
    )


def _cmd_request(spark: SparkSession, options: Namespace) -> bool:
    """Add a session by season, event name or round number, and session number."""
    result = request_session(
        Store(spark, options.feed),
        options.stores,
        options.season,
        int(options.event) if options.event.isdecimal() else options.event,
        options.session_number,
        with_telemetry=options.telemetry,
    )
    print(result.outcome)
    return result.feed_id is not None


def _cmd_merge(spark: SparkSession, options: Namespace) -> bool:
    """Merge the stores that match a pattern into a new or existing warehouse."""
    warehouse = merge_stores(
        spark,
        options.pattern,
        options.warehouse,
        options.format,
        schema=(
            schema_from_json(options.schema.read()) if options.schema else RACING_SCHEMA
        ),
        keep_free_ids=options.keep_free_ids,
        database=options.database,
    )
    return not warehouse.refusals


def _cmd_publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a store with either all-string or typed columns."""
    store = Store(spark, options.store, inspect=True)
    if options.folder:
        publish_folders(store, options.folder)
    elif options.typed_folder:
        publish_typed(store, options.typed_folder)
    else:
        publish_catalog(store, options.database)


def _cmd_chain(spark: SparkSession, options: Namespace) -> None:
    """Load, merge, publish and audit in one resumable run, and show the yearly standings."""
    _write_or_show(feed_to_standings(spark, options.feed, options.root), options)


def _cmd_audit(spark: SparkSession, options: Namespace) -> bool:
    """Report the audit status of each session in a store."""
    audit = audit_store(spark, options.store, options.season)
    _write_or_show(audit.sessions.orderBy("season", "session_id"), options)
    return audit.all_passed


def _cmd_audit_all(spark: SparkSession, options: Namespace) -> bool:
    """Report which season stores in a folder pass the audit."""
    audit = audit_stores(spark, options.folder)
    _write_or_show(audit.seasons.orderBy("season"), options)
    return not audit.unreadable and audit.seasons.where("NOT all_passed").isEmpty()


def _cmd_repair(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of a store without the duplicate rows left by repeated loads."""
    _write_or_show(
        repair_store(Store(spark, options.store, inspect=True), options.destination),
        options,
    )


def _cmd_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement over a store's tables, dimensions and typed facts."""
    register_views(spark, options.store, with_tables=True)
    _write_or_show(spark.sql(options.statement), options)


def _cmd_cube(spark: SparkSession, options: Namespace) -> None:
    """Rank a cube's groups by a measure; the results cube is also ranked by podiums."""
    report_df = build_all_reports(
        Store(spark, options.store, inspect=True),
        options.cube,
        options.by,
        options.measure or CUBES[options.cube].measures[0],
        options.aggregate,
        pivot=options.pivot,
        where=Slice.parse(*options.slice),
    )
    _write_or_show(report_df.orderBy("report_name", "report_rank"), options)


def _cmd_podiums(spark: SparkSession, options: Namespace) -> None:
    """Rank the groups of the results cube by podiums and mean finish."""
    store = Store(spark, options.store, inspect=True)
    slice_filter = Slice.parse(*options.slice)
    _write_or_show(
        build_podium_report(store, options.by, pivot=options.pivot, where=slice_filter),
        options,
    )


def _cmd_rules(spark: SparkSession, options: Namespace) -> bool:
    """Mine association rules among lap conditions."""
    store = Store(spark, options.store, inspect=True)
    slice_filter = Slice.parse(*options.slice)
    result = mine_rules(
        store,
        options.support,
        options.confidence,
        options.target,
        slice_filter,
        options.per,
    )
    _write_or_show(result.rules, options)
    if result.outcome in OUTCOME_HINTS:
        print(OUTCOME_HINTS[result.outcome], file=sys.stderr)
    return result.outcome == "ok"


def _cmd_styles(spark: SparkSession, options: Namespace) -> bool:
    """Cluster drivers by their style in corners or on straights."""
    store = Store(spark, options.store, inspect=True)
    slice_filter = Slice.parse(*options.slice)
    styles_df = cluster_styles(
        store,
        options.segment,
        options.clusters,
        slice_filter,
        per_year=options.per_year,
    )
    _write_or_show(styles_df, options)
    return not styles_df.isEmpty()


def _cmd_pit(spark: SparkSession, options: Namespace) -> bool:
    """Predict pit advice for one race state or a table of them, fitting the model if needed."""
    store = Store(spark, options.store, inspect=True)
    model = load_or_fit_model(store, options.model, options.refit, options.depth)
    state = {
        "lap_number": options.lap,
        "tyre_life": options.tyre_life,
        "compound": options.compound,
        "track_temp": options.track_temp,
        "rainfall": int(options.rain),
        "position_delta": options.target_position - options.position,
    }
    schema = """lap_number int, tyre_life int, compound string,
        track_temp double, rainfall int, position_delta int"""
    if options.states:
        states_df = spark.read.parquet(options.states)
    else:
        states_df = literal_frame(spark, [state], schema)
    _write_or_show(predict_advice(model, states_df), options)
    return model is not None


def _cmd_stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table incrementally as files arrive; rerun with the same destination to resume."""
    source = Store(spark, options.source)
    trigger = TriggerConfig(options.interval, options.files_per_batch)
    if options.job in STREAMS:
        live_table = STREAMS[options.job](source, options.destination, trigger)
    elif model := options.model and PitModel.load(spark, options.model):
        live_table = pit_advice.advise_on_laps(
            source, model, options.destination, trigger
        )
    else:
        raise RequestError(
            "Pit advice needs --model, a folder that the pit command has filled"
        )
    _write_or_show(live_table.wait(), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stintworks", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    _add_warehouse_commands(add_command)
    _add_analysis_commands(add_command)
    return parser


def _add_warehouse_commands(add_command: Callable[..., ArgumentParser]) -> None:
    load = add_command("load", _cmd_load, "feed", "stores")
    load.add_argument("--seasons", type=int, nargs="+", default=ALL_RACES.seasons)
    load.add_argument("--session-number", type=int, default=ALL_RACES.session_number)
    load.add_argument(
        "--reset", action="store_true", help="replace seasons that are stored"
    )
    add_session = add_command("add-session", _cmd_add_session, "feed", "stores")
    add_session.add_argument("feed_id", type=int)
    for subparser in (load, add_session):
        subparser.add_argument("--no-telemetry", action="store_true")
        subparser.add_argument(
            "--sample-step", type=int, default=1, help="keep every n-th sample"
        )

    request = add_command("request", _cmd_request, "feed", "stores")
    request.add_argument("season", type=int)
    request.add_argument("event")
    request.add_argument("session_number", type=int)
    request.add_argument("--telemetry", action="store_true")

    merge = add_command("merge", _cmd_merge, "pattern", "warehouse")
    merge.add_argument(
        "--schema", type=FileType(), help="JSON list of tables, ids and links"
    )
    merge.add_argument("--format", choices=OUTPUT_FORMATS, default="parquet")
    merge.add_argument("--database", default="racing", help="for the catalog format")
    merge.add_argument(
        "--keep-free-ids", action="store_true", help="renumber only collisions"
    )

    target = add_command("publish", _cmd_publish, "store").add_mutually_exclusive_group(
        required=True
    )
    target.add_argument("--folder", help="all-text Parquet, one folder per table")
    target.add_argument("--database", help="all-text named tables")
    target.add_argument(
        "--typed-folder", help="a copy that analysis reads without parsing"
    )

    add_command("chain", _cmd_chain, "feed", "root")
    add_command("audit", _cmd_audit, "store").add_argument("--season", type=int)
    add_command("audit-all", _cmd_audit_all, "folder")
    add_command("repair", _cmd_repair, "store", "destination")

    stream = add_command("stream", _cmd_stream)
    stream.add_argument("job", choices=[*STREAMS, "pit-advice"])
    stream.add_argument("source")
    stream.add_argument("destination")
    stream.add_argument(
        "--interval", help="such as '30 seconds'; without it, stop when caught up"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--model", help="folder of the saved pit model")


def _add_analysis_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command("sql", _cmd_sql, "store", "statement")

    cube = add_command("cube", _cmd_cube, "store")
    podiums = add_command("podiums", _cmd_podiums, "store")
    cube.add_argument("--cube", choices=CUBES, default="results")
    cube.add_argument("--measure", help="by default the cube's first")
    cube.add_argument("--aggregate", choices=AGGREGATES, default="sum")
    for subparser in (cube, podiums):
        subparser.add_argument("--by", choices=DIMENSION_COLUMNS, default="Driver")
        subparser.add_argument("--pivot", choices=DIMENSION_COLUMNS)

    rules = add_command("rules", _cmd_rules, "store")
    rules.add_argument("--support", type=float, default=0.01)
    rules.add_argument("--confidence", type=float, default=0.1)
    rules.add_argument("--target", help="text that the consequents must contain")
    rules.add_argument(
        "--per", choices=RACE_DIMENSIONS, help="mine every member on its own"
    )

    styles = add_command("styles", _cmd_styles, "store")
    styles.add_argument("--segment", choices=SEGMENTS, default="Corners")
    styles.add_argument("--clusters", type=int, nargs="+", default=[3])
    styles.add_argument("--per-year", action="store_true")

    for subparser in (cube, podiums, rules, styles):
        subparser.add_argument(
            "--slice", nargs=2, default=("", ""), metavar=("DIMENSION", "VALUES")
        )

    pit = add_command("pit", _cmd_pit, "store", "model")
    pit.add_argument(
        "--refit", action="store_true", help="fit again even if a model is saved"
    )
    pit.add_argument(
        "--depth",
        type=int,
        default=DEFAULT_MAX_DEPTH,
        help="of the trees, when fitting",
    )
    pit.add_argument(
        "--states", help="Parquet table of states, instead of the single one below"
    )
    pit.add_argument("--lap", type=int, default=20)
    pit.add_argument("--tyre-life", type=int, default=15)
    pit.add_argument("--compound", default="SOFT")
    pit.add_argument("--track-temp", type=float, default=35.0)
    pit.add_argument("--rain", action="store_true")
    pit.add_argument("--position", type=int, default=10)
    pit.add_argument("--target-position", type=int, default=10)
