"""Entry points that write season stores from the landed feed."""

import logging
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stintworks.errors import RequestError, StoreError
from stintworks.operators.frames import literal_frame, aggregate_by, union_all
from stintworks.plans.load import rejects, telemetry
from stintworks.plans.load.schedule import ALL_RACES, Schedule
from stintworks.plans.load.tables import LOADED_TABLES, TableLoader, write_new_samples
from stintworks.plans.load.writers import QUARANTINE, SeasonWriter, SessionWriter
from stintworks.session import run_concurrently
from stintworks.sources.files import HadoopFiles
from stintworks.sources.progress import ProgressTracker
from stintworks.sources.schemas import FEED_TABLES, to_ddl
from stintworks.sources.store import Store, Tables, list_seasons

log = logging.getLogger(__name__)

# Load statuses saved in each season's progress record.
_LOADING, _FINISHED = "loading", "finished"


def load_stores(
    feed: Tables,
    root: str,
    schedule: Schedule = ALL_RACES,
    *,
    with_telemetry: bool = True,
    sample_step: int = 1,
    reset: bool = False,
) -> list[int]:
    """Build a store under `root` for each scheduled season, and return the seasons written.

    Complete seasons are skipped unless `reset` is set. Incomplete seasons are rebuilt, so an
    interrupted run causes no data loss or duplicates. Failed fetches and unmatched rows are
    quarantined without failing the load.
    """
    telemetry.validate_sample_step(sample_step)
    feed_sessions = feed["feed_sessions"]
    spark = feed_sessions.sparkSession
    feed_seasons = {
        row.season
        for row in schedule.wanted(feed_sessions).select("season").distinct().collect()
    }
    stored_seasons = list_seasons(spark, root)
    incomplete_seasons = _find_incomplete_seasons(spark, root, schedule.seasons)
    candidate_seasons = (
        feed_seasons | stored_seasons if reset else feed_seasons - stored_seasons
    )
    seasons = sorted(
        incomplete_seasons | candidate_seasons.intersection(schedule.seasons)
    )
    if not seasons and HadoopFiles(spark).exists(f"{root}/{QUARANTINE}"):
        log.info("Every landed season is stored under %s already", root)
        return []

    progress = _season_progress(spark, root)
    for season in seasons:
        progress.finish(str(season), _LOADING)
    scheduled_sessions = replace(schedule, seasons=seasons).wanted(feed_sessions)
    feed = _feed_to_load(feed, with_telemetry)
    writer = SeasonWriter(spark, root, [*seasons, rejects.NO_SEASON])
    TableLoader(feed, scheduled_sessions, writer, sample_step).run(
        rejects.find_orphan_rows(feed)
    )
    for season in seasons:
        progress.finish(str(season), _FINISHED)
    return seasons


def add_session(
    feed: Tables,
    root: str,
    feed_id: int,
    *,
    with_telemetry: bool = True,
    sample_step: int = 1,
) -> None:
    """Add one feed session of any type to its season's store; see `extend_stores`."""
    add_sessions(
        feed, root, [feed_id], with_telemetry=with_telemetry, sample_step=sample_step
    )


def add_sessions(
    feed: Tables,
    root: str,
    feed_ids: Sequence[int],
    *,
    with_telemetry: bool = True,
    sample_step: int = 1,
) -> None:
    """Add the sessions with the given feed ids; see `extend_stores`."""
    sessions = feed["feed_sessions"].where(col("feed_id").isin(list(feed_ids)))
    found_ids = {row.feed_id for row in sessions.select("feed_id").collect()}
    if missing_ids := sorted(set(feed_ids) - found_ids):
        raise RequestError(f"No session has landed with feed_id {missing_ids}")
    extend_stores(
        feed, root, sessions, with_telemetry=with_telemetry, sample_step=sample_step
    )


def extend_stores(
    feed: Tables,
    root: str,
    sessions: DataFrame,
    *,
    with_telemetry: bool = True,
    sample_step: int = 1,
) -> None:
    """Append the given feed sessions to their season stores, creating the stores if needed.

    Existing circuits, drivers and teams are reused, and existing rows and ids are unchanged. The
    operation is idempotent: adding a session again creates no duplicates.
    """
    telemetry.validate_sample_step(sample_step)
    writer = SessionWriter(root, sessions)
    if incomplete_seasons := sorted(
        _find_incomplete_seasons(sessions.sparkSession, root, writer.seasons)
    ):
        raise StoreError(
            f"Finish loading season {incomplete_seasons} under {root} before adding to it"
        )
    TableLoader(
        _feed_to_load(feed, with_telemetry), sessions, writer, sample_step
    ).run()


def add_samples(samples: DataFrame, root: str, sessions: DataFrame) -> None:
    """Append the samples that belong to the given stored sessions, skipping any already stored."""
    sessions_with_samples = sessions.join(
        samples.select("feed_id").distinct(), "feed_id", "left_semi"
    )
    writer = SessionWriter(root, sessions_with_samples)
    store = Store(sessions.sparkSession, root)
    if writer.seasons:
        lap_ids = telemetry.build_lap_id_lookup(
            writer.in_scope(store["laps"]), store["drivers"], "lap_id"
        )
        write_new_samples(
            writer,
            telemetry.prepare_samples(samples, writer.in_scope(sessions), lap_ids),
        )


def empty_feed_table(spark: SparkSession, table: str) -> Tables:
    """Return a mapping from `table` to an empty DataFrame with that feed table's schema."""
    return {table: literal_frame(spark, [], to_ddl(FEED_TABLES[table]))}


def read_row_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Return the `table_name`, `season` and source `feed_id` of every row stored under `root`."""

    def read_table_lineage(table: str) -> DataFrame:
        df = spark.read.schema("season int, feed_id bigint").parquet(f"{root}/{table}")
        return df.selectExpr(f"'{table}' AS table_name", "season", "feed_id")

    return union_all(run_concurrently(spark, read_table_lineage, LOADED_TABLES))


def count_stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Return the `row_count` per stored season and table, including zero counts."""
    count_exprs = {
        table: f"count_if(table_name = '{table}')" for table in LOADED_TABLES
    }
    counts = aggregate_by(read_row_lineage(spark, root), ["season"], **count_exprs)
    return counts.unpivot("season", LOADED_TABLES, "table_name", "row_count")


def _season_progress(spark: SparkSession, root: str) -> ProgressTracker:
    return ProgressTracker(spark, f"{root}/_seasons")


def _find_incomplete_seasons(
    spark: SparkSession, root: str, seasons: Sequence[int]
) -> set[int]:
    progress = _season_progress(spark, root)
    return {season for season in seasons if progress.outcome(str(season)) == _LOADING}


def _feed_to_load(feed: Tables, with_telemetry: bool) -> Tables:
    """If telemetry is disabled, substitute an empty table so that its source is never opened."""
    if with_telemetry:
        return feed
    return ChainMap(
        empty_feed_table(feed["feed_sessions"].sparkSession, "feed_telemetry"), feed
    )
