"""Cube queries: roll up, pivot and slice a measure, and rank the resulting groups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last, lit, row_number

from stintworks.errors import RequestError
from stintworks.operators.frames import aggregate_by, union_all
from stintworks.operators.joins import lookup_join
from stintworks.plans.cubes import layer
from stintworks.plans.cubes.slicing import (
    DIMENSION_COLUMNS,
    RACE_DIMENSIONS,
    Slice,
    prune_fact_table,
    validate_choice,
)
from stintworks.sources.schemas import (
    CIRCUIT_KEY,
    DRIVER_KEY,
    LAP_KEY,
    SESSION_KEY,
    TEAM_KEY,
)
from stintworks.sources.store import Tables
from stintworks.sources.workspace import written

DEFAULT_GROUP_LIMIT = 100

# The merge function for each partial aggregate, and the final aggregates derived from them.
_MERGE_FUNCTIONS = {"sum": "sum", "count": "sum", "max": "max"}
AGGREGATES = {
    "sum": "{0}_sum",
    "avg": "try_divide({0}_sum, {0}_count)",
    "max": "{0}_max",
}

_PODIUM_METRICS = {
    "podiums": f"count_if({layer.IS_PODIUM})",
    "avg_finish_position": "avg(finish_position)",
}

DimensionJoin = tuple[Callable[[Tables], DataFrame], Sequence[str]]


@dataclass(frozen=True)
class Cube:
    """A fact `table` and its dimension tables (`parents`), each paired with its join key.

    Fact rows without a match in every parent are excluded. Where many fact rows share a parent,
    `total_before` specifies the join before which they are pre-aggregated. That join and all later
    ones then process aggregated rows and are unaffected by lap or session skew. Pre-aggregation is
    skipped when grouping by all `identifying_columns`, as each group would hold a single row.
    """

    table: str
    facts: Callable[[Tables], DataFrame]
    parents: Sequence[DimensionJoin]
    dimensions: Sequence[str]
    measures: Sequence[str]
    total_before: DimensionJoin | None = None
    identifying_columns: Sequence[str] | None = None

    def columns(self, *dimensions: str | None) -> list[str]:
        """Return column names for `dimensions`, which must be distinct and belong to this cube."""
        requested = [dimension for dimension in dimensions if dimension is not None]
        for dimension in requested:
            validate_choice("dimension", dimension, self.dimensions)
        if len(set(requested)) < len(requested):
            raise RequestError("The pivot must differ from the dimension")
        return [DIMENSION_COLUMNS[dimension] for dimension in requested]

    def rows(self, tables: Tables, where: Slice | None = None) -> DataFrame:
        """Return the fact rows matching the slice, joined to all their dimensions."""
        return self._joined(
            self._facts_near(tables, where), tables, self.parents, where
        )

    def totals(
        self,
        tables: Tables,
        group_columns: Sequence[str],
        measures: Sequence[str],
        where: Slice | None = None,
    ) -> DataFrame:
        """Compute `fact_count` and `<measure>_sum`, `_count` and `_max` for each group."""
        partial_exprs = _partial_aggregate_exprs(measures) | {"fact_count": "count(*)"}
        at_fact_grain = self.identifying_columns and set(
            self.identifying_columns
        ) <= set(group_columns)
        if self.total_before is None or at_fact_grain:
            return aggregate_by(
                self.rows(tables, where), group_columns, **partial_exprs
            )
        split_index = self.parents.index(self.total_before)
        facts = self._joined(
            self._facts_near(tables, where), tables, self.parents[:split_index], where
        )
        relation, join_key = self.total_before
        grain = dict.fromkeys(
            [
                *join_key,
                *(column for column in group_columns if column in facts.columns),
            ]
        )
        # Pre-aggregation removes key skew, so a plain join can reuse the existing partitioning.
        pre_aggregated = aggregate_by(facts, grain, **partial_exprs).join(
            relation(tables), [*join_key]
        )
        joined = self._joined(
            pre_aggregated, tables, self.parents[split_index + 1 :], where
        )
        return aggregate_by(joined, group_columns, **merge_aggregate_exprs(measures))

    def _facts_near(self, tables: Tables, where: Slice | None) -> DataFrame:
        return self.facts(prune_fact_table(tables, self.table, where))

    def _joined(
        self,
        df: DataFrame,
        tables: Tables,
        parents: Sequence[DimensionJoin],
        where: Slice | None,
    ) -> DataFrame:
        """Join the parent tables, then apply the slice if its dimension column is present."""
        for relation, join_key in parents:
            df = lookup_join(df, relation(tables), join_key)
        if where is not None and self.columns(where.dimension)[0] in df.columns:
            return df.where(where.condition)
        return df


def _partial_aggregate_exprs(measures: Sequence[str]) -> dict[str, str]:
    return {
        f"{measure}_{agg}": f"{agg}({measure})"
        for measure in measures
        for agg in _MERGE_FUNCTIONS
    }


def merge_aggregate_exprs(measures: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions that merge the partial aggregates from `Cube.totals`."""
    merge_exprs = {
        f"{measure}_{agg}": f"{merge_func}({measure}_{agg})"
        for measure in measures
        for agg, merge_func in _MERGE_FUNCTIONS.items()
    }
    return {**merge_exprs, "fact_count": "sum(fact_count)"}


_DRIVER = (layer.dim_drivers, DRIVER_KEY)
_TEAM = (layer.dim_teams, TEAM_KEY)
_SESSION = (layer.dim_sessions, SESSION_KEY)
_CIRCUIT = (layer.dim_circuits, CIRCUIT_KEY)
_LAP = (layer.lap_foreign_keys, LAP_KEY)

RESULTS = Cube(
    table="race_results",
    facts=layer.typed_results,
    parents=(_DRIVER, _TEAM, _SESSION, _CIRCUIT),
    dimensions=RACE_DIMENSIONS,
    measures=("points_scored", "position_gain", "laps_completed"),
)
LAPS = Cube(
    table="laps",
    facts=layer.fact_laps,
    parents=(_DRIVER, _SESSION),
    dimensions=("Driver", "Session", "Compound", "Is Fresh Tyre", "Lap Number", "Year"),
    measures=("tyre_life", "lap_time_sec", "s1_time", "s2_time", "s3_time"),
    total_before=_SESSION,
    identifying_columns=("driver_name", "lap_number"),
)
TELEMETRY = Cube(
    table="telemetry",
    facts=layer.fact_telemetry,
    parents=(_LAP, _DRIVER, _SESSION),
    dimensions=("Driver", "Session", "DRS Status", "Year"),
    measures=("speed", "rpm", "throttle_pct"),
    total_before=_LAP,
)
CUBES = {"results": RESULTS, "laps": LAPS, "telemetry": TELEMETRY}


def build_cube_report(
    tables: Tables,
    cube: str = "results",
    dimension: str = "Driver",
    measure: str = "points_scored",
    aggregate: str = "sum",
    *,
    pivot: str | None = None,
    where: Slice | None = None,
    limit: int | None = DEFAULT_GROUP_LIMIT,
) -> DataFrame:
    """Return the top groups by aggregated `measure`, in descending order with nulls last.

    `pivot` adds a second grouping dimension, in long format. Unparseable values are ignored. Ties
    are broken by the grouping columns, and a `limit` of None returns every group.
    """
    measure_expr = _aggregate_sql(cube, measure, aggregate)
    group_columns = CUBES[cube].columns(dimension, pivot)
    report = (
        CUBES[cube]
        .totals(tables, group_columns, [measure], where)
        .selectExpr(*group_columns, measure_expr)
    )
    return _sort_and_limit(report, _measure_order(measure, group_columns), limit)


def build_podium_report(
    tables: Tables,
    dimension: str = "Driver",
    *,
    pivot: str | None = None,
    where: Slice | None = None,
    limit: int | None = DEFAULT_GROUP_LIMIT,
) -> DataFrame:
    """Return the top groups in the results cube by podium count, then by best mean finish."""
    group_columns = RESULTS.columns(dimension, pivot)
    report = aggregate_by(RESULTS.rows(tables, where), group_columns, **_PODIUM_METRICS)
    return _sort_and_limit(report, _podium_order(group_columns), limit)


def build_all_reports(
    tables: Tables,
    cube: str = "results",
    dimension: str = "Driver",
    measure: str = "points_scored",
    aggregate: str = "sum",
    *,
    pivot: str | None = None,
    where: Slice | None = None,
    limit: int = DEFAULT_GROUP_LIMIT,
) -> DataFrame:
    """Return the union of all reports for a request, keyed by `report_name` and `report_rank`.

    Includes the 'measure' report (see `build_cube_report`) and, for the results cube only, the
    'podiums' report (see `build_podium_report`). Facts are joined and aggregated once for both.
    """
    measure_expr = _aggregate_sql(cube, measure, aggregate)
    group_columns = CUBES[cube].columns(dimension, pivot)

    def build_report(
        name: str, totals: DataFrame, exprs: list[str], order: list[Column]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy("report_name").orderBy(*order))
        top_groups = _sort_and_limit(
            totals.selectExpr(*group_columns, *exprs), order, limit
        )
        labelled = top_groups.withColumn("report_name", lit(name))
        return labelled.select(
            "report_name", rank.alias("report_rank"), *top_groups.columns
        )

    build_measure_report = partial(
        build_report,
        "measure",
        exprs=[measure_expr],
        order=_measure_order(measure, group_columns),
    )
    if CUBES[cube] is not RESULTS:
        return build_measure_report(
            CUBES[cube].totals(tables, group_columns, [measure], where)
        )
    agg_exprs = _partial_aggregate_exprs([measure]) | _PODIUM_METRICS
    totals = written(
        aggregate_by(RESULTS.rows(tables, where), group_columns, **agg_exprs)
    )
    podium_report = build_report(
        "podiums", totals, [*_PODIUM_METRICS], _podium_order(group_columns)
    )
    return union_all([build_measure_report(totals), podium_report])


def _aggregate_sql(cube: str, measure: str, aggregate: str) -> str:
    """Validate the request and return SQL that derives its final aggregate from the partials."""
    validate_choice("cube", cube, CUBES)
    validate_choice("measure", measure, CUBES[cube].measures)
    validate_choice("aggregate", aggregate.lower(), AGGREGATES)
    return f"{AGGREGATES[aggregate.lower()].format(measure)} AS {measure}"


def _measure_order(measure: str, group_columns: list[str]) -> list[Column]:
    return [desc_nulls_last(measure), *map(asc_nulls_last, group_columns)]


def _podium_order(group_columns: list[str]) -> list[Column]:
    return [
        desc("podiums"),
        *map(asc_nulls_last, ["avg_finish_position", *group_columns]),
    ]


def _sort_and_limit(
    report: DataFrame, order: list[Column], limit: int | None
) -> DataFrame:
    return (
        report.orderBy(*order) if limit is None else report.orderBy(*order).limit(limit)
    )
