"""Convert laps into baskets of tyre, weather and race-outcome items for itemset mining.

Each lap produces one basket per result for its driver and session, or a single basket without
outcome items if there is no matching result. Items whose values cannot be parsed are omitted.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stintworks.functions.stored_text import parse_integer
from stintworks.operators.frames import aggregate_by
from stintworks.operators.itemsets import item_list
from stintworks.operators.joins import lookup_join
from stintworks.plans.cubes import layer
from stintworks.plans.cubes.slicing import Slice, apply_slices, with_dimension
from stintworks.sources.schemas import ENTRY_KEY, SESSION_KEY
from stintworks.sources.store import Tables


def _boolean_label_sql(
    condition: str, true_label: str = "True", false_label: str = "False"
) -> str:
    return f"elt(INT({condition}) + 1, '{false_label}', '{true_label}')"


def _bucket_sql(value: str, low: int, high: int, unit: str = "") -> str:
    """Build SQL that bins `value` into three buckets; the middle one includes both bounds."""
    return f"""CASE WHEN {value} < {low} THEN '< {low}{unit}'
        WHEN {value} <= {high} THEN '{low}-{high}{unit}'
        WHEN {value} > {high} THEN '> {high}{unit}' END"""


# Map each item label to the SQL for its value. Items are formatted as '<label>: <value>'.
LAP_ITEMS = {
    "Compound": "compound",
    "Tyre_Life": _bucket_sql("tyre_life", 5, 15),
    "Personal Best": _boolean_label_sql("is_personal_best"),
}
WEATHER_ITEMS = {
    "Rainfall": _boolean_label_sql("rainfall > 0", "Yes", "No"),
    "Track_Temp": _bucket_sql("track_temp", 25, 40, "C"),
}
OUTCOME_ITEMS = {
    "Podium Finish": _boolean_label_sql(layer.IS_PODIUM),
    "Points Scored": _boolean_label_sql("points_scored > 0"),
    "Position Gained": _boolean_label_sql("grid_position > finish_position"),
}
ATTRIBUTES = [*LAP_ITEMS, *WEATHER_ITEMS, *OUTCOME_ITEMS]

# Number of baskets represented by each row of `build_weighted_baskets`.
BASKET_WEIGHT = "coalesce(results, 1)"


def build_lap_baskets(tables: Tables) -> DataFrame:
    """Return one row per basket, with its lap id, result id and sorted `basket_items`."""
    baskets = lookup_join(
        _build_lap_condition_items(tables),
        _build_outcome_items(tables),
        ENTRY_KEY,
        "left",
    )
    return baskets.selectExpr(
        "season", "lap_id", "result_id", f"{item_list(ATTRIBUTES)} AS basket_items"
    )


def build_weighted_baskets(
    tables: Tables, slice_filter: Slice | None = None, per: str | None = None
) -> DataFrame:
    """Return a slice's baskets with one column per attribute, plus the `per` dimension if given.

    A driver's identical results in a session are pre-aggregated to avoid join fan-out on laps.
    """
    team_cols = ["team_id"] if per == "Team" else []
    group_cols = [*ENTRY_KEY, *team_cols, *(f"`{label}`" for label in OUTCOME_ITEMS)]
    laps = _build_lap_condition_items(tables)
    outcomes = _build_outcome_items(tables)
    is_team_slice = slice_filter is not None and slice_filter.dimension == "Team"
    if is_team_slice:
        outcomes = apply_slices(outcomes, tables, slice_filter)
    else:
        laps = apply_slices(laps, tables, slice_filter)
    outcome_counts = aggregate_by(outcomes, group_cols, results="count(*)")
    baskets = lookup_join(
        laps, outcome_counts, ENTRY_KEY, "inner" if is_team_slice else "left"
    )
    return with_dimension(baskets, tables, per) if per else baskets


def _select_item_columns(
    df: DataFrame, keys: list[str], items: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *keys, *(f"{sql} AS `{label}`" for label, sql in items.items())
    )


def _build_lap_condition_items(tables: Tables) -> DataFrame:
    weather = _select_item_columns(
        layer.session_weather(tables), [*SESSION_KEY], WEATHER_ITEMS
    )
    sessions = (
        tables["race_sessions"]
        .select(*SESSION_KEY)
        .join(weather, [*SESSION_KEY], "left")
    )
    laps = layer.fact_laps(tables).where("compound <> 'UNKNOWN'")
    return lookup_join(
        _select_item_columns(laps, [*ENTRY_KEY, "lap_id"], LAP_ITEMS),
        sessions,
        SESSION_KEY,
    )


def _build_outcome_items(tables: Tables) -> DataFrame:
    results = layer.typed_results(
        tables, f"{parse_integer('grid_position')} AS grid_position"
    )
    return _select_item_columns(
        results, [*ENTRY_KEY, "result_id", "team_id"], OUTCOME_ITEMS
    )
