"""Dimensions available to cube requests, and slice filters on them."""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stintworks.errors import RequestError
from stintworks.operators.joins import id_range_predicate, lookup_join
from stintworks.plans.cubes import layer
from stintworks.sources.schemas import DRIVER_KEY, ENTRY_KEY, SESSION_KEY, TEAM_KEY
from stintworks.sources.store import Tables

DIMENSION_COLUMNS = {
    "Driver": "driver_name",
    "Team": "team_name",
    "Session": "session_name",
    "Event": "event_name",
    "Circuit": "circuit_name",
    "Year": "session_year",
    "Compound": "compound",
    "Is Fresh Tyre": "fresh_tyre",
    "Lap Number": "lap_number",
    "DRS Status": "drs_status",
}
NUMERIC_DIMENSIONS = ("Year", "Lap Number")

# The dimensions that describe a driver's entry in a session.
RACE_DIMENSIONS = ("Driver", "Team", "Session", "Event", "Circuit", "Year")

# For each large fact table: its parent table, foreign key, and dimensions that filter the parent.
_PARENTS = {
    "laps": ("race_sessions", "session_id", ("Session", "Event", "Circuit", "Year")),
    "telemetry": ("laps", "lap_id", RACE_DIMENSIONS),
}

_NUMERIC_VALUE = re.compile(r"[+-]?[0-9]{1,18}(\.[0-9]*)?")


def validate_choice(kind: str, name: str, choices: Collection[str]) -> None:
    """Raise a `RequestError` listing the valid choices if `name` is not one of them."""
    if name not in choices:
        raise RequestError(
            f"Unknown {kind} {name!r}; choose from: {', '.join(choices)}"
        )


@dataclass(frozen=True)
class Slice:
    """An exact-match filter on `dimension`. `values` are treated as literals, never as SQL."""

    dimension: str
    values: tuple[str | int, ...]

    def __post_init__(self) -> None:
        validate_choice("dimension", self.dimension, DIMENSION_COLUMNS)

    @classmethod
    def parse(cls, dimension: str | None, text: str | None) -> Slice | None:
        """Parse comma-separated values into a slice, trimming each; return None for blank input."""
        if not dimension or not text or not text.strip():
            return None
        values = tuple(value.strip() for value in text.split(","))
        if dimension not in NUMERIC_DIMENSIONS:
            return cls(dimension, values)
        if invalid_values := [
            value for value in values if not _NUMERIC_VALUE.fullmatch(value)
        ]:
            raise RequestError(f"{dimension} takes numbers, not {invalid_values[0]!r}")
        return cls(
            dimension, tuple(int(Decimal(v).to_integral(ROUND_HALF_UP)) for v in values)
        )

    @property
    def column(self) -> str:
        return DIMENSION_COLUMNS[self.dimension]

    @property
    def condition(self) -> Column:
        return col(self.column).isin(list(self.values))


# Default team filter for the predefined team jobs.
FOLLOWED_TEAMS = Slice("Team", ("Velvane Racing", "Zalrêsk Works"))


def with_dimension(df: DataFrame, tables: Tables, dimension: str) -> DataFrame:
    """Add the column for one of the `RACE_DIMENSIONS`, dropping rows with no matching key."""
    lookup, join_key = _get_dimension_lookup(tables, dimension)
    return lookup_join(df, lookup, join_key)


def apply_slices(df: DataFrame, tables: Tables, where: Slice | None) -> DataFrame:
    """Filter rows that have session and driver keys on any of the `RACE_DIMENSIONS`.

    Team filters use `team_id` if the column is present. Otherwise a row matches any team for which
    its driver has a result in that session. Semi joins ensure that rows are never duplicated.
    """
    if where is None:
        return df
    lookup, join_key = _get_dimension_lookup(tables, where.dimension)
    lookup = lookup.where(where.condition)
    if join_key == TEAM_KEY and "team_id" not in df.columns:
        results = lookup_join(tables["race_results"], lookup, TEAM_KEY, "left_semi")
        lookup = results.select(*ENTRY_KEY).distinct()
        join_key = ENTRY_KEY
    return lookup_join(df, lookup, join_key, "left_semi")


def prune_fact_table(tables: Tables, fact_table: str, where: Slice | None) -> Tables:
    """Return `tables` with 'laps' or 'telemetry' pruned to the slice's seasons and ID ranges.

    Seasons come from the matching sessions, as a session's year may differ from its season. The
    scan can then skip partitions and row groups, and other out-of-range rows are filtered out
    before any strings are parsed.
    """
    parent_table, foreign_key, dimensions = _PARENTS.get(fact_table, (None, None, ()))
    if where is None or where.dimension not in dimensions:
        return tables
    # A warehouse has a constant `season` and is partitioned by `source_season` instead.
    is_warehouse = all(
        "source_season" in tables[name].columns for name in (fact_table, parent_table)
    )
    matching_parents = apply_slices(tables[parent_table], tables, where)
    predicate = id_range_predicate(
        matching_parents, "source_season" if is_warehouse else "season", foreign_key
    )
    return ChainMap({fact_table: tables[fact_table].where(predicate)}, tables)


def _get_dimension_lookup(
    tables: Tables, dimension: str
) -> tuple[DataFrame, Sequence[str]]:
    """Return a dimension's lookup table and its join key."""
    validate_choice("dimension", dimension, RACE_DIMENSIONS)
    relation, join_key = {
        "Driver": (layer.dim_drivers, DRIVER_KEY),
        "Team": (layer.dim_teams, TEAM_KEY),
        "Circuit": (layer.session_context, SESSION_KEY),
    }.get(dimension, (layer.dim_sessions, SESSION_KEY))
    return relation(tables).select(*join_key, DIMENSION_COLUMNS[dimension]), join_key
