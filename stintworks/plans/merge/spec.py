"""Table specifications for a merge: id columns, foreign keys and natural keys."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from stintworks.errors import RequestError
from stintworks.sources.schemas import ID_COLUMNS, FOREIGN_KEYS

# Identifies each row's source, which scopes its ids and foreign keys. Lower values take precedence.
SOURCE = "_source"
# Existing warehouse rows take precedence over every incoming source.
STORED_SOURCE = -(2**62)
# Each (store, season) pair is a separate source, ordered by store and then by season.
SOURCE_FROM_LINEAGE = f"source_store * {2**32}L + source_season"
LINEAGE_FROM_SOURCE = {
    "source_store": f"INT(shiftright({SOURCE} + {2**31}L, 32))",
    "source_season": f"INT(shiftright(shiftleft({SOURCE}, 32), 32))",
}


class SourceOrigin(NamedTuple):
    """The store number and season that identify a source."""

    store: int
    season: int


def decode_source(source: int) -> SourceOrigin:
    """Decode a `SOURCE` value into its store number and season."""
    store, season = divmod(source + 2**31, 2**32)
    return SourceOrigin(store, season - 2**31)


def with_season_as_source(df: DataFrame) -> DataFrame:
    """Add a `SOURCE` column equal to the season, for rows from a single store."""
    return df.selectExpr("*", f"BIGINT(season) AS {SOURCE}")


@dataclass(frozen=True)
class TableSpec:
    """Merge configuration for one table.

    `links` maps foreign key columns to their parent tables. `match_on` lists natural keys as SQL
    expressions in priority order: a row that shares a key with an earlier survivor is merged into
    it instead of being inserted, and null keys never match. Ids are unique within `id_scope`.
    A table without an integer `id_column` is appended as is and cannot be a foreign key target.
    """

    name: str
    id_column: str | None = None
    links: Mapping[str, str] = field(default_factory=dict)
    match_on: Sequence[str] = ()
    id_scope: Sequence[str] = ()

    @property
    def id_and_links(self) -> list[str]:
        """The id and foreign key columns, which a merge remaps."""
        return [*filter(None, [self.id_column]), *self.links]

    @property
    def order(self) -> str:
        """The SQL sort key that orders the table's rows across sources."""
        return f"struct({', '.join([SOURCE, self.id_column, *self.id_scope])})"

    @property
    def matches_through_links(self) -> bool:
        """Whether the parent tables must be matched before this table."""
        return bool(self.match_on and self.links)


Schema = Sequence[TableSpec]


def validate_schema(schema: Schema) -> None:
    """Check foreign key targets, and that natural-key tables have ids and follow their parents."""
    for position, table in enumerate(schema):
        candidates = schema[:position] if table.matches_through_links else schema
        valid_parents = {parent.name for parent in candidates if parent.id_column}
        if invalid := sorted(set(table.links.values()) - valid_parents):
            raise RequestError(
                f"Table {table.name} links to {invalid}, with no id declared earlier"
            )
        if table.match_on and not table.id_column:
            raise RequestError(f"Table {table.name} needs an id column to be matched")


def schema_from_json(text: str) -> Schema:
    """Parse a schema from a JSON list with one object of `TableSpec` fields per table."""
    try:
        return [TableSpec(**fields) for fields in json.loads(text)]
    except (TypeError, ValueError) as error:
        raise RequestError(
            f"The schema is not a JSON list of tables: {error}"
        ) from error


def find_descendants(schema: Schema, name: str) -> set[str]:
    """Return the other tables that reference table `name`, directly or transitively."""
    visited, frontier = set(), {name}
    while frontier:
        visited |= frontier
        frontier = {
            table.name for table in schema if frontier & {*table.links.values()}
        } - visited
    return visited - {name}


def subset_schema(schema: Schema, *names: str) -> Schema:
    """Select the named tables. Foreign keys to excluded tables become ordinary columns."""
    return [
        replace(
            table,
            links={fk: parent for fk, parent in table.links.items() if parent in names},
        )
        for table in schema
        if table.name in names
    ]


def _racing_table(name: str, *match_on: str, id_scope: Sequence[str] = ()) -> TableSpec:
    return TableSpec(
        name, ID_COLUMNS[name], FOREIGN_KEYS.get(name, {}), match_on, id_scope
    )


CIRCUITS = _racing_table("circuits", "circuit_name")
TEAMS = _racing_table("teams", "team_name")
DRIVERS = _racing_table(
    "drivers",
    "IF(abbrevation = '', NULL, abbrevation)",
    "IF(driver_name <> '' AND driver_number IS NOT NULL, struct(driver_name, driver_number), NULL)",
)
TRACK_MARKERS = _racing_table(
    "track_markers",
    "struct(marker_kind, circuit_id, marker_number, letter)",
    id_scope=["marker_kind"],
)

RACING_SCHEMA: Schema = (
    CIRCUITS,
    TRACK_MARKERS,
    DRIVERS,
    TEAMS,
    *map(
        _racing_table, ("race_sessions", "race_results", "weather", "laps", "telemetry")
    ),
)
