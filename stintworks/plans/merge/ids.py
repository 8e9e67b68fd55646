"""Two strategies for making ids unique across sources.

Shifting offsets each source's ids into a dedicated range. It needs only arithmetic, so ids and
foreign keys in the largest tables are rewritten without a shuffle. Keeping free ids changes as few
ids as possible and never leaves large gaps, but requires joining foreign keys to an id map.

Foreign keys behave the same under both strategies, regardless of id magnitude: a null key stays
null, a valid key maps to its parent's new id, and a dangling key maps to an id that no row has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from stintworks.errors import RequestError
from stintworks.operators.frames import with_sql_columns, aggregate_by, union_all
from stintworks.operators.joins import lookup_join
from stintworks.operators.running import id_blocks, with_row_numbers
from stintworks.plans.merge.spec import SOURCE, STORED_SOURCE
from stintworks.sources.store import Tables
from stintworks.sources.workspace import written

# Range of assignable row ids. Lower values are reserved for dangling foreign keys.
LOWEST_ID, MAX_ID = 2**60 - 2**63, 2**63 - 1

# A table's first source keeps its ids if a contiguous range of this many ids remains free.
_MIN_ID_HEADROOM = 2**61
# Ids are too sparse to shift if their range exceeds the free range divided by this value.
_HEADROOM_DIVISOR = 1024


class IdSpan(NamedTuple):
    """Row count, id bounds and id checksum for a set of `table` rows from one source."""

    table: str
    source: int
    rows: int
    low: int
    high: int
    checksum: int

    def plus(self, other: IdSpan) -> IdSpan:
        """Return this span combined with `other`."""
        return self._replace(
            rows=self.rows + other.rows,
            low=min(self.low, other.low),
            high=max(self.high, other.high),
            checksum=self.checksum ^ other.checksum,
        )


class IdShift(NamedTuple):
    """Maps a source's ids from `low` through `high` to the range beginning at `start`."""

    source: int
    low: int
    high: int
    start: int


class IdPlan(NamedTuple):
    """A table's id allocations so far and its remaining free id range.

    Once any ids are too sparse to shift, each merge assigns sequential ids from `counted_from` to
    rows that no shift covers, and foreign keys are resolved through the id map.
    """

    shifts: Sequence[IdShift] = ()
    next_id: int = 1
    last_id: int = MAX_ID
    counted_from: int | None = None

    def extended(self, spans: Sequence[IdSpan]) -> IdPlan:
        """Return a plan that also covers the new rows in `spans`."""
        shifts = list(self.shifts)
        next_id = self.next_id
        last_id = self.last_id
        is_sequential = self.counted_from is not None
        for span in spans:
            if (
                not shifts
                and not is_sequential
                and (free_range := _find_adjacent_free_range(span))
            ):
                shifts.append(IdShift(span.source, span.low, span.high, span.low))
                next_id, last_id = free_range
            for low, high in list(_find_uncovered_ranges(span, shifts)):
                is_sequential = (
                    is_sequential
                    or (high - low + 1) * _HEADROOM_DIVISOR > last_id - next_id
                )
                if not is_sequential:
                    shifts.append(IdShift(span.source, low, high, next_id))
                    next_id += high - low + 1
        if is_sequential:
            return IdPlan(
                shifts, next_id + sum(span.rows for span in spans), last_id, next_id
            )
        return IdPlan(shifts, next_id, last_id)

    def shifted(self, column: str) -> str:
        """Return SQL for a shifted id or foreign key, which is null if no shift covers it."""
        cases = [f"WHEN {SOURCE} = {STORED_SOURCE}L THEN {column}"]
        for source, low, high, start in self.shifts:
            shifted_id = column if start == low else f"{column} - ({low}L) + ({start}L)"
            in_range = f"{SOURCE} = {source}L AND {column} BETWEEN {low}L AND {high}L"
            cases.append(f"WHEN {in_range} THEN {shifted_id}")
        return f"CASE {' '.join(cases)} END"

    def numbered(self, source_ids: DataFrame) -> DataFrame:
        """Add `new_id` to (`SOURCE`, `old_id`) rows, which must be distinct for sequential numbering."""
        if self.counted_from is None:
            return with_sql_columns(source_ids, new_id=self.shifted("old_id"))
        blocks = [SOURCE, *id_blocks(source_ids, "old_id")]
        ranked = with_row_numbers(
            source_ids, "rank", group=[], order=["old_id"], blocks=blocks
        )
        new_id = (
            f"coalesce({self.shifted('old_id')}, rank + ({self.counted_from - 1}L))"
        )
        return with_sql_columns(ranked, new_id=new_id).drop("rank")


def dangling_id_sql(foreign_key: str) -> str:
    """Return SQL mapping a dangling foreign key to an id below all row ids, shared only by equal keys."""
    reserved_id = (
        f"{LOWEST_ID - 1}L - (xxhash64({SOURCE}, {foreign_key}) & {2**60 - 1}L)"
    )
    return f"IF({foreign_key} IS NULL OR {SOURCE} = {STORED_SOURCE}L, {foreign_key}, {reserved_id})"


def compute_id_spans(
    tables: Tables, split_conditions: Mapping[str, str] | None = None
) -> list[IdSpan]:
    """Compute one span per table and source in a single pass over the `source_id` columns.

    A table with a SQL condition in `split_conditions` gets a separate span per condition value.
    `low` is None if all of a span's ids are null, or if the condition is null for its rows.
    """
    conditions = dict.fromkeys(tables, "true") | dict(split_conditions or {})
    agg_exprs = {
        "rows": "count(*)",
        "low": "min(source_id) FILTER (WHERE side IS NOT NULL)",
        "high": "max(source_id)",
        "checksum": "bit_xor(xxhash64(source_id))",
    }
    id_dfs = [
        df.selectExpr(
            f"'{name}' AS table", SOURCE, "source_id", f"{conditions[name]} AS side"
        )
        for name, df in tables.items()
    ]
    spans = (
        aggregate_by(
            union_all(id_dfs), ["side", "table", SOURCE], **agg_exprs
        ).collect()
        if id_dfs
        else []
    )
    return [IdSpan(*span) for _, *span in spans]


def combine_spans(spans: Iterable[IdSpan]) -> list[IdSpan]:
    """Combine spans into one per table and source, and return them sorted."""
    totals: dict[tuple[str, int], IdSpan] = {}
    for span in spans:
        key = span.table, span.source
        totals[key] = totals[key].plus(span) if key in totals else span
    return sorted(totals.values())


def keep_free_ids(source_ids: DataFrame) -> DataFrame:
    """Add `new_id` to distinct (`SOURCE`, `old_id`) rows, renumbering only on collision.

    In source and id order, a row keeps its id if it is still free, and otherwise gets the maximum
    id so far plus 1. A source's renumbered rows therefore fill one contiguous range, and a row is
    renumbered exactly when an earlier source has its id or the id falls in such a range. Only the
    range lengths depend on each other. They are estimated, then recomputed for all sources at once
    until they converge. The initial estimate is exact when ids restart in every source.
    """
    blocks = id_blocks(source_ids, "old_id")
    rank_ids = partial(with_row_numbers, name="rank", order=["old_id"], blocks=blocks)
    flagged = with_sql_columns(
        source_ids, is_first=f"{SOURCE} = min({SOURCE}) OVER (PARTITION BY old_id)"
    )
    ranked = written(rank_ids(flagged, group=[SOURCE, "is_first"]))
    source_stats = sorted(
        aggregate_by(ranked, [SOURCE], rows="count(*)", high="max(old_id)").collect()
    )
    max_ids = {source: high for source, _, high in source_stats}

    previous_counts = None
    renumbered_counts = {source: row_count for source, row_count, _ in source_stats[1:]}
    while renumbered_counts != previous_counts:
        previous_counts, (prior_max_id, in_ranges) = renumbered_counts, _id_ranges_sql(
            max_ids, renumbered_counts
        )
        renumbered_counts = _count_renumbered(
            with_sql_columns(ranked, top=prior_max_id).dropna(subset="top"), in_ranges
        )
    if max(max_ids.values(), default=0) + sum(renumbered_counts.values()) > MAX_ID:
        raise RequestError(
            "Too few ids are free above the highest; merge without keeping free ids"
        )

    with_collision_flag = with_sql_columns(
        ranked.drop("rank"), moves=f"NOT is_first OR {in_ranges}"
    )
    return rank_ids(with_collision_flag, group=[SOURCE, "moves"]).selectExpr(
        SOURCE, "old_id", f"IF(moves, {prior_max_id} + rank, old_id) AS new_id"
    )


def _find_adjacent_free_range(span: IdSpan) -> tuple[int, int] | None:
    candidates = (
        [(span.high + 1, MAX_ID), (LOWEST_ID, span.low - 1)]
        if span.low >= LOWEST_ID
        else []
    )
    return next(
        ((low, high) for low, high in candidates if high - low >= _MIN_ID_HEADROOM),
        None,
    )


def _find_uncovered_ranges(
    span: IdSpan, shifts: Sequence[IdShift]
) -> Iterator[tuple[int, int]]:
    """Yield the id ranges needed to extend a source's contiguous shifts to cover `span`."""
    source_shifts = [shift for shift in shifts if shift.source == span.source]
    low = min((shift.low for shift in source_shifts), default=span.high + 1)
    high = max((shift.high for shift in source_shifts), default=span.high)
    if span.low < low:
        yield span.low, low - 1
    if span.high > high:
        yield high + 1, span.high


def _id_ranges_sql(
    max_ids: Mapping[int, int], renumbered_counts: Mapping[int, int]
) -> tuple[str, str]:
    """Return SQL for the maximum id before a row's source and for whether its id is in a renumbered range."""
    running_max = -MAX_ID - 1
    cases = ["WHEN false THEN 0L"]
    range_conditions = ["false"]
    for source, high in max_ids.items():
        if source in renumbered_counts:
            cases.append(f"WHEN {SOURCE} = {source}L THEN {running_max}L")
            start = running_max
            running_max = min(running_max + renumbered_counts[source], MAX_ID)
            range_conditions.append(f"old_id > {start}L AND old_id <= {running_max}L")
        running_max = max(running_max, high)
    return f"CASE {' '.join(cases)} END", f"({' OR '.join(range_conditions)})"


def _count_renumbered(ranked: DataFrame, in_ranges: str) -> dict[int, int]:
    """Count renumbered rows per source, given the maximum id (`top`) and ranges of earlier sources."""
    collision_counts = aggregate_by(
        ranked,
        [SOURCE],
        taken=f"count_if(NOT is_first OR old_id <= top AND {in_ranges})",
        below="count_if(is_first AND old_id <= top)",
    )
    # Renumbered rows get ids above `top`, so rows that already have those ids are renumbered too.
    # The collisions cascade until there are enough gaps in the id sequence to absorb them.
    is_displaced = "is_first AND old_id > top AND old_id - (rank - below) - taken < top"
    with_counts = lookup_join(ranked, collision_counts, [SOURCE])
    renumbered_counts = aggregate_by(
        with_counts, [SOURCE], rows=f"max(taken) + count_if({is_displaced})"
    )
    return dict(renumbered_counts.collect())
