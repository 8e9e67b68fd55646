"""Detect source rows that have not been merged into the warehouse, without a change log.

A row is identified by its store, season and id, or by all its values if its table has no id. The
warehouse records the count, checksum and high-water mark of the merged ids per table and season.
If the count and checksum up to that mark are unchanged, only higher ids can be new and no join is
needed. Otherwise, the season's ids are compared with the merged ids using 64-id bitmasks. These
also give the count and id range of the late-arriving rows, so those rows are read only once.
"""

from collections.abc import Callable, Iterable, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stintworks.operators.frames import with_sql_columns, aggregate_by, union_all
from stintworks.plans.merge.ids import IdSpan, combine_spans, compute_id_spans
from stintworks.plans.merge.spec import SOURCE, Schema, TableSpec, decode_source
from stintworks.sources.store import Tables
from stintworks.sources.workspace import written

# SQL for the index of an id's 64-id block, and for its bit in that block's bitmask.
_BLOCK = "shiftright(source_id, 6)"
_BIT = "shiftleft(1L, INT(source_id & 63))"


class IncrementalRows(NamedTuple):
    """The new `rows` by table, their id `spans`, and the tables whose sources are `unchanged`."""

    rows: dict[str, DataFrame]
    spans: list[IdSpan]
    unchanged: set[str]


def find_new_rows(
    schema: Schema,
    incoming: Tables,
    merged_spans: Sequence[IdSpan],
    read_merged_rows: Callable[[TableSpec], DataFrame],
) -> IncrementalRows:
    """Return the `incoming` rows of each table that have not been merged yet."""
    max_ids = {(span.table, span.source): span.high for span in merged_spans}
    known_tables = [
        table for table in schema if any(name == table.name for name, _ in max_ids)
    ]
    watermark_filters = {
        table.name: " OR ".join(
            f"{SOURCE} = {source}L AND source_id <= {max_id}L"
            for (name, source), max_id in max_ids.items()
            if name == table.name
        )
        for table in known_tables
    }
    differing = set(compute_id_spans(incoming, watermark_filters)) - set(merged_spans)
    with_ids = {span for span in differing if span.low is not None}
    appended_spans = {
        s for s in with_ids if s.low > max_ids.get((s.table, s.source), -inf)
    }
    changed_spans = with_ids - appended_spans

    late_rows, late_ids = {}, {}
    for table in known_tables:
        name = table.name
        if not any(span.table == name for span in changed_spans):
            continue
        candidate_df = _filter_to_spans(
            incoming[name].where(watermark_filters[name]), name, changed_spans
        )
        merged_df = _filter_to_spans(read_merged_rows(table), name, changed_spans)
        if table.id_column is None:
            late_rows[name] = candidate_df.exceptAll(
                merged_df.select(*candidate_df.columns)
            )
        else:
            masks = _build_new_id_bitmasks(candidate_df, merged_df, table)
            late_rows[name], late_ids[name] = _filter_by_bitmasks(
                masks, candidate_df
            ), _decode_id_bitmasks(masks)
    late_spans = _compute_late_spans(late_rows, late_ids, merged_spans, changed_spans)

    new_rows = dict(incoming)
    for name, predicate in watermark_filters.items():
        new_rows[name] = _filter_to_spans(
            incoming[name].where(f"NOT ({predicate})"), name, appended_spans
        )
        if name in late_rows:
            new_rows[name] = new_rows[name].unionByName(
                _filter_to_spans(late_rows[name], name, late_spans)
            )
    unchanged = watermark_filters.keys() - {span.table for span in differing}
    return IncrementalRows(
        new_rows, combine_spans([*appended_spans, *late_spans]), unchanged
    )


def _compute_late_spans(
    late_rows: Tables,
    late_ids: Tables,
    merged_spans: Sequence[IdSpan],
    changed_spans: set[IdSpan],
) -> list[IdSpan]:
    """Compute the id spans of `late_rows`, scanning them only where `late_ids` is insufficient.

    The distinct late ids plus the merged ids reconcile with the source's entry in `changed_spans`,
    unless rows are duplicated or were deleted from the store.
    """
    previous = {(span.table, span.source): span for span in merged_spans}
    late_by_total = {
        s.plus(previous[s.table, s.source]): s for s in compute_id_spans(late_ids)
    }
    unreconciled = changed_spans - late_by_total.keys()
    to_rescan = {
        name: _filter_to_spans(late_rows[name], name, unreconciled)
        for name in {s.table for s in unreconciled}
    }
    return [
        *(late_by_total[s] for s in changed_spans - unreconciled),
        *compute_id_spans(to_rescan),
    ]


def _filter_to_spans(
    df: DataFrame, table_name: str, spans: Iterable[IdSpan]
) -> DataFrame:
    """Keep rows that may fall in a table's spans, allowing partition and row group pruning."""
    table_spans = sorted(span for span in spans if span.table == table_name)
    ranges = " OR ".join(
        f"source_id >= {s.low}L AND source_id <= {s.high}L" for s in table_spans
    )
    return df.where(
        col(SOURCE).isin([span.source for span in table_spans])
        & col("source_season").isin(
            [decode_source(span.source).season for span in table_spans]
        )
        & expr(ranges or "false")
    )


def _build_new_id_bitmasks(
    df: DataFrame, merged_df: DataFrame, table: TableSpec
) -> DataFrame:
    """Build `_new` bitmasks of the ids in `df` but not in `merged_df`. Null scopes never match."""
    scope = [SOURCE, *table.id_scope]
    incoming_bits = df.selectExpr(*scope, f"{_BLOCK} AS _block", f"{_BIT} AS _offered")
    merged_bits = merged_df.selectExpr(
        *scope, f"{_BLOCK} AS _block", f"{_BIT} AS _held"
    ).dropna(subset=scope)
    mask_sql = "bit_or(_offered) & ~coalesce(bit_or(_held), 0L)"
    masks = aggregate_by(
        union_all([incoming_bits, merged_bits]), [*scope, "_block"], _new=mask_sql
    )
    # Materialize the bitmasks so Spark knows they are small before it shuffles full rows.
    return written(masks.where("_new <> 0"))


def _filter_by_bitmasks(masks: DataFrame, df: DataFrame) -> DataFrame:
    keyed_df = with_sql_columns(df, _block=_BLOCK)
    in_block = (
        keyed_df[name].eqNullSafe(masks[name])
        for name in masks.columns
        if name != "_new"
    )
    is_new = [*in_block, expr(f"_new & {_BIT} <> 0")]
    return keyed_df.join(masks, is_new, "left_semi").drop("_block")


def _decode_id_bitmasks(masks: DataFrame) -> DataFrame:
    ids = with_sql_columns(
        masks, source_id="explode(sequence(_block * 64, _block * 64 + 63))"
    )
    return ids.where(f"_new & {_BIT} <> 0")
