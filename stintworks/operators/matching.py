"""Match duplicate rows to an earlier surviving row and merge them.

Rows are ranked by a unique `order` column. `keys` are SQL expressions; a null key matches nothing.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from stintworks.operators.components import (
    with_min_order_per_key,
    label_components_by_keys,
)
from stintworks.operators.frames import with_sql_columns, aggregate_by, union_all
from stintworks.operators.in_task import greedy_match_batches
from stintworks.operators.joins import lookup_join
from stintworks.sources.workspace import checkpoint_reliably

SURVIVOR_COL = "_kept"

# Real data converges in two or three passes. Rows unresolved after this many form long chains.
PASSES_BEFORE_SEQUENTIAL_SCAN = 3
MAX_ROWS_PER_SCAN = 200_000

_MATCH_KEYS_AS_JSON = "transform(held, claim -> to_json(claim))"


def match_to_survivors(
    df: DataFrame,
    order: str,
    keys: Sequence[str],
    rows_per_walk: int = MAX_ROWS_PER_SCAN,
) -> DataFrame:
    """Add `SURVIVOR_COL`, the `order` value of the surviving row that each row matches.

    In order, each row matches an earlier survivor on the first key, falling back to the second
    key, and so on. A row without a match becomes a survivor. Rows only match survivors, so with
    several keys the matching is not transitive.
    """
    if len(keys) == 1:
        matched = with_min_order_per_key(df, SURVIVOR_COL, order, keys[0])
        return with_sql_columns(
            matched, **{SURVIVOR_COL: f"coalesce({SURVIVOR_COL}, {order})"}
        )

    match_keys = {
        f"_claim{key_index}": _build_match_key(keys, key_index)
        for key_index in range(len(keys))
    }
    matched = with_sql_columns(df, **match_keys)
    candidates = aggregate_by(matched, match_keys, owner=f"min({order})")
    owners = _resolve_key_owners(
        candidates.dropna("all", subset=[*match_keys]), [*match_keys], rows_per_walk
    )
    for key in match_keys:
        owner_lookup = owners.selectExpr(f"claim AS {key}", f"owner AS {key}_owner")
        matched = lookup_join(matched, owner_lookup, [key], "left")
    earlier_owners = ", ".join(
        f"IF({key}_owner < {order}, {key}_owner, NULL)" for key in match_keys
    )
    return with_sql_columns(
        matched, **{SURVIVOR_COL: f"coalesce({earlier_owners}, {order})"}
    ).select(*df.columns, SURVIVOR_COL)


def merge_duplicates(
    matched: DataFrame, order: str, columns: Iterable[str], **aggregates: str
) -> DataFrame:
    """Return one row per survivor, taking each column's first non-null value by `order`."""
    first_value_exprs = {
        column: first_non_null(f"`{column}`", order) for column in columns
    }
    return aggregate_by(
        matched, [SURVIVOR_COL], **first_value_exprs, **aggregates
    ).drop(SURVIVOR_COL)


def first_non_null(value: str, order: str) -> str:
    """Return a SQL aggregate that selects the non-null `value` with the lowest `order`."""
    return f"min_by({value}, IF({value} IS NULL, NULL, {order}))"


def _build_match_key(keys: Sequence[str], key_index: int) -> str:
    """Wrap one key in a struct with a field for every key, so that all keys share one type."""
    fields = (
        f"IF({index == key_index}, {key}, NULL) AS key{index}"
        for index, key in enumerate(keys)
    )
    return (
        f"CASE WHEN {keys[key_index]} IS NOT NULL THEN struct({', '.join(fields)}) END"
    )


def _resolve_key_owners(
    candidates: DataFrame, match_keys: Sequence[str], rows_per_walk: int
) -> DataFrame:
    """Return the survivors' match keys, each paired with the survivor that owns it.

    This is greedy maximal matching in parallel passes (Blelloch, Fineman and Shun, 2012): select
    rows that are certain to survive, discard the rows that share a match key with them, and repeat.
    """
    key_array_expr = f"array_compact(array({', '.join(match_keys)})) AS held"
    owners_by_pass = []
    for pass_index in count():
        if pass_index == PASSES_BEFORE_SEQUENTIAL_SCAN:
            candidates = checkpoint_reliably(
                label_components_by_keys(candidates, "chain", "owner", match_keys)
            )
        keyed = candidates.selectExpr("*", key_array_expr)
        use_sequential_scan = (
            pass_index >= PASSES_BEFORE_SEQUENTIAL_SCAN and pass_index % 2 == 1
        )
        survivors = (
            _scan_components(keyed, rows_per_walk)
            if use_sequential_scan
            else _earliest_on_all_keys(keyed)
        )
        owners_by_pass.append(
            checkpoint_reliably(survivors.selectExpr("explode(held) AS claim", "owner"))
        )
        for key in match_keys:
            owned_keys = owners_by_pass[-1].selectExpr(f"claim AS {key}")
            candidates = lookup_join(candidates, owned_keys, [key], "left_anti")
        candidates = checkpoint_reliably(candidates)
        if candidates.isEmpty():
            break
    return union_all(owners_by_pass)


def _earliest_on_all_keys(candidates: DataFrame) -> DataFrame:
    exploded = candidates.selectExpr(
        "explode(held) AS claim", "struct(owner, held) AS bidder"
    )
    earliest_counts = aggregate_by(
        aggregate_by(exploded, ["claim"], bidder="min(bidder)"),
        ["bidder"],
        won="count(*)",
    )
    return earliest_counts.where("won = size(bidder.held)").select("bidder.*")


def _scan_components(candidates: DataFrame, row_limit: int) -> DataFrame:
    """Find survivors by scanning each connected component's earliest rows sequentially.

    A long chain yields only one survivor per parallel pass. Components share no match keys, so
    they are scanned independently. Rows beyond `row_limit` remain unresolved.
    """
    serialised = with_sql_columns(
        candidates.select("chain", "owner", "held"), claims=_MATCH_KEYS_AS_JSON
    )
    ordered = serialised.repartition("chain").sortWithinPartitions("chain", "owner")
    return ordered.mapInArrow(
        partial(greedy_match_batches, row_limit=row_limit), serialised.schema
    )
