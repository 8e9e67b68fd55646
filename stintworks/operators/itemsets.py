"""Mine exact frequent itemsets and association rules from baskets with a few attributes.

A basket is a row with one string column per attribute, and contains the item '<attribute>: <value>'
for each non-null value. Itemsets use the same schema. Identical baskets are counted before subsets
are enumerated, so after that aggregation the cost depends on the number of distinct baskets, not
the row count. A basket of n attributes has 2^n subsets, so this scales to about a dozen attributes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stintworks.functions.ratios import ratio_at_least
from stintworks.operators.frames import with_sql_columns, aggregate_by
from stintworks.operators.joins import lookup_join
from stintworks.sources.workspace import checkpoint_reliably, written


def item_list(attributes: Sequence[str]) -> str:
    """Return SQL for a row's items as an array, sorted by code point."""
    coalesced_items = ", ".join(
        f"coalesce({item}, '')" for item in _sorted_items(attributes)
    )
    return f"array_remove(array({coalesced_items}), '')"


def item_text(attributes: Sequence[str], itemset: str | None = None) -> str:
    """Return SQL for the sorted items of a row, or of its `itemset` struct, joined by ', '."""
    return f"concat_ws(', ', {', '.join(_sorted_items(attributes, itemset))})"


def mine_frequent_itemsets(
    baskets_df: DataFrame,
    attributes: Sequence[str],
    min_support: float,
    *,
    weight: str = "1",
    by: Sequence[str] = (),
) -> DataFrame:
    """Find the non-empty itemsets with support of at least `min_support` in each `by` group.

    Each row counts as `weight` baskets. Returns `by`, the attributes, `basket_count` and
    `all_baskets`, the size of the group.
    """
    group_cols = [*by, *_quote_identifiers(attributes)]
    basket_counts_df = aggregate_by(
        baskets_df, group_cols, basket_count=f"sum({weight})"
    )
    basket_counts_df = checkpoint_reliably(
        _repartition_by_key(basket_counts_df, group_cols)
    )
    subsets_df = _with_subset_masks(basket_counts_df, attributes).selectExpr(
        *by, *_select_by_mask(attributes, "_mask"), "basket_count"
    )
    itemsets_df = aggregate_by(subsets_df, group_cols, basket_count="sum(basket_count)")
    totals_df = aggregate_by(basket_counts_df, by, all_baskets="sum(basket_count)")
    if by:
        with_totals_df = lookup_join(itemsets_df, totals_df, by)
    else:
        with_totals_df = itemsets_df.withColumn("all_baskets", totals_df.scalar())
    return with_totals_df.where(
        ratio_at_least("basket_count", "all_baskets", min_support)
    )


def mine_association_rules(
    itemsets_df: DataFrame,
    attributes: Sequence[str],
    min_confidence: float,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split frequent itemsets into all rules with two non-empty sides that meet `min_confidence`.

    Returns `by`, the structs `antecedent` and `consequent`, and the counts `basket_count`,
    `antecedent_count`, `consequent_count` and `all_baskets`.
    """
    itemsets_df = written(itemsets_df)
    rules_df = (
        _with_subset_masks(
            _repartition_by_key(itemsets_df, [*by, *_quote_identifiers(attributes)]),
            attributes,
        )
        .where("_mask <> _held")
        .selectExpr(
            *by,
            f"struct({', '.join(_select_by_mask(attributes, '_mask'))}) AS antecedent",
            f"struct({', '.join(_select_by_mask(attributes, '~_mask'))}) AS consequent",
            "basket_count",
            "all_baskets",
        )
    )
    itemset_struct = f"struct({', '.join(_quote_identifiers(attributes))})"
    for side in ("antecedent", "consequent"):
        counts_df = itemsets_df.selectExpr(
            *by, f"{itemset_struct} AS {side}", f"basket_count AS {side}_count"
        )
        rules_df = lookup_join(rules_df, counts_df, [*by, side])
    return rules_df.where(
        ratio_at_least("basket_count", "antecedent_count", min_confidence)
    )


def _quote_identifiers(attributes: Sequence[str]) -> list[str]:
    return [f"`{attribute}`" for attribute in attributes]


def _sorted_items(attributes: Sequence[str], itemset: str | None = None) -> list[str]:
    """Return sorted item expressions. The attribute prefix makes the order data-independent."""
    prefix = f"{itemset}." if itemset else ""
    return sorted(
        f"'{attribute}: ' || {prefix}`{attribute}`" for attribute in attributes
    )


def _repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition a small input before a costly explode that Spark would otherwise run as one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key)


def _non_null_mask(attributes: Sequence[str]) -> str:
    bits = (
        f"IF(`{name}` IS NULL, 0, {1 << bit})" for bit, name in enumerate(attributes)
    )
    return f"({' + '.join(bits)})"


def _with_subset_masks(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Explode each row into one per non-empty subset `_mask` of its non-null attributes `_held`."""
    non_null_mask_df = with_sql_columns(df, _held=_non_null_mask(attributes))
    exploded_df = with_sql_columns(
        non_null_mask_df, _mask="explode(sequence(0, _held))"
    )
    return exploded_df.where("_mask > 0 AND (_mask & _held) = _mask")


def _select_by_mask(attributes: Sequence[str], mask: str) -> list[str]:
    return [
        f"IF(({mask} & {1 << bit}) = 0, NULL, `{name}`) AS `{name}`"
        for bit, name in enumerate(attributes)
    ]
