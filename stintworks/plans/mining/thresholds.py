"""Evaluate a grid of support and confidence thresholds in a single mining run."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from stintworks.functions.ratios import ratio_at_least
from stintworks.operators.frames import with_sql_columns, union_all
from stintworks.operators.itemsets import mine_association_rules
from stintworks.plans.cubes.slicing import Slice
from stintworks.plans.mining.baskets import ATTRIBUTES
from stintworks.plans.mining.rules import consequents_contain, mine_itemsets
from stintworks.sources.store import Tables


def evaluate_threshold_grid(
    tables: Tables,
    support_percents: Sequence[int],
    confidence_percents: Sequence[int],
    target: str,
    where: Slice | None = None,
) -> DataFrame:
    """Return the itemset count, rule counts and outcome for each pair of thresholds.

    Mining runs once at the lowest thresholds; higher thresholds only filter those results.
    """
    itemsets = mine_itemsets(tables, min(support_percents) / 100, where)
    rules = mine_association_rules(itemsets, ATTRIBUTES, min(confidence_percents) / 100)
    count_columns = ["basket_count", "all_baskets"]
    itemsets_and_rules = union_all(
        [
            itemsets.select(*count_columns),
            rules.select(
                *count_columns,
                "antecedent_count",
                consequents_contain(target).alias("has_target"),
            ),
        ]
    )
    cell_exprs = []
    for support, confidence in product(support_percents, confidence_percents):
        meets_support = ratio_at_least("basket_count", "all_baskets", support / 100)
        meets_confidence = ratio_at_least(
            "basket_count", "antecedent_count", confidence / 100
        )
        cell_exprs.append(
            f"""struct({support} AS support_pct, {confidence} AS confidence_pct,
                count_if({meets_support} AND antecedent_count IS NULL) AS itemset_count,
                count_if({meets_support} AND {meets_confidence}) AS rule_count,
                count_if({meets_support} AND {meets_confidence} AND has_target) AS target_count)"""
        )
    grid = itemsets_and_rules.selectExpr(
        f"array({', '.join(cell_exprs)}) AS cells"
    ).selectExpr("inline(cells)")
    return with_sql_columns(
        grid,
        outcome="""CASE WHEN itemset_count = 0 THEN 'no_itemsets'
            WHEN rule_count = 0 THEN 'no_rules'
            WHEN target_count = 0 THEN 'no_target_rules' ELSE 'ok' END""",
    )
