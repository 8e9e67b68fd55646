"""Mine association rules among lap conditions."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from stintworks.errors import RequestError
from stintworks.functions.ratios import rounded_ratio, to_decimal
from stintworks.operators.itemsets import (
    mine_association_rules,
    mine_frequent_itemsets,
    item_text,
)
from stintworks.plans.cubes.slicing import DIMENSION_COLUMNS, Slice
from stintworks.plans.mining.baskets import (
    ATTRIBUTES,
    BASKET_WEIGHT,
    build_weighted_baskets,
)
from stintworks.sources.store import Tables
from stintworks.sources.workspace import checkpoint_reliably

PERSONAL_BEST = "Personal Best: True"
PODIUM_FINISH = "Podium Finish: True"
POINTS_SCORED = "Points Scored: True"
POSITION_GAINED = "Position Gained: True"

# Troubleshooting hints, keyed by the mining stage that returned no rows.
OUTCOME_HINTS = {
    "no_itemsets": "No combination of conditions is frequent enough; try a lower support.",
    "no_rules": "There are frequent combinations, but no rule reaches the confidence.",
    "no_target_rules": "There are rules, but none leads to the target.",
}


@dataclass(frozen=True)
class MinedRules:
    """Output of a mining run: the final `rules`, plus intermediates to diagnose an empty result."""

    itemsets: DataFrame
    all_rules: DataFrame
    targeted_rules: DataFrame
    groups: list[str]

    @property
    def rules(self) -> DataFrame:
        """Rules matching the target, by descending lift, with metrics rounded to three decimals."""
        count = to_decimal("basket_count")
        total = to_decimal("all_baskets")
        lhs_count = to_decimal("antecedent_count")
        rhs_count = to_decimal("consequent_count")
        metrics = self.targeted_rules.selectExpr(
            *self.groups,
            f"{item_text(ATTRIBUTES, 'antecedent')} AS antecedents",
            f"{item_text(ATTRIBUTES, 'consequent')} AS consequents",
            "basket_count",
            f"{rounded_ratio(count, total)} AS support",
            f"{rounded_ratio(count, lhs_count)} AS confidence",
            f"{rounded_ratio(f'{count} * {total}', f'{lhs_count} * {rhs_count}')} AS lift",
            "basket_count / antecedent_count * all_baskets / consequent_count AS exact_lift",
        )
        sort_columns = [
            *self.groups,
            desc("lift"),
            desc("exact_lift"),
            "antecedents",
            "consequents",
        ]
        return metrics.orderBy(*sort_columns).drop("exact_lift")

    @cached_property
    def outcome(self) -> str:
        """'ok', or the `OUTCOME_HINTS` key for the first stage that returned no rows."""
        if not self.targeted_rules.isEmpty():
            return "ok"
        if self.itemsets.isEmpty():
            return "no_itemsets"
        return "no_rules" if self.all_rules.isEmpty() else "no_target_rules"


def consequents_contain(target: str) -> Column:
    """Build a predicate for rules whose consequent text has `target` as a literal substring."""
    return expr(item_text(ATTRIBUTES, "consequent")).contains(target)


def mine_itemsets(
    tables: Tables,
    min_support: float,
    where: Slice | None = None,
    per: str | None = None,
) -> DataFrame:
    """Mine frequent itemsets from the laps in a slice, optionally grouped by dimension `per`."""
    _validate_fraction("support", min_support)
    baskets = build_weighted_baskets(tables, where, per)
    group_columns = _group_columns(per)
    return mine_frequent_itemsets(
        baskets, ATTRIBUTES, min_support, weight=BASKET_WEIGHT, by=group_columns
    )


def mine_rules(
    tables: Tables,
    min_support: float = 0.01,
    min_confidence: float = 0.1,
    target: str | None = None,
    where: Slice | None = None,
    per: str | None = None,
) -> MinedRules:
    """Mine association rules from the laps in a slice, optionally grouped by dimension `per`.

    Antecedents and consequents may both have multiple items. Thresholds apply to unrounded ratios.
    """
    _validate_fraction("confidence", min_confidence)
    itemsets = mine_itemsets(tables, min_support, where, per)
    rules = mine_association_rules(
        itemsets, ATTRIBUTES, min_confidence, by=_group_columns(per)
    )
    targeted_rules = rules.where(consequents_contain(target)) if target else rules
    return MinedRules(
        itemsets, rules, checkpoint_reliably(targeted_rules), _group_columns(per)
    )


def _group_columns(per: str | None) -> list[str]:
    return [DIMENSION_COLUMNS[per]] if per else []


def _validate_fraction(name: str, value: float) -> None:
    if not 0 <= value <= 1:
        raise RequestError(f"The {name} must lie between 0 and 1, not at {value}")
