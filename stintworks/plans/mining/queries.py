"""Predefined association rule mining jobs over a store folder."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stintworks.operators.itemsets import item_list, item_text
from stintworks.plans.cubes.slicing import FOLLOWED_TEAMS, Slice
from stintworks.plans.mining import baskets, rules
from stintworks.plans.mining.rules import MinedRules, mine_rules
from stintworks.plans.mining.thresholds import evaluate_threshold_grid
from stintworks.sources.store import Store

log = logging.getLogger(__name__)


def _get_rules_with_diagnostics(result: MinedRules) -> DataFrame:
    if hint := rules.OUTCOME_HINTS.get(result.outcome):
        log.warning(hint)
    return result.rules


def lap_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lap as a basket of tyre, weather and race-outcome items."""
    return baskets.build_lap_baskets(Store(spark, folder))


def frequent_lap_itemsets(
    spark: SparkSession, folder: str, min_support: float = 0.01
) -> DataFrame:
    """Return the itemsets of lap conditions that meet `min_support`, with their exact support."""
    return rules.mine_itemsets(Store(spark, folder), min_support).selectExpr(
        f"{item_text(baskets.ATTRIBUTES)} AS itemset",
        f"size({item_list(baskets.ATTRIBUTES)}) AS item_count",
        "basket_count",
        "basket_count / all_baskets AS support",
    )


def approx_lap_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the itemsets with at least 5% support, for tuning thresholds.

    The result is exact. Sampling would need the same scan and joins as aggregating identical
    baskets, and the work after that aggregation does not grow with the size of the history.
    """
    return frequent_lap_itemsets(spark, folder, min_support=0.05).drop("basket_count")


def mine_lap_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules for personal-best laps, ordered by descending lift."""
    return _get_rules_with_diagnostics(
        mine_rules(Store(spark, folder), target=rules.PERSONAL_BEST)
    )


def all_lap_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine all association rules among lap conditions at the default thresholds."""
    return _get_rules_with_diagnostics(mine_rules(Store(spark, folder)))


def podium_rules_for_teams(
    spark: SparkSession, folder: str, teams: Slice = FOLLOWED_TEAMS
) -> DataFrame:
    """Mine podium-finish rules for `teams`, joining each lap to its team via its race result."""
    return _get_rules_with_diagnostics(
        mine_rules(Store(spark, folder), target=rules.PODIUM_FINISH, where=teams)
    )


def points_rules_in_races(
    spark: SparkSession, folder: str, sessions: str = "Race"
) -> DataFrame:
    """Mine strong rules for scoring points, restricted to the given session types."""
    store = Store(spark, folder)
    session_slice = Slice.parse("Session", sessions)
    return _get_rules_with_diagnostics(
        mine_rules(store, 0.05, 0.5, rules.POINTS_SCORED, session_slice)
    )


def gain_rules_per_circuit(spark: SparkSession, folder: str) -> DataFrame:
    """Mine rules for gaining positions, separately for each circuit."""
    store = Store(spark, folder)
    return _get_rules_with_diagnostics(
        mine_rules(store, 0.05, 0.5, rules.POSITION_GAINED, per="Circuit")
    )


def rule_threshold_outcomes(
    spark: SparkSession, folder: str, year: int = 2024
) -> DataFrame:
    """Count one year's itemsets and rules over a grid of support and confidence thresholds."""
    store = Store(spark, folder)
    year_slice = Slice("Year", (year,))
    return evaluate_threshold_grid(
        store, (1, 5, 25, 60, 100), (10, 90), rules.PERSONAL_BEST, year_slice
    )
