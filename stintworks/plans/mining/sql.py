"""DuckDB reference queries for the mining jobs, over views named after the tables."""

from stintworks.plans.cubes.sql import FACT_LAPS, FACT_RACE_RESULTS, SESSION_WEATHER


def _boolean_item_sql(
    label: str, condition: str, true_text: str = "True", false_text: str = "False"
) -> str:
    return f"'{label}: ' || CASE {condition} WHEN true THEN '{true_text}' WHEN false THEN '{false_text}' END"


_BASKETS = f"""
SELECT season, lap_id, result_id, session_name, session_date, team_name, circuit_name,
    list_sort([i FOR i IN [
    'Compound: ' || compound,
    'Tyre_Life: ' || CASE WHEN tyre_life BETWEEN 5 AND 15 THEN '5-15'
        WHEN tyre_life < 5 THEN '< 5' WHEN tyre_life > 15 THEN '> 15' END,
    'Track_Temp: ' || CASE WHEN track_temp BETWEEN 25 AND 40 THEN '25-40C'
        WHEN track_temp < 25 THEN '< 25C' WHEN track_temp > 40 THEN '> 40C' END,
    {_boolean_item_sql("Personal Best", "is_personal_best")}, {_boolean_item_sql("Rainfall", "rainfall > 0", "Yes", "No")},
    {_boolean_item_sql("Podium Finish", "finish_position <= 3")}, {_boolean_item_sql("Points Scored", "points_scored > 0")},
    {_boolean_item_sql("Position Gained", "position_gain > 0")}] IF i IS NOT NULL]) AS basket_items
FROM ({FACT_LAPS}) JOIN race_sessions USING (season, session_id)
LEFT JOIN circuits USING (season, circuit_id)
LEFT JOIN ({SESSION_WEATHER}) USING (season, session_id)
LEFT JOIN ({FACT_RACE_RESULTS}) USING (season, session_id, driver_id)
LEFT JOIN teams USING (season, team_id)
WHERE compound <> 'UNKNOWN'
"""


def _masked_items_sql(items: str, bit: int) -> str:
    return f"[item FOR item, slot IN {items} IF (mask >> (slot - 1)) & 1 = {bit}]"


def _itemsets_and_splits_ctes(
    support_pct: int, where: str = "true", part: str = "''"
) -> str:
    return f"""
    WITH kinds AS (
        SELECT {part} AS part, basket_items, count(*) AS n FROM ({_BASKETS}) WHERE {where}
        GROUP BY ALL),
    itemsets AS (
        SELECT part, {_masked_items_sql("basket_items", 1)} AS items, sum(n)::BIGINT AS held, total
        FROM (SELECT *, unnest(range(1, 1 << len(basket_items))) AS mask FROM kinds)
        JOIN (SELECT part, sum(n) AS total FROM kinds GROUP BY part) USING (part)
        GROUP BY part, items, total HAVING held * 100 >= total * {support_pct}),
    splits AS (
        SELECT s.*, a.held AS left_held, c.held AS right_held FROM (
            SELECT *, {_masked_items_sql("items", 1)} AS left_items, {_masked_items_sql("items", 0)} AS right_items
            FROM (SELECT *, unnest(range(1, (1 << len(items)) - 1)) AS mask FROM itemsets)) s
        JOIN itemsets a ON a.part = s.part AND a.items = left_items
        JOIN itemsets c ON c.part = s.part AND c.items = right_items)
    """


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    quotient = f"(1000::HUGEINT * {numerator} // ({denominator}))"
    twice_remainder = f"2 * (1000::HUGEINT * {numerator} % ({denominator}))"
    return f"""({quotient} + CASE WHEN {twice_remainder} = {denominator} THEN {quotient} % 2
        WHEN {twice_remainder} > {denominator} THEN 1 ELSE 0 END) / 1000"""


def _rules_sql(target: str, confidence_pct: int = 10, leading: str = "") -> str:
    return f"""
    SELECT {leading} array_to_string(left_items, ', ') AS antecedents,
        array_to_string(right_items, ', ') AS consequents, held AS basket_count,
        {_rounded_ratio_sql("held", "total")} AS support,
        {_rounded_ratio_sql("held", "left_held")} AS confidence,
        {_rounded_ratio_sql("held * total", "left_held * right_held")} AS lift
    FROM splits WHERE held * 100 >= left_held * {confidence_pct}
        AND contains(consequents, '{target}')
    """


LAP_BASKETS = f"SELECT season, lap_id, result_id, basket_items FROM ({_BASKETS})"

FREQUENT_ITEMSETS = f"""{_itemsets_and_splits_ctes(1)}
SELECT array_to_string(items, ', ') AS itemset, len(items)::INTEGER AS item_count,
    held AS basket_count, held / total AS support
FROM itemsets
"""

ALL_RULES = _itemsets_and_splits_ctes(1) + _rules_sql("")
PERSONAL_BEST_RULES = _itemsets_and_splits_ctes(1) + _rules_sql("Personal Best: True")

TEAM_PODIUM_RULES = f"""
{_itemsets_and_splits_ctes(1, "team_name IN ('Velvane Racing', 'Zalrêsk Works')")}
{_rules_sql("Podium Finish: True")}
"""

RACE_POINTS_RULES = f"""
{_itemsets_and_splits_ctes(5, "session_name = 'Race'")}
{_rules_sql("Points Scored: True", 50)}
"""

CIRCUIT_GAIN_RULES = f"""
{_itemsets_and_splits_ctes(5, "circuit_name IS NOT NULL", part="circuit_name")}
{_rules_sql("Position Gained: True", 50, leading="part AS circuit_name,")}
"""

THRESHOLD_OUTCOMES = f"""{_itemsets_and_splits_ctes(1, "year(session_date) = 2024")},
counted AS (
    SELECT support_pct, confidence_pct,
        (SELECT count(*) FROM itemsets WHERE held * 100 >= total * support_pct) AS itemset_count,
        count(held) AS rule_count,
        count(*) FILTER (contains(array_to_string(right_items, ', '), 'Personal Best: True'))
            AS target_count
    FROM (SELECT *, unnest([10, 90]) AS confidence_pct
        FROM (SELECT unnest([1, 5, 25, 60, 100]) AS support_pct))
    LEFT JOIN splits ON held * 100 >= total * support_pct
        AND held * 100 >= left_held * confidence_pct
    GROUP BY support_pct, confidence_pct)
SELECT *, CASE 0 WHEN itemset_count THEN 'no_itemsets' WHEN rule_count THEN 'no_rules'
    WHEN target_count THEN 'no_target_rules' ELSE 'ok' END AS outcome
FROM counted
"""
