"""DuckDB reference SQL for the end-to-end pipeline, over views named after the landed tables."""

from stintworks.functions.sql import truncate_to_int
from stintworks.plans.load.sql import LOADED_FEED
from stintworks.plans.merge.sql import resolved_drivers_ctes

YEARLY_STANDINGS = f"""
WITH RECURSIVE {LOADED_FEED}, loaded_drivers AS (
    SELECT season, driver_id, e.full_name AS driver_name, car AS driver_number,
        e.abbreviation AS abbrevation FROM cars),
{resolved_drivers_ctes("loaded_drivers")}
SELECT k.driver_name, year(session_date) AS session_year, count(*) AS result_count,
    sum(coalesce({truncate_to_int("r.e.points")}, 0))::DOUBLE AS points_scored,
    count(*) FILTER ({truncate_to_int("r.e.finish_position")} <= 3) AS podiums
FROM kept_sheet r JOIN loaded s ON s.feed_id = r.feed_id
JOIN people p ON p.season = r.season AND p.driver_id = r.driver_id JOIN people k ON k.n = p.kept_n
GROUP BY ALL
"""
