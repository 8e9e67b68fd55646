"""Tests for reports on small inputs with hand-calculated expected results."""

from datetime import datetime

import pytest

from stintworks.plans.audit import queries as audit
from stintworks.plans.cubes.cube import build_all_reports
from stintworks.plans.insights import queries as insights
from stintworks.plans.mining import queries as mining
from stintworks.plans.pit import queries as pit
from tests.compare import collect_sorted_rows

RACE_DAY = datetime(2024, 5, 5)
RACE = {
    "event_name": "GP",
    "session_name": "Race",
    "session_date": RACE_DAY,
    "circuit_id": 1,
}
DIMENSIONS = {
    "circuits": [{"circuit_name": "Ring"}],
    "teams": [{"team_name": "Red"}],
    "drivers": [{"driver_name": "Ana"}, {"driver_name": "Bo"}],
    "race_sessions": [RACE],
}


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def format_duration(seconds: int) -> str:
    return f"0 days 00:{seconds // 60:02}:{seconds % 60:02}"


@pytest.fixture
def answer(spark, make_store):
    return lambda job, **tables: job(spark, make_store(**tables).root)


def test_driver_career_merges_name_variants(answer):
    report_df = answer(
        insights.merged_driver_careers,
        drivers=rows(
            "season driver_id driver_name abbrevation",
            *[
                (2023, 1, "Ana", "ANA"),
                (2024, 1, "Bo", "BOB"),
                (2024, 2, "Anna", "ANA"),
            ],
        ),
        race_results=rows(
            "season driver_id points finish_position",
            *[(2023, 1, "25", "1"), (2024, 2, "0.5", "4"), (2024, 2, "n/a", "3")],
        ),
        laps=[{"driver_id": 2}],
        telemetry=rows("lap_id speed", (1, "99"), (1, "310"), (2, "999")),
    )
    assert collect_sorted_rows(report_df) == [
        (2023, 1, "Ana", 2, 3, 1, 25.5, 2, 310),
        (2024, 1, "Bo", 0, 0, 0, 0, 0, None),
    ]


TABLES_WITH_DUPLICATES = {
    "race_sessions": [RACE, RACE, RACE | {"season": 2025}, {}, {}],
    "laps": rows(
        "session_id lap_number", (1, "1"), (1, "1.0"), (2, "1"), (2, "2"), driver_id=1
    ),
    "telemetry": rows("lap_id sample_date", (1, RACE_DAY), (3, RACE_DAY), (2, None)),
}


def test_audit_finds_duplicates_within_season_and_ignores_null_keys(answer):
    assert collect_sorted_rows(
        answer(audit.audit_repeated_loads, **TABLES_WITH_DUPLICATES)
    ) == [
        ("laps", 2024, 2, 1, 2),
        ("race_sessions", 2024, 2, 1, 2),
    ]


def test_repair_remaps_foreign_keys_before_deduplicating_child_rows(answer):
    assert collect_sorted_rows(
        answer(audit.repair_repeated_loads, **TABLES_WITH_DUPLICATES)
    ) == [
        ("laps", 2024, 2, "removed", 1, 1),
        ("laps", 2024, 3, "removed", 1, 1),
        ("laps", 2024, 4, "repointed", 4, 1),
        ("race_sessions", 2024, 2, "removed", 1, None),
        ("telemetry", 2024, 2, "removed", 1, 1),
        ("telemetry", 2024, 3, "repointed", 3, 1),
    ]


def test_audit_counts_unparseable_values_and_reports_most_frequent(answer):
    speeds = [
        {"speed": text} for text in (None, " 3 ", "1e1", "nan", "nan", "n/a", "n/a", "")
    ]
    report_df = answer(audit.audit_unreadable_values, telemetry=speeds)
    assert collect_sorted_rows(report_df.where("column_name IN ('rpm', 'speed')")) == [
        ("telemetry", 2024, "rpm", 8, 0, 0, None),
        ("telemetry", 2024, "speed", 1, 5, 2, "n/a"),
    ]


def make_finisher_tables(*gains: int | None) -> dict[str, list[dict]]:
    """Build race tables with one driver per position gain, each pitting on their only lap."""
    entries = [
        {"session_id": 1, "driver_id": driver_id} for driver_id in range(len(gains))
    ]
    finish = {
        "finish_status": "Finished",
        "finish_position": "1",
        "classified_position": "30",
    }
    lap = {"lap_number": "1", "tyre_life": "1", "lap_position": "1", "pit_in_time": ""}
    grid = (
        {"grid_position": gain if gain is None else str(30 + gain)} for gain in gains
    )
    return {
        "race_sessions": [RACE, RACE | {"season": 2025}],
        "race_results": [
            entry | finish | grid_slot for entry, grid_slot in zip(entries, grid)
        ],
        "laps": [entry | lap for entry in entries],
        "weather": rows(
            "track_temp rainfall", ("30", "0"), ("31", None), ("?", "0"), session_id=1
        ),
    }


@pytest.mark.parametrize(
    "gains, weights",
    [((-20, -10, 0, 10, 20), (0.1, 0.1, 1.05, 2, 2)), ((3, 3), (0.1, 0.1))],
)
def test_sample_weights_scale_with_clipped_position_gains(answer, gains, weights):
    training_df = answer(pit.pit_training_rows, **make_finisher_tables(*gains)).where(
        "weather_id = 1"
    )
    actual = [
        weight
        for _, weight in collect_sorted_rows(training_df, "lap_id", "sample_weight")
    ]
    assert actual == pytest.approx(weights, abs=1e-6)


def test_readiness_counts_each_pair_of_lap_and_valid_weather_reading(answer):
    assert collect_sorted_rows(
        answer(pit.pit_training_readiness, **make_finisher_tables(0, 0, None))
    ) == [
        ("2024", 6, 6, 3, 4, True),
        ("2025", 0, 0, 0, 0, False),
        ("all", 6, 6, 3, 4, True),
    ]


def test_rule_threshold_outcomes_for_four_baskets(answer):
    # Three baskets {SOFT, best} and one {SOFT, not best}: SOFT -> best has 75% confidence.
    lap_values = [(1, "1"), (1, "1"), (1, "1"), (1, "0"), (2, "0")]
    report_df = answer(
        mining.rule_threshold_outcomes,
        race_sessions=[RACE, RACE | {"session_date": datetime(2023, 1, 1)}],
        laps=rows("session_id personal_best", *lap_values, compound="SOFT"),
    )
    assert collect_sorted_rows(report_df.where("support_pct >= 25")) == [
        (25, 10, 5, 4, 1, "ok"),
        (25, 90, 5, 2, 0, "no_target_rules"),
        (60, 10, 3, 2, 1, "ok"),
        (60, 90, 3, 1, 0, "no_target_rules"),
        (100, 10, 1, 0, 0, "no_rules"),
        (100, 90, 1, 0, 0, "no_rules"),
    ]


FACTS = {
    "race_results": rows(
        "driver_id points finish_position",
        *[(1, "10", "5"), (1, "4", "8"), (2, "n/a", "2"), (3, "99", "1")],
        session_id=1,
        team_id=1,
    ),
    "laps": rows(
        "driver_id tyre_life", (1, "10"), (1, "4"), (2, "n/a"), (3, "99"), session_id=1
    ),
    "telemetry": rows("lap_id speed", (1, "10"), (2, "4"), (3, "n/a"), (4, "99")),
}


def test_podium_report_is_included_only_for_race_results(make_store):
    store = make_store(**DIMENSIONS, **FACTS)
    assert collect_sorted_rows(build_all_reports(store)) == [
        ("measure", 1, "Ana", 14, None, None),
        ("measure", 2, "Bo", None, None, None),
        ("podiums", 1, "Bo", None, 1, 2),
        ("podiums", 2, "Ana", None, 0, 6.5),
    ]
    lap_reports_df = build_all_reports(store, "laps", measure="tyre_life", limit=1)
    assert collect_sorted_rows(lap_reports_df) == [("measure", 1, "Ana", 14)]
