"""Generate small randomized test tables containing edge-case and malformed values.

All names and malformed values are synthetic. IDs are sparse and may be negative, foreign keys may
be orphaned, natural keys match transitively, join keys are skewed toward one lap and one session,
and optional values may be null.
"""

import math
import random
from datetime import datetime, timedelta

from stintworks.sources.schemas import FEED_TABLES, MARKER_KINDS

SEASONS = (2021, 2023, 2024, 2025)
NAMES = (
    "Ana",
    "ana",
    "Ana ",
    "",
    "Zoë",
    "Zoë",
    "￮",
    "\U0001f3ce",
    "O'Day, J",
    "Bo",
    "Cy",
)
ABBREVIATIONS = ("", "ANA", "ana", "ZOE", "BO", "CY", "DAY", "EL", "FA")
TEAMS = (
    "Velvane Racing",
    "Velvane Racing ",
    "Zalrêsk Works",
    "Ishrêsk's Garage",
    "",
    "A, B",
)
VENUES = ("Ring", "ring", "Park", "", "Unknown")
COMPOUNDS = ("SOFT", "SOFT", "MEDIUM", "HARD", "soft", "UNKNOWN", "")
MALFORMED_NUMBERS = (
    *(
        "",
        " ",
        "n/a",
        "nan",
        "NaN",
        "inf",
        "Infinity",
        "1f",
        "2d",
        "0x1p3",
        "\t4",
        "5\n",
        "1_0",
    ),
    *("٣", "1,5", ".", "+", "1e", "1e39", "9" * 45, "- 1"),
)
UNUSUAL_NUMBERS = (
    " 3 ",
    "+2",
    "-0.5",
    "16.5",
    "15.0",
    "1e1",
    "25E-1",
    ".5",
    "7.",
    "007",
    "-0",
)
FLAGS = ("0", "1", "0", "1", "T", "True", "YES", "n", "fAlSe", "1.0", " 1", "on", "")
EDGE_CASE_DURATIONS = (
    *(
        "NaT",
        "",
        "P0DT0H1M2S",
        "-1 days +23:59:59.500000",
        "1 day 0:1:2.5",
        "0 days 00:01:30",
    ),
    *(
        "0 days 25:61:61.123456789",
        "0 days 00:01:30.",
        " 0 days 00:01:30",
        "0 days 00:01:30\n",
    ),
)
EDGE_CASE_DOUBLES = (
    math.nan,
    math.inf,
    -math.inf,
    2.0**31,
    -(2.0**31),
    2147483647.9,
    -0.9,
    7.5,
)
EDGE_CASE_MILLIS = (
    0,
    1,
    -1,
    -500,
    1000,
    60_000,
    100,
    -86_400_000,
    86_400_000,
    90_061_010,
    10**13,
)


class EdgeCaseTables:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def build(self) -> dict[str, list[dict]]:
        tables = self._feed()
        for season in SEASONS:
            for name, rows in self._season(season).items():
                tables.setdefault(name, []).extend(
                    {**row, "season": season} for row in rows
                )
        for rows in tables.values():
            self._random.shuffle(rows)
        return tables

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _mostly(self, default, *alternatives, share: float = 0.12):
        return self._pick(*alternatives) if self._random.random() < share else default

    def _optional(self, *choices):
        return self._mostly(self._pick(*choices), None)

    def _ids(self, count: int) -> list[int]:
        candidate_ids = [*range(-2, count + count // 3), 40_000, 2**34, 2**34 + 1]
        return self._random.sample(candidate_ids, count)

    def _link(self, parent_ids: list[int], nullable: bool = True) -> int | None:
        valid_id = self._mostly(self._pick(*parent_ids), parent_ids[0], share=0.3)
        random_id = self._random.randint(-3, 400)
        return self._mostly(valid_id, random_id, None if nullable else 0, share=0.06)

    def _number(self, low: int, high: int) -> str | None:
        valid_number = self._mostly(
            str(self._random.randint(low, high)), *UNUSUAL_NUMBERS, share=0.08
        )
        return self._mostly(valid_number, None, None, *MALFORMED_NUMBERS, share=0.08)

    def _clock(self) -> str | None:
        duration = f"0 days 00:01:{self._random.uniform(0, 59):09.6f}"
        return self._mostly(duration, None, *EDGE_CASE_DURATIONS)

    def _iso(self) -> str | None:
        duration = f"P0DT{self._pick(0, 1)}H{self._random.randrange(0, 60, 6)}M{self._pick(0, 1.25)}S"
        return self._mostly(duration, None, "", "NaT", "P-1DT23H59M59.5S", "P2DT0H0M0S")

    def _date(self, season: int) -> datetime | None:
        timestamp = datetime(season, 12, 31, 23, 59, 58) + timedelta(
            seconds=self._pick(0, 0.5, 1, 2)
        )
        return self._mostly(timestamp, None)

    def _double(self, low: int, high: int) -> float | None:
        return self._mostly(
            float(self._random.randint(low, high)), None, None, *EDGE_CASE_DOUBLES
        )

    def _millis(self) -> int | None:
        return self._mostly(
            self._random.randrange(4_000_000), None, *EDGE_CASE_MILLIS, share=0.3
        )

    def _season(self, season: int) -> dict[str, list[dict]]:
        circuits, drivers, teams, sessions, laps = map(self._ids, (4, 9, 5, 7, 260))
        return {
            "circuits": [
                {
                    "circuit_id": i,
                    "circuit_name": self._pick(*VENUES),
                    "rotation": i % 3 * 1e-7,
                }
                for i in circuits
            ],
            "track_markers": [
                {
                    "marker_id": i,
                    "marker_kind": kind,
                    "circuit_id": self._link(circuits, nullable=False),
                    "marker_number": self._pick(1, 2),
                    "letter": self._pick(None, "", "A"),
                    "distance": self._pick(0.0, 50.0, 100.0, 100.5, 249.5, 1e12),
                    **dict.fromkeys(("x", "y", "angle"), self._random.random()),
                }
                for kind in MARKER_KINDS.values()
                for i in self._ids(12)
            ],
            "drivers": [self._driver(i) for i in drivers],
            "teams": [
                {
                    "team_id": i,
                    "team_name": self._pick(*TEAMS),
                    "color": self._pick("", "#123456"),
                }
                for i in teams
            ],
            "race_sessions": [
                {
                    "session_id": i,
                    "event_name": self._optional("Cup", "", "Prix " * 300),
                    "session_name": self._optional("Race", "Race", "Sprint", "race"),
                    "session_date": self._date(season),
                    "circuit_id": self._link(circuits),
                }
                for i in sessions
            ],
            "race_results": [
                self._result(i, drivers, teams, sessions[:-1]) for i in self._ids(40)
            ],
            "weather": [self._reading(i, sessions[:-2]) for i in self._ids(24)],
            "laps": [self._lap(i, drivers, sessions[:-1]) for i in laps],
            "telemetry": [self._sample(i, laps[:45], season) for i in self._ids(700)],
        }

    def _driver(self, driver_id: int) -> dict:
        optional_columns = ("broadcast_name", "country", "first_name", "last_name")
        return {
            "driver_id": driver_id,
            "driver_name": self._pick(*NAMES),
            "driver_number": self._pick(1, 2),
            "abbrevation": self._pick(*ABBREVIATIONS),
            **{
                name: self._mostly(None, "", "x", "y", share=0.3)
                for name in optional_columns
            },
        }

    def _result(
        self, result_id: int, drivers: list, teams: list, sessions: list
    ) -> dict:
        return {
            "result_id": result_id,
            "driver_id": self._link(drivers, nullable=False),
            "team_id": self._link(teams, nullable=False),
            "session_id": self._link(sessions, nullable=False),
            "finish_position": self._number(1, 6),
            "classified_position": self._mostly(self._number(1, 14), "R"),
            "grid_position": self._number(0, 14),
            "finish_status": self._mostly("Finished", None, "finished", "+1 Lap"),
            "points": self._number(0, 2) or "",
            "laps_completed": self._mostly(
                self._number(1, 50), "2147483647.5", "2147483647.4"
            ),
        }

    def _reading(self, weather_id: int, sessions: list) -> dict:
        return {
            "weather_id": weather_id,
            "session_id": self._link(sessions),
            "session_time": self._iso(),
            "rainfall": self._mostly("0", "1", "True", None),
            **{
                name: self._number(15, 50)
                for name in ("air_temp", "track_temp", "humidity")
            },
        }

    def _lap(self, lap_id: int, drivers: list, sessions: list) -> dict:
        duration_columns = ("lap_time", "sector1_time", "sector2_time", "sector3_time")
        return {
            "lap_id": lap_id,
            "session_id": self._link(sessions),
            "driver_id": self._link(drivers),
            "session_time": self._iso(),
            **{name: self._clock() for name in duration_columns},
            **{
                name: self._number(1, 5)
                for name in ("lap_number", "stint", "lap_position")
            },
            **{
                name: self._optional(*FLAGS) for name in ("personal_best", "fresh_tyre")
            },
            "tyre_life": self._number(3, 17),
            "compound": self._optional(*COMPOUNDS),
            "pit_in_time": self._mostly(None, "", "P0DT0H1M0S"),
        }

    def _sample(self, telemetry_id: int, laps: list, season: int) -> dict:
        speed_range, throttle_range = self._pick(
            ((190, 201), (44, 51)), ((249, 260), (89, 104))
        )
        return {
            "telemetry_id": telemetry_id,
            "lap_id": self._link(laps),
            "sample_date": self._date(season),
            "speed": self._number(*speed_range),
            "throttle": self._number(*throttle_range),
            "rpm": self._number(9000, 12000),
            "ngear": self._number(1, 8),
            "brake": self._optional(*FLAGS),
            "drs": self._optional("0", "12", "12.0", ""),
            "distance": self._number(-60, 310),
        }

    def _car(self) -> str | None:
        number = self._pick("1", "2", "3", "7", "07", "44", "5", "6")
        return self._mostly(
            number, None, "", "TBC", " 7", "7\n", "-1", "1234567890", "999999999"
        )

    def _list(self, item_factory, length: int) -> list | None:
        items = [self._mostly(item_factory(), None, share=0.05) for _ in range(length)]
        return self._mostly(items, None, [], share=0.2)

    def _by_type(self, schema: dict[str, str]) -> dict:
        factories = {
            "double": lambda: self._double(1, 3),
            "bigint": self._millis,
            "int": lambda: self._optional(0, 8),
            "boolean": lambda: self._optional(True, False),
            "string": lambda: self._optional(*COMPOUNDS),
            "timestamp_ntz": lambda: self._date(2024),
        }
        return {
            name: factories[dtype]()
            for name, dtype in schema.items()
            if dtype in factories
        }

    def _landed_entry(self) -> dict:
        string_columns = (
            "full_name",
            "broadcast_name",
            "country_code",
            "first_name",
            "last_name",
        )
        numeric_columns = (
            "finish_position",
            "grid_position",
            "points",
            "laps_completed",
        )
        return {
            "driver_number": self._car(),
            "abbreviation": self._optional(*ABBREVIATIONS),
            "team_name": self._optional(*TEAMS),
            "team_color": self._pick(None, "", "#00FF00"),
            **{name: self._optional(*NAMES) for name in string_columns},
            **{name: self._double(1, 6) for name in numeric_columns},
            **{
                name: self._millis()
                for name in ("q1_ms", "q2_ms", "q3_ms", "race_time_ms")
            },
        }

    def _landed_session(self, feed_id: int) -> dict:
        marker_schema = dict.fromkeys(("x", "y", "angle", "distance"), "double") | {
            "marker_number": "int"
        }
        weather_schema = {
            **dict.fromkeys(("air_temp", "track_temp", "wind_direction"), "double"),
            "session_time_ms": "bigint",
            "rainfall": "boolean",
        }
        markers = {
            field: self._list(lambda: self._by_type(marker_schema), 3)
            for field in MARKER_KINDS
        }
        return {
            **self._by_type(FEED_TABLES["feed_sessions"]),
            "feed_id": feed_id,
            "season": self._mostly(self._pick(2018, 2024, 2025), 2017, 2026),
            "round_number": self._mostly(3, 0, -1, share=0.07),
            "session_number": self._mostly(5, 4, share=0.07),
            "fetch_error": self._mostly(None, "", "timed out"),
            "venue": self._optional(*VENUES),
            "circuit_info": self._mostly(
                {"rotation": self._double(0, 90), **markers}, None
            ),
            "entries": self._list(self._landed_entry, 5),
            "readings": self._list(lambda: self._by_type(weather_schema), 4),
        }

    def _feed(self) -> dict[str, list[dict]]:
        feed_ids = self._ids(36)
        laps = [
            {
                **self._by_type(FEED_TABLES["feed_laps"]),
                "row_id": row_id,
                "feed_id": self._link(feed_ids, nullable=False),
                "driver_number": self._car(),
            }
            for row_id in self._ids(700)
        ]
        samples = [
            {
                **self._by_type(FEED_TABLES["feed_telemetry"]),
                "sample_id": sample_id * 97,
                "feed_id": self._link(feed_ids, nullable=False),
                "abbreviation": self._optional(*ABBREVIATIONS),
                "driver_ahead": self._car(),
            }
            for sample_id in self._ids(2500)
        ]
        return {
            "feed_sessions": [self._landed_session(feed_id) for feed_id in feed_ids],
            "feed_laps": laps + laps[::9],
            "feed_telemetry": samples + samples[::9] + samples[:1] * 40,
        }
