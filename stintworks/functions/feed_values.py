"""Convert raw feed values to their storage representation."""

from stintworks.functions.costly import isolate_codegen

_DAY_MS = 86_400_000
_HOUR_MS = 3_600_000
_MINUTE_MS = 60_000


def nan_to_null(double: str) -> str:
    """Replace NaN with null."""
    return f"CASE WHEN NOT isnan({double}) THEN {double} END"


def truncate_to_int(double: str) -> str:
    """Truncate a double to an int; missing values and 32-bit overflows become null."""
    in_range = f"{double} > -2147483649D AND {double} < 2147483648D"
    return f"CASE WHEN {in_range} THEN CAST({double} AS INT) END"


def parse_car_number(text: str) -> str:
    """Parse one to nine ASCII digits as an integer ('07' is 7); anything else becomes null."""
    return rf"CASE WHEN {text} RLIKE r'^\d{{1,9}}\z' THEN CAST({text} AS INT) END"


def format_clock_duration(millis: str) -> str:
    """Milliseconds as '0 days 00:01:36.221000'; -500 is '-1 days +23:59:59.500000'."""
    days, hours, minutes, seconds, remainder_ms = _split_duration(millis)
    return isolate_codegen(
        f"""concat(
        {days}, IF({millis} < 0, ' days +', ' days '),
        lpad({hours}, 2, '0'), ':', lpad({minutes}, 2, '0'), ':', lpad({seconds}, 2, '0'),
        IF({millis} % 1000 = 0, '', concat('.', lpad({remainder_ms}, 3, '0'), '000')))"""
    )


def format_iso_duration(millis: str) -> str:
    """Milliseconds as 'P0DT0H1M36.221S'; -500 is 'P-1DT23H59M59.5S'."""
    days, hours, minutes, seconds, remainder_ms = _split_duration(millis)
    fraction = f"TRIM(TRAILING '.0' FROM concat('.', lpad({remainder_ms}, 3, '0')))"
    return isolate_codegen(
        f"concat('P', {days}, 'DT', {hours}, 'H', {minutes}, 'M', {seconds}, {fraction}, 'S')"
    )


def _split_duration(millis: str) -> list[str]:
    """Return days, hours, minutes, seconds and millis as strings; only days can be negative."""
    fields = (
        f"{millis} DIV {_DAY_MS} - IF({millis} % {_DAY_MS} < 0, 1, 0)",
        f"pmod({millis}, {_DAY_MS}) DIV {_HOUR_MS}",
        f"pmod({millis}, {_HOUR_MS}) DIV {_MINUTE_MS}",
        f"pmod({millis}, {_MINUTE_MS}) DIV 1000",
        f"pmod({millis}, 1000)",
    )
    return [f"CAST({field} AS STRING)" for field in fields]
