"""Parse the string columns of season stores. Malformed values become null.

A store may also hold numbers, booleans or durations in seconds as typed columns. The type check is
resolved at query planning time, so typed columns skip parsing entirely.
"""

from stintworks.functions.costly import isolate_codegen

# Supported formats: numbers, clock durations and ISO 8601 durations.
_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_CLOCK_PATTERN = r"^\d+ days? \d+:\d+:\d+(?:\.\d+)?\z"
_ISO_PATTERN = r"^P\d+DT\d+H\d+M\d+(?:\.\d+)?S\z"

# Fast path: nearly all clock durations use this fixed-width format and can be parsed by position.
_SIMPLE_CLOCK_PATTERN = r"^0 days 00:\d\d:\d\d\.\d{6}\z"

# Accepted boolean strings (case-insensitive).
TRUE_STRINGS = ("1", "t", "true", "y", "yes")
FALSE_STRINGS = ("0", "f", "false", "n", "no")


def number(column: str) -> str:
    """Parse a finite 32-bit float, allowing outer spaces, a sign, decimal point and exponent."""
    # Modulo infinity leaves finite values unchanged and turns infinite ones into NaN.
    return isolate_codegen(
        f"nanvl({_parse_decimal(column, 'FLOAT')} % FLOAT('Infinity'), FLOAT(NULL))"
    )


def parse_integer(column: str) -> str:
    """Parse a number and round half away from zero ('16.5' is 17); null on 32-bit overflow."""
    value = _parse_decimal(column, "DOUBLE")
    # Round by doubling the fractional part and truncating, to avoid the BigDecimal cost of `round`.
    return f"TRY_CAST({value} + {value} % 1 AS INT)"


def parse_boolean(column: str) -> str:
    """Parse a boolean from one of `TRUE_STRINGS` or `FALSE_STRINGS`, ignoring case."""
    return isolate_codegen(f"""CASE
        WHEN lower(STRING({column})) IN {FALSE_STRINGS} THEN false
        WHEN lower(STRING({column})) IN {TRUE_STRINGS} THEN true END""")


def parse_clock_seconds(column: str) -> str:
    """Seconds in clock text such as '0 days 00:01:36.221000', cut to microseconds."""
    text = f"STRING({column})"
    fast_path_micros = f"""CAST(substr({text}, 11, 2) AS INT) * 6e7
        + CAST(substr({text}, 14, 2) AS INT) * 1e6 + CAST(substr({text}, 17) AS INT)"""
    whole_seconds = _to_seconds(
        days=f"substring_index({text}, ' ', 1)",
        hours=_substring_between(text, " ", ":"),
        minutes=f"substring_index(substring_index({text}, ':', 2), ':', -1)",
        seconds=_substring_between(text, ":", "."),
    )
    fraction = f"CAST(rpad(split_part({text}, '.', 2), 6, '0') AS INT)"
    parsed = f"""CASE
        WHEN {text} RLIKE r'{_SIMPLE_CLOCK_PATTERN}' THEN {fast_path_micros}
        WHEN {text} RLIKE r'{_CLOCK_PATTERN}' THEN {whole_seconds} * 1e6 + {fraction}
        END / 1e6"""
    return isolate_codegen(_parse_or_cast(column, parsed, "DOUBLE"))


def parse_iso_seconds(text: str) -> str:
    """Seconds in ISO text such as 'P0DT0H1M36.221S'; negative durations are unreadable."""
    total_seconds = _to_seconds(
        days=_substring_between(text, "P", "D"),
        hours=_substring_between(text, "T", "H"),
        minutes=_substring_between(text, "H", "M"),
        seconds=_substring_between(text, "M", "S"),
    )
    return isolate_codegen(
        f"CASE WHEN {text} RLIKE r'{_ISO_PATTERN}' THEN {total_seconds} END"
    )


def _parse_or_cast(column: str, parsed: str, data_type: str) -> str:
    return f"IF(typeof({column}) = 'string', {parsed}, CAST({column} AS {data_type}))"


def _parse_decimal(column: str, data_type: str) -> str:
    text = f"STRING({column})"
    # A cast also accepts hex, 'NaN' and type suffixes, but rejects them once an exponent is
    # appended. This lets plain decimals skip the regex, which is more expensive than the cast.
    fast_path = f"IF({text} >= '+' AND {text} < ':', TRY_CAST({text} || 'e0' AS {data_type}), NULL)"
    fallback = (
        f"IF({text} RLIKE r'{_NUMBER_PATTERN}', CAST({text} AS {data_type}), NULL)"
    )
    return _parse_or_cast(column, f"coalesce({fast_path}, {fallback})", data_type)


def _substring_between(text: str, start_delim: str, end_delim: str) -> str:
    return f"substring_index(substring_index({text}, '{end_delim}', 1), '{start_delim}', -1)"


def _to_seconds(days: str, hours: str, minutes: str, seconds: str) -> str:
    return f"""(DOUBLE({days}) * 86400 + DOUBLE({hours}) * 3600
        + DOUBLE({minutes}) * 60 + DOUBLE({seconds}))"""
