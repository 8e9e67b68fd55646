"""DuckDB equivalents of the scalar functions, for the reference queries used in tests."""

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_CLOCK_PATTERN = r"^([0-9]+) days? ([0-9]+):([0-9]+):([0-9]+)(?:\.([0-9]+))?$"
_ISO_PATTERN = r"^P([0-9]+)DT([0-9]+)H([0-9]+)M([0-9]+)(?:\.([0-9]+))?S$"


def number(text: str) -> str:
    value = f"TRY_CAST(trim({text}) AS FLOAT)"
    return f"IF(regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def parse_integer(text: str) -> str:
    value = f"TRY_CAST(round(TRY_CAST(trim({text}) AS DOUBLE)) AS INTEGER)"
    return f"IF(regexp_full_match({text}, '{_NUMBER_PATTERN}'), {value}, NULL)"


def parse_boolean(text: str) -> str:
    return f"""CASE WHEN lower({text}) IN ('1', 't', 'true', 'y', 'yes') THEN true
        WHEN lower({text}) IN ('0', 'f', 'false', 'n', 'no') THEN false END"""


def parse_clock_seconds(text: str) -> str:
    return _parse_seconds(text, _CLOCK_PATTERN)


def parse_iso_seconds(text: str) -> str:
    return _parse_seconds(text, _ISO_PATTERN)


def nan_to_null(double: str) -> str:
    """Replace NaN with null.

    Avoids `isnan`, which DuckDB folds to false when Parquet statistics show a finite range.
    """
    return f"IF(CAST({double} AS VARCHAR) LIKE '%nan', NULL, {double})"


def truncate_to_int(double: str) -> str:
    return f"TRY_CAST(trunc({double}) AS INTEGER)"


def parse_car_number(text: str) -> str:
    return f"IF(regexp_full_match({text}, '[0-9]{{1,9}}'), TRY_CAST({text} AS INTEGER), NULL)"


def format_clock_duration(millis: str) -> str:
    days, time = _split_days_and_time(millis)
    return f"""{days} || IF({millis} < 0, ' days +', ' days ')
        || replace(strftime({time}, '%H:%M:%S.%f'), '.000000', '')"""


def format_iso_duration(millis: str) -> str:
    days, time = _split_days_and_time(millis)
    return rf"""'P' || {days} || strftime({time}, 'DT%-HH%-MM%-S')
        || regexp_replace(strftime({time}, '.%g'), '\.?0*$', '') || 'S'"""


def _parse_seconds(text: str, pattern: str) -> str:
    *fields, fraction = (
        f"regexp_extract({text}, '{pattern}', {group})" for group in range(1, 6)
    )
    days, hours, minutes, seconds = (
        f"TRY_CAST({field} AS HUGEINT)" for field in fields
    )
    whole_seconds = f"(({days} * 24 + {hours}) * 60 + {minutes}) * 60 + {seconds}"
    return f"(({whole_seconds}) * 1000000 + CAST(rpad({fraction}, 6, '0') AS INTEGER)) / 1e6"


def _split_days_and_time(millis: str) -> tuple[str, str]:
    remainder_ms = f"(({millis} % 86400000 + 86400000) % 86400000)"
    return (
        f"CAST(({millis} - {remainder_ms}) // 86400000 AS VARCHAR)",
        f"make_timestamp({remainder_ms} * 1000)",
    )
