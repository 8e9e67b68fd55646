"""Exact arithmetic on ratios of counts, avoiding floating-point error at thresholds and ties."""

from fractions import Fraction


def to_decimal(count: str) -> str:
    """Cast a count to decimal so that products of counts cannot overflow."""
    return f"CAST({count} AS DECIMAL(17, 0))"


def ratio_at_least(numerator: str, denominator: str, threshold: float) -> str:
    """Check whether a ratio is at least `threshold`, read as an exact decimal (0.1 is 1/10)."""
    fraction = Fraction(str(threshold))
    return f"{to_decimal(numerator)} * {fraction.denominator} >= {to_decimal(denominator)} * {fraction.numerator}"


def rounded_ratio(numerator: str, denominator: str, digits: int = 3) -> str:
    """Divide integer-valued decimals, returning a double rounded half-even to `digits` places."""
    scale = 10**digits
    scaled = f"(({numerator}) * {scale})"
    divisor = f"({denominator})"
    quotient = f"({scaled} DIV {divisor})"
    remainder = f"({scaled} % {divisor})"
    return f"({quotient} + IF(2 * {remainder} + {quotient} % 2 > {divisor}, 1, 0)) / {scale}D"
