"""Numeric expressions for dirty data. They never raise errors, regardless of ANSI mode."""

import math

from riskloom.functions.sql import literal

# A decimal number with an optional sign, exponent and surrounding spaces. A plain cast would also
# accept "NaN", "1d" and hexadecimal.
_DECIMAL_PATTERN = literal(
    r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
)

_DOUBLE_PRECISION_BITS = 53


def is_finite(number: str) -> str:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return f"(abs({number}) < {literal(math.inf)})"


def finite_or_default(value: str, default: float | None = None) -> str:
    """Cast a value to double, using ``default`` if it is null, NaN, infinite or non-numeric."""
    double_expr = f"try_cast({value} AS double)"
    return f"IF({is_finite(double_expr)}, {double_expr}, {literal(default)})"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a double, returning null for any other string."""
    return f"IF({text} RLIKE {_DECIMAL_PATTERN}, try_cast({text} AS double), NULL)"


def parse_integer(text: str) -> str:
    """Parse a decimal string as a bigint; null unless it is integral (e.g. 2 or 2.0) and fits in 64 bits."""
    decimal_expr = f"try_cast({text} AS decimal(38, 19))"
    bigint_expr = f"try_cast({decimal_expr} AS bigint)"
    is_lossless = f"{bigint_expr} = {decimal_expr} AND CAST({bigint_expr} AS double) = {parse_decimal(text)}"
    return f"IF({is_lossless}, {bigint_expr}, NULL)"


def seeded_hash(key: str, seed: int | str) -> str:
    """Return a seeded 64-bit hash of the key, cast to string so that its input type does not matter."""
    return f"xxhash64({literal(seed)}, CAST({key} AS string))"


def deterministic_uniform(key: str, seed: int | str) -> str:
    """Return a deterministic pseudorandom number in [0, 1) for each key.

    Unlike ``rand``, it does not depend on partitioning, row order or task retries.
    """
    top_bits = (
        f"shiftrightunsigned({seeded_hash(key, seed)}, {64 - _DOUBLE_PRECISION_BITS})"
    )
    return f"({top_bits} / {literal(2.0**_DOUBLE_PRECISION_BITS)})"
