"""Number parsing and formatting, and small numeric column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that mean "missing" in the descriptor files (compared after trimming blanks).
MISSING_TOKENS = ["", "na", "NA", "NaN", "nan"]

# A plain decimal or exponent number, nothing else.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_missing_token(text: Column) -> Column:
    """True when the trimmed text is one of the missing-value tokens (or null)."""
    return text.isNull() | F.trim(text).isin(MISSING_TOKENS)


def is_number_text(text: Column) -> Column:
    return F.trim(text).rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Strict text-to-double: missing tokens and non-numbers give null."""
    t = F.trim(text)
    return F.when(~is_missing_token(text) & t.rlike(NUMBER_PATTERN), t.cast("double"))


def number_status(text: Column) -> Column:
    """``ok``, ``missing`` (a missing token) or ``bad`` (not a number)."""
    return (
        F.when(is_missing_token(text), F.lit("missing"))
        .when(is_number_text(text), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def binarize(c: Column, threshold: float = 0.5) -> Column:
    """0 below the threshold, otherwise 1; a missing value also gives 1."""
    return F.when(c < F.lit(threshold), F.lit(0)).otherwise(F.lit(1)).cast("int")


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _strip_zeros(text: Column) -> Column:
    """Drop trailing zeros after a decimal point, and the point if nothing follows."""
    return _named(text, lambda t: F.when(F.contains(t, F.lit(".")), F.rtrim(F.rtrim(t, F.lit("0")), F.lit("."))).otherwise(t))


def format_g(x: Column, digits: int = 6) -> Column:
    """C's ``%g``: ``digits`` significant digits, trailing zeros dropped, exponent
    form below 1e-4 or from 10**digits.  Null gives null; ties in rounding may differ
    from C in the last digit."""
    p = digits

    def written(sci: Column, exp: Column) -> Column:
        exp_text = F.concat(
            F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
            F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")), F.abs(exp).cast("string"),
        )
        fixed = F.lit(None).cast("string")
        for e in range(-4, p):
            fixed = F.when(exp == F.lit(e), F.format_string(f"%.{p - 1 - e}f", x)).otherwise(fixed)
        return F.when((exp < -4) | (exp >= p), F.concat(_strip_zeros(F.substring_index(sci, "e", 1)), exp_text)).otherwise(
            _strip_zeros(fixed))

    # The exponent is asked for many times, so it is worked out once and named.
    body = _named(F.format_string(f"%.{p - 1}e", x), lambda sci: _named(
        F.substring_index(sci, "e", -1).cast("int"), lambda exp: written(sci, exp)))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(x == F.lit(0.0), F.when(x.cast("string").startswith("-"), F.lit("-0")).otherwise(F.lit("0")))
        .otherwise(body)
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation; null for fewer than two rows or when one side's
    values are all equal but for rounding."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    varies = [F.max(v) - F.min(v) > F.lit(1e-12) * F.greatest(F.abs(F.max(v)), F.abs(F.min(v))) for v in (x, y)]
    spread = F.when((F.count(x) >= 2) & varies[0] & varies[1], F.stddev_pop(x) * F.stddev_pop(y))
    c = F.try_divide(F.covar_pop(x, y), spread)
    return F.when(~F.isnan(c), c)
