"""Column expressions for cleaning and rendering incident values.

Every function maps columns to a column built from Spark's own expressions,
so it runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatline.schema import MISSING_TOKENS, SRID

# A decimal number, optionally signed and with an exponent; no NaN or Infinity.
_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """Null for null, empty or a missing-value token (exact match); else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def parse_double(c: Column | str) -> Column:
    """Parse coordinate text into a double.

    Surrounding spaces are ignored; missing tokens and anything that is not a
    decimal number (NaN and Infinity included) become null, so '51.50' and
    '51.5' give the same value.
    """
    t = F.trim(null_if_missing(c))
    return F.when(t.rlike(_NUMBER_PATTERN), t.try_cast("double"))


def strip_decimal_zeros(text: Column) -> Column:
    """Trim trailing fractional zeros of plain decimal text, keeping one digit after the point."""
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.when(text.contains("."), F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)).otherwise(
        F.concat(text, F.lit(".0"))
    )


def coordinate_text(c: Column | str) -> Column:
    """Plain decimal text of a double rounded to ten places, never in exponent form.

    -0.000123 gives '-0.000123', 52 gives '52.0' and 0 gives '0.0'. NaN and infinities give null.
    """
    c = _col(c)
    text = F.call_function("format_number", F.round(c, 10), F.lit("0.0#########"))
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), text)


def exact_decimal_text(c: Column | str) -> Column:
    """Plain decimal text of a double that reads back to exactly the same double.

    Spark prints doubles in their shortest round-trip form, switching to an
    exponent below 1e-3 and from 1e7; this expands the exponent form into plain
    digits so saved text never holds an exponent.
    """
    s = _col(c).cast("string")
    negative = s.startswith("-")
    mantissa = F.regexp_replace(F.substring_index(s, "E", 1), "^-", "")
    exponent = F.substring_index(s, "E", -1).cast("int")
    digits = F.concat(F.substring_index(mantissa, ".", 1), F.substring_index(mantissa, ".", -1))
    n = F.length(digits)
    point = exponent + F.lit(1)  # digits before the decimal point
    expanded = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n)))
    )
    plain = F.when(s.contains("E"), F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), expanded)).otherwise(s)
    return F.when(F.isnan(_col(c)) | (F.abs(_col(c)) == float("inf")), s).otherwise(strip_decimal_zeros(plain))


def point_ewkt(longitude_text: Column | str, latitude_text: Column | str) -> Column:
    """'SRID=4326;point(<lon> <lat>)' from coordinate texts, longitude first; null if either is null."""
    return F.concat(F.lit(f"SRID={SRID};point("), _col(longitude_text), F.lit(" "), _col(latitude_text), F.lit(")"))


def title_case(c: Column | str) -> Column:
    """Display label of a district key.

    Each run of letters gets an upper-case first letter and a lower-case rest;
    every other character stays, so "o'neil-bay" becomes "O'Neil-Bay".
    Non-ASCII letters count as letters.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def lower_case(c: Column | str) -> Column:
    """Key of a display label: the label lower-cased."""
    return F.lower(_col(c))


def resolve_outcome(outcomes_outcome: Column | str, street_outcome: Column | str) -> Column:
    """The outcomes feed's value when present, else the street feed's last known category."""
    return F.coalesce(_col(outcomes_outcome), _col(street_outcome))
