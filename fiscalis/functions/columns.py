"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscalis import config

# Any white space, Unicode-aware (tabs and no-break spaces included).
_WS = r"(?U)\s"
_WS_CHARS = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# Decimal or exponent syntax only: no '1,5', '1 000', '12d', 'NaN' or 'inf'.
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(col_of(c), rf"^{_WS}+|{_WS}+$", "")


def normalize_flag(c: str | Column) -> Column:
    """Remove all white space and upper-case; an empty flag becomes null."""
    squeezed = F.upper(F.translate(col_of(c), _WS_CHARS, ""))
    return F.when(squeezed != "", squeezed)


def parse_number(c: str | Column) -> Column:
    """Parse text as a double, accepting only sign, digits, decimals and exponent.

    Anything else (thousands separators, decimal commas, suffixes, NaN,
    infinity, empty text) becomes null and the row stays; so does a value
    too large for a double.
    """
    text = strip_ws(col_of(c))
    parsed = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(parsed) < F.lit(float("inf")), parsed)


def parse_integer(c: str | Column) -> Column:
    """Parse text as an integer; a fractional or out-of-range value is null."""
    value = parse_number(c)
    return F.when(value == F.floor(value), value.try_cast("int"))


def is_measure(name: str) -> Column:
    return F.col("measure") == F.lit(name)


def is_main() -> Column:
    return F.col("budget_type") == F.lit(config.MAIN_BUDGET)


def is_annex() -> Column:
    return F.col("budget_type") == F.lit(config.ANNEX_BUDGET)


def savings_severity(value: str | Column,
                     thresholds: config.Thresholds = config.Thresholds()) -> Column:
    """'danger' below the low threshold, else 'positive' above the high one, else null."""
    v = col_of(value)
    return (F.when(v < F.lit(thresholds.low_savings), F.lit("danger"))
            .when(v > F.lit(thresholds.high_savings), F.lit("positive")))


def savings_state(value: str | Column,
                  thresholds: config.Thresholds = config.Thresholds()) -> Column:
    """Like :func:`savings_severity`, with 'normal' in between; null stays null."""
    v = col_of(value)
    return F.when(v.isNotNull(), F.coalesce(savings_severity(v, thresholds), F.lit("normal")))


def band(value: str | Column, bands: Sequence = config.SAVINGS_BANDS,
         top: tuple[str, str] = config.TOP_BAND, label: bool = False) -> Column:
    """Colour (or legend label) of a savings value per head; null stays null."""
    v = col_of(value)
    idx = 2 if label else 1
    expr = None
    for entry in bands:
        bound = entry[0]
        cond = v < F.lit(bound)
        expr = F.when(cond, F.lit(entry[idx])) if expr is None else expr.when(cond, F.lit(entry[idx]))
    top_value = F.lit(top[idx - 1])
    return F.when(v.isNotNull(), top_value) if expr is None else expr.when(v.isNotNull(), top_value)


def service_of(label: str | Column, rules: Sequence[tuple[str, str]] = config.SERVICE_RULES,
               default: str = config.DEFAULT_SERVICE) -> Column:
    """Service of an annex budget: first rule whose keyword is in the lower-cased label."""
    low = F.lower(col_of(label))
    expr = None
    for keyword, service in rules:
        cond = low.contains(F.lit(keyword))
        expr = F.when(cond, F.lit(service)) if expr is None else expr.when(cond, F.lit(service))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def grouped_integer(value: str | Column) -> Column:
    """Round half to even and print with ',' thousands separators ('-1,234')."""
    return F.format_number(col_of(value), 0)


def compact_number(value: str | Column, currency: bool = False) -> Column:
    """Compact text of a number: Md, M or K suffix chosen by |x| before rounding.

    One decimal with thousands separators, so 999960 prints '1,000.0K' and
    999 prints '999.0'; null prints '-'; the currency form puts '€' before
    the sign ('€-1.5K').
    """
    v = col_of(value)
    a = F.abs(v)
    scaled = (F.when(a >= 1e9, v / 1e9).when(a >= 1e6, v / 1e6)
              .when(a >= 1e3, v / 1e3).otherwise(v))
    suffix = (F.when(a >= 1e9, F.lit("Md")).when(a >= 1e6, F.lit("M"))
              .when(a >= 1e3, F.lit("K")).otherwise(F.lit("")))
    text = F.concat(F.format_number(scaled, 1), suffix)
    if currency:
        text = F.concat(F.lit("€"), text)
    return F.when(v.isNull(), F.lit("-")).otherwise(text)


def population_text(value: str | Column) -> Column:
    """Population with thousands separators and no decimals; null prints '-'."""
    v = col_of(value)
    return F.when(v.isNull(), F.lit("-")).otherwise(F.format_number(v, 0))


def alert_message(severity: str | Column, value: str | Column) -> Column:
    """User-facing text of a savings alert."""
    sev = col_of(severity)
    prefix = (F.when(sev == "danger", F.lit(config.DANGER_MESSAGE_PREFIX))
              .when(sev == "positive", F.lit(config.POSITIVE_MESSAGE_PREFIX)))
    return F.concat(prefix, grouped_integer(value), F.lit(config.MESSAGE_SUFFIX))


def change_pct(current: str | Column, previous: str | Column) -> Column:
    """(current / previous - 1) x 100 with a signed base; null on a zero or null operand."""
    cur, prev = col_of(current), col_of(previous)
    return F.when(prev != 0, (cur / prev - 1) * 100)


def direction(value: str | Column) -> Column:
    v = col_of(value)
    return F.when(v > 0, F.lit("up")).when(v < 0, F.lit("down")).otherwise(F.lit("neutral"))
