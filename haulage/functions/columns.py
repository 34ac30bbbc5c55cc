"""Column helpers for the places where Spark's defaults differ from what the reports need.

All of them are built-in expressions, so they stay inside whole-stage code
generation. Unicode normalization, which Spark lacks, is in
``haulage.functions.text``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, as the reports print them.
SPANISH_MONTHS = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
                  "Septiembre", "Octubre", "Noviembre", "Diciembre"]
# Spanish weekday names, Monday to Sunday.
SPANISH_WEEKDAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
# Month names are blank-padded to the longest name (10 characters), weekdays to 9.
MONTH_NAME_WIDTH = 10
WEEKDAY_NAME_WIDTH = 9


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty strings become null, as the source system stored them."""
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one blank, last name; a missing part counts as empty.

    Spark's ``||`` would give null and ``concat_ws(" ", ...)`` would drop the blank.
    """
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit("")))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` on the wall clock (zoneless timestamps)."""
    return F.timestamp_diff("SECOND", col(start), col(end))



def trip_seconds(start: str | Column = "departed_at", end: str | Column = "arrived_at") -> Column:
    """Seconds of a trip, counted only when both times exist and the arrival is later."""
    secs = elapsed_seconds(start, end)
    return F.when(secs > 0, secs)


def trip_hours(start: str | Column = "departed_at", end: str | Column = "arrived_at") -> Column:
    return trip_seconds(start, end) / F.lit(3600.0)


def rounded_hours(start: str | Column, end: str | Column) -> Column:
    """Hours to 2 places, rounded half away from zero, as ``decimal(10,2)``.

    Seconds are exact integers, so dividing them as decimals keeps the rounding exact.
    """
    secs = elapsed_seconds(start, end).cast("decimal(20,0)")
    return F.round(secs / F.lit(3600).cast("decimal(20,0)"), 2).cast("decimal(10,2)")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def spanish_month_name(month: Column) -> Column:
    """Spanish month name for a month number, capitalized and blank-padded to 10."""
    names = F.array(*[F.lit(n) for n in SPANISH_MONTHS])
    return F.rpad(F.element_at(names, month.cast("int")), MONTH_NAME_WIDTH, " ")


def spanish_weekday_name(day: Column) -> Column:
    """Spanish weekday name for a date, Monday first, blank-padded to 9."""
    names = F.array(*[F.lit(n) for n in SPANISH_WEEKDAYS])
    return F.rpad(F.element_at(names, F.weekday(day) + 1), WEEKDAY_NAME_WIDTH, " ")



def total_cost(toll: str | Column = "toll_cost", fuel: str | Column = "fuel_cost",
               other: str | Column = "other_cost") -> Column:
    """Toll + fuel + other with a missing cost taken as 0, as a bigint.

    The fuel column holds the trip's fuel spend, not a price per litre.
    """
    return (F.coalesce(col(toll).cast("bigint"), F.lit(0).cast("bigint"))
            + F.coalesce(col(fuel).cast("bigint"), F.lit(0).cast("bigint"))
            + F.coalesce(col(other).cast("bigint"), F.lit(0).cast("bigint")))


def shortest_decimal_text(value: Column) -> Column:
    """A number as its shortest text: 1200, not 1200.00; 12.5, not 12.50."""
    text = value.cast("string")
    trimmed = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def guarded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, or 0 when the divisor is not positive."""
    # Decimal division keeps 16 fractional digits here, so the half-up rounding is exact.
    ratio = F.round(numerator / denominator, scale)
    return F.when(denominator > 0, ratio).otherwise(F.lit(0)).cast(f"decimal(38,{scale})")

