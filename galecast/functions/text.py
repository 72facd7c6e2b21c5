"""Text helpers: unit conversion, rounding, prompt building and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The weather categories a condition phrase is labelled with, in their canonical spelling.
WEATHER_CATEGORIES = ("Clear", "Cloudy", "Precipitation", "Severe")

# Suitability classes for planning an outdoor event.
EVENT_CLASSES = ("Perfect", "Manageable", "Indoor Only", "Dangerous")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_celsius(c: str | Column) -> Column:
    """Fahrenheit to Celsius as (t - 32) * 5 / 9."""
    return (_col(c) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def rounded_mean(c: str | Column, digits: int = 1) -> Column:
    """Mean of the non-null values rounded half away from zero, as a double.

    The mean is taken over exact decimals (six places), so a mean that is exactly halfway rounds the
    same way whatever order the partial sums were added in.
    """
    return F.round(F.avg(_col(c).try_cast("decimal(24,6)")), digits).cast("double")


def month_of(c: str | Column) -> Column:
    """Month number 1-12 of a date; the same month of different years shares the number."""
    return F.month(_col(c))


def normalise_label(c: str | Column, labels=WEATHER_CATEGORIES) -> Column:
    """Canonical spelling of a label, or null when the text is not one of them.

    White space around the text and one trailing full stop are ignored, and case does not matter.
    """
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    stripped = F.regexp_replace(trimmed, r"\.$", "")
    cleaned = F.lower(F.regexp_replace(stripped, r"^\s+|\s+$", ""))
    expr = None
    for label in labels:
        cond = cleaned == F.lit(label.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
