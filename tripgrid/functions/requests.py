"""Parsing of user requests into anchors, as Column expressions.

Requests arrive as text: a date ``YYYY-M-D`` and a clock time ``H:MM``, or
Spanish month and weekday names with a year, a day and a clock time. Parsing
is strict: unknown names, blanks around names, impossible dates and times
give null rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December.
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
# Spanish weekday names, Monday (0) to Sunday (6); Wednesday and Saturday are
# accepted with or without the accent.
WEEKDAY_NAMES = (
    ("lunes", 0),
    ("martes", 1),
    ("miercoles", 2),
    ("miércoles", 2),
    ("jueves", 3),
    ("viernes", 4),
    ("sabado", 5),
    ("sábado", 5),
    ("domingo", 6),
)

_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_TIME = r"^[ \t]*([0-9]{1,2}):([0-9]{1,2})\z"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, idx).cast("int"))


def clock_parts(text: Column) -> tuple[Column, Column]:
    """(hour, minute) of ``H:MM`` text with leading blanks allowed, else nulls."""
    hour = _group(text, _TIME, 1)
    minute = _group(text, _TIME, 2)
    ok = hour.between(0, 23) & minute.between(0, 59)
    return F.when(ok, hour), F.when(ok, minute)


def date_parts(text: Column) -> tuple[Column, Column, Column]:
    """(year, month, day) of ``YYYY-M-D`` text, else nulls (not yet calendar-checked)."""
    return _group(text, _DATE, 1), _group(text, _DATE, 2), _group(text, _DATE, 3)


def anchor_of(year: Column, month: Column, day: Column, hour: Column, minute: Column) -> Column:
    """Wall-clock instant of the parts, or null when they form no real date and time."""
    return F.try_make_timestamp(year, month, day, hour, minute, F.lit(0))


def month_number(name: Column) -> Column:
    """1..12 for a Spanish month name in any case, else null (no trimming)."""
    lookup = F.create_map(*[x for i, m in enumerate(MONTH_NAMES, 1) for x in (F.lit(m), F.lit(i))])
    return F.try_element_at(lookup, F.lower(name))


def weekday_number(name: Column) -> Column:
    """0..6 for a Spanish weekday name in any case, else null (no trimming)."""
    lookup = F.create_map(*[x for n, i in WEEKDAY_NAMES for x in (F.lit(n), F.lit(i))])
    return F.try_element_at(lookup, F.lower(name)).cast("int")
