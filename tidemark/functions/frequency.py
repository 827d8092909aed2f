"""Bucket frequency aliases.

A frequency is written the way pandas writes resampling rules: an optional
positive multiple, a unit and, for weeks, quarters and years, an optional
anchor (``6H``, ``W-WED``, ``Q-JAN``, ``AS-JUL``).  This module parses the
alias once, on the driver, into a :class:`Frequency`; :mod:`buckets` turns
that into a Spark column expression.  It also exposes the same grammar as a
Java regular expression so a whole table of submitted aliases can be
checked with ``rlike`` inside Spark.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Unit aliases accepted without an anchor.
UNITS = (
    "D", "H", "h", "T", "min", "S", "s", "B", "W", "SM", "SMS",
    "M", "ME", "MS", "Q", "QE", "QS", "Y", "YE", "YS", "A", "AS",
)
# Months, quarters and years that end, or months that start, on a business day.  Requests don't accept them.
BUSINESS_UNITS = {"BM": ("business_end", 1), "BQ": ("business_end", 3), "BY": ("business_end", 12), "BMS": ("business_start", 1)}
# Units that take a month anchor after a dash, and the anchor names.
MONTH_ANCHORED_UNITS = ("Q", "QE", "QS", "Y", "YE", "YS", "A", "AS")
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN",
          "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")
# Weekday anchors of weekly buckets, Monday first as in Spark's weekday().
WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

_MULTIPLE = "([1-9][0-9]*)?"
_ALIAS = (
    _MULTIPLE + "(?:"
    + "(?:" + "|".join(sorted(UNITS, key=len, reverse=True)) + ")"
    + "|W-(?:" + "|".join(WEEKDAYS) + ")"
    + "|(?:" + "|".join(sorted(MONTH_ANCHORED_UNITS, key=len, reverse=True)) + ")-(?:"
    + "|".join(MONTHS) + ")"
    + ")"
)
# For Spark's regular expressions, where $ would also match before a final line break.
FREQUENCY_PATTERN = "^" + _ALIAS + r"\z"
_FREQUENCY_RE = re.compile(_ALIAS)
_PARSE_RE = re.compile(r"^([1-9][0-9]*)?([A-Za-z]+)(?:-([A-Z]{3}))?$")

# Width in microseconds of the fixed-width units.
_FIXED_MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}
_UNIT_KIND = {
    "S": "second", "s": "second",
    "T": "minute", "min": "minute",
    "H": "hour", "h": "hour",
    "D": "day",
    "B": "business_day",
    "W": "week",
    "SM": "semi_month_end", "SMS": "semi_month_start",
    "M": "month_end", "ME": "month_end", "MS": "month_start",
    "Q": "quarter_end", "QE": "quarter_end", "QS": "quarter_start",
    "Y": "year_end", "YE": "year_end", "A": "year_end",
    "YS": "year_start", "AS": "year_start",
}


@dataclass(frozen=True)
class Frequency:
    """A parsed bucket frequency.

    ``kind`` is one of the unit kinds above; ``multiple`` the number of
    units per bucket; ``anchor`` the closing weekday (0 = Monday) for weeks,
    or the anchor month (1..12) for quarters and years: the closing month
    for end-labelled periods and the opening month for start-labelled ones.
    """

    alias: str
    kind: str
    multiple: int = 1
    anchor: int | None = None

    @property
    def fixed_micros(self) -> int | None:
        """Bucket width in microseconds, for units of fixed length."""
        unit = _FIXED_MICROS.get(self.kind)
        return None if unit is None else unit * self.multiple

    @property
    def day_or_finer(self) -> bool:
        return self.kind in _FIXED_MICROS

    @property
    def months_per_bucket(self) -> int | None:
        per = {"month_end": 1, "month_start": 1, "quarter_end": 3,
               "quarter_start": 3, "year_end": 12, "year_start": 12}.get(self.kind)
        return None if per is None else per * self.multiple


def is_valid_frequency(alias: str | None) -> bool:
    """True when ``alias`` is an accepted frequency; ``None`` means ``D``."""
    return alias is None or bool(_FREQUENCY_RE.fullmatch(alias))


def parse_frequency(alias: str | None) -> Frequency:
    """Parse a frequency alias; ``None`` or empty gives daily buckets."""
    if alias is None or alias == "":
        alias = "D"
    if alias in BUSINESS_UNITS:
        return Frequency(alias, *BUSINESS_UNITS[alias])
    if not _FREQUENCY_RE.fullmatch(alias):
        raise ValueError(f"unsupported bucket frequency {alias!r}")
    m = _PARSE_RE.match(alias)
    assert m is not None
    multiple = int(m.group(1) or 1)
    unit, anchor_name = m.group(2), m.group(3)
    kind = _UNIT_KIND[unit]
    anchor: int | None = None
    if kind == "week":
        anchor = WEEKDAYS.index(anchor_name or "SUN")
    elif kind in ("quarter_end", "year_end"):
        anchor = MONTHS.index(anchor_name or "DEC") + 1
    elif kind in ("quarter_start", "year_start"):
        anchor = MONTHS.index(anchor_name or "JAN") + 1
    return Frequency(alias=alias, kind=kind, multiple=multiple, anchor=anchor)
