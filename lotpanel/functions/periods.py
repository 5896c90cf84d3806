"""The semester calendar.

A semester code is ``YYYS``: a three-digit ROC year and a half (1 or 2). The panel's
time axis is the 1-based position of a code in the known calendar; codes outside it
have no position (NULL) and therefore never enter a history.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR = 102
LAST_YEAR = 114
ROC_OFFSET = 1911

# The known calendar: 1012, then halves 1 and 2 of ROC years 102..114 (27 codes).
CALENDAR: list[str] = ["1012"] + [f"{y}{h}" for y in range(FIRST_YEAR, LAST_YEAR + 1) for h in (1, 2)]

VALIDATION_CODES = ["1131", "1132"]
TEST_CODES = ["1141", "1142"]
LATEST_CODE = CALENDAR[-1]
EARLY_LAST_ORDINAL = 13


def ordinal_of(code: Column | str) -> Column:
    """1-based calendar position of a code column, NULL when not in the calendar."""
    c = F.col(code) if isinstance(code, str) else code
    pos = F.array_position(F.array(*[F.lit(x) for x in CALENDAR]), c).cast("int")
    return F.when(pos > 0, pos)


def decode(code: Column | str) -> tuple[Column, Column, Column]:
    """(year_roc, semester, year_ad) of a four-digit code; NULLs for any other text."""
    c = F.col(code) if isinstance(code, str) else code
    ok = c.rlike("^[0-9]{4}$")
    year_roc = F.when(ok, F.substring(c, 1, 3).cast("int"))
    semester = F.when(ok, F.substring(c, 4, 1).cast("int"))
    return year_roc, semester, year_roc + F.lit(ROC_OFFSET)


def target_ordinal(code: str) -> int:
    """Ordinal of a target code; codes after the calendar extrapolate two per year.

    ``1151`` gives 28: the last known ordinal plus the year and half distance.
    """
    if code in CALENDAR:
        return CALENDAR.index(code) + 1
    if len(code) != 4 or not code.isdigit():
        raise ValueError(f"not a semester code: {code!r}")
    last = CALENDAR[-1]
    dy = int(code[:3]) - int(last[:3])
    dh = int(code[3]) - int(last[3])
    return len(CALENDAR) + dy * 2 + dh


def period_label(code: Column | str) -> Column:
    """Display label ``YYY-S`` of a code ('1131' gives '113-1')."""
    c = F.col(code) if isinstance(code, str) else code
    return F.concat(F.substring(c, 1, 3), F.lit("-"), F.substring(c, 4, 1))
