"""Weekly time-slot lists such as ``'103,104,310'``: slot count and prime-time flag.

A slot code is ``DPP``: day 1-7 and a period. Weekday mornings (days 1-5, periods
01-04) are prime time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotpanel.functions.text import ustrip

PRIME_SLOT_PATTERN = "^[1-5]0[1-4]$"


def _usable(slots: Column) -> Column:
    s = ustrip(slots)
    return slots.isNotNull() & (s != "") & (s != "nan")


def num_time_slots(slots: Column) -> Column:
    """Number of comma-separated pieces, empty pieces included; NULL when unusable."""
    return F.when(_usable(slots), F.size(F.split(slots, ",", -1)))


def is_prime_time(slots: Column) -> Column:
    """1 when some piece is a weekday-morning slot, else 0; NULL when unusable."""
    hit = F.exists(F.split(slots, ",", -1), lambda x: ustrip(x).rlike(PRIME_SLOT_PATTERN))
    return F.when(_usable(slots), hit.cast("int"))
