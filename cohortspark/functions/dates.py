"""Date parsing of raw text columns without errors or rolled-over dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_DATE = r"^(\d{4}-\d{1,2}-\d{1,2})(?: ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?$"


def parse_date(text: Column) -> Column:
    """Text without surrounding white space as ``M/d/yyyy`` (one- or two-digit month and day) or ``yyyy-M-d`` with an optional
    time of day after a space; anything else, and impossible dates, give null.

    ``try_to_date`` parses strictly, so ``2/30/2103`` is null rather than
    rolled over, and never raises under ANSI mode.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    us = F.when(t.rlike(US_DATE), F.try_to_date(t, "M/d/yyyy"))
    iso_part = F.regexp_extract(t, ISO_DATE, 1)
    iso = F.when(t.rlike(ISO_DATE), F.try_to_date(iso_part, "yyyy-M-d"))
    return F.coalesce(us, iso)
