"""Validation rules for position reports, as native column expressions.

Two rule sets exist on purpose:

* the refinement rules decide which reports enter the validated table;
* the profiling rules describe the raw feed and are looser on some points
  (a zero on either axis, MMSI length rather than digits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rejection codes in the fixed order in which they are listed.
REJECT_CODES = [
    "bad_mmsi",
    "no_timestamp",
    "bad_lat",
    "bad_lon",
    "zero_position",
    "bad_sog",
    "bad_cog",
]


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def reject_rules(prefix: str = "") -> list[tuple[str, Column]]:
    """(code, failing condition) for every refinement rule, never null."""
    mmsi, ts = F.col(prefix + "mmsi"), F.col(prefix + "base_date_time")
    lat, lon = F.col(prefix + "lat"), F.col(prefix + "lon")
    sog, cog = F.col(prefix + "sog"), F.col(prefix + "cog")
    return [
        ("bad_mmsi", mmsi.isNull() | ~mmsi.rlike(r"^[0-9]{9}\z") | (mmsi == "000000000")),
        ("no_timestamp", ts.isNull()),
        ("bad_lat", _missing(lat) | (lat < -90) | (lat > 90)),
        ("bad_lon", _missing(lon) | (lon < -180) | (lon > 180)),
        ("zero_position", F.coalesce((lat == 0) & (lon == 0), F.lit(False))),
        ("bad_sog", _missing(sog) | (sog < 0) | (sog > 60)),
        ("bad_cog", _missing(cog) | (cog < 0) | (cog >= 360)),
    ]


def reject_reasons(prefix: str = "") -> Column:
    """Comma-joined codes of every failed rule, in rule order; '' when valid."""
    parts = [F.when(cond, F.lit(code)) for code, cond in reject_rules(prefix)]
    return F.concat_ws(",", *parts)


def has_reason(reasons: Column, code: str) -> Column:
    return F.array_contains(F.split(reasons, ","), code)
