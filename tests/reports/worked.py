"""Helpers for small test cases with hand-computed expected results."""

from datetime import datetime, timedelta

SITE, DAY = "a.example", "2024-03-01"


def make_timestamp(seconds: int = 0, hours: int = 0, days: int = 0) -> str:
    """Return the timestamp string at the given offset from 10:00 on ``DAY``."""
    return str(datetime(2024, 3, 1, 10) + timedelta(days, seconds, hours=hours))
