"""Event-time validation for streaming jobs.

Device clocks can be off by years, and one far-future timestamp would make every valid event look
late. An event is *timely* if its time is from 24 hours before to 5 minutes after its arrival.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from sightline.functions.times import DAY_MS, MINUTE_MS

MAX_DELAY_MS = DAY_MS
MAX_LEAD_MS = 5 * MINUTE_MS


def is_timely() -> Column:
    """Return whether ``event_ms`` is within tolerance of ``received_at``; false if it is null."""
    delay_micros = unix_micros("received_at") - col("event_ms") * 1000
    return coalesce(
        delay_micros.between(-MAX_LEAD_MS * 1000, MAX_DELAY_MS * 1000), lit(False)
    )
