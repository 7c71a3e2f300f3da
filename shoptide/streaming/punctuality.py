"""Lateness classification for visits, and the watermark delay it requires."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_seconds, unix_micros, when

from shoptide.functions.times import MICROS_PER_SECOND, SECONDS_PER_MINUTE, parse_time
from shoptide.operators.visits import filter_valid_times


@dataclass(frozen=True)
class LatenessPolicy:
    """Classifies a visit as on time if its event time is within ``tolerance_seconds`` of its ingestion time.

    Each row is classified independently, so results don't depend on batch boundaries and client clock skew
    can't advance the watermark. ``disorder_seconds`` bounds how far out of ingestion order the stream may
    deliver rows.
    """

    tolerance_seconds: int = 10 * SECONDS_PER_MINUTE
    disorder_seconds: int = SECONDS_PER_MINUTE

    @property
    def watermark_seconds(self) -> int:
        """The watermark delay: the maximum an on-time event can lag behind a previously read one."""
        return 2 * self.tolerance_seconds + self.disorder_seconds + 1

    def on_time(self, visits: DataFrame) -> DataFrame:
        """Return on-time visits, with the event time in ``second`` and ``action_ts``."""
        valid_df = filter_valid_times(visits).withColumn(
            "action_ts", timestamp_seconds("second")
        )
        return valid_df.filter(self._verdict(col("action_ts")).isNull())

    def not_early(self, visits: DataFrame) -> DataFrame:
        """Return on-time and late visits, with the event time in ``second``."""
        return filter_valid_times(visits).filter(
            ~self._verdict(timestamp_seconds("second")).eqNullSafe("early")
        )

    def mistimed(self, visits: DataFrame) -> DataFrame:
        """Return visits that aren't on time, with ``timing`` set to ``late``, ``early`` or ``unreadable``."""
        classified_df = visits.withColumn(
            "timing", self._verdict(parse_time(col("action_time")))
        )
        return classified_df.filter(col("timing").isNotNull())

    def _verdict(self, action_ts: Column) -> Column:
        delay = unix_micros("received_at") - unix_micros(action_ts)
        tolerance = self.tolerance_seconds * MICROS_PER_SECOND
        return (
            when(delay.isNull(), "unreadable")
            .when(delay > tolerance, "late")
            .when(delay < -tolerance, "early")
        )
