"""Backfills that replay historical data through a streaming job in ingestion order."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)

from shoptide.folders import Folder
from shoptide.session import (
    LOCAL_DISK_STREAM_SETTINGS,
    session_settings,
    shuffle_partitions,
)
from shoptide.sources.topics import read_parquet_stream, read_text_stream
from shoptide.streaming.runtime import StreamJob, StreamSettings

_MIN_PERIODS = 3
_PERIOD_ROWS_PER_STATE_PARTITION = 2_000_000
_INPUT_ROWS_PER_STATE_PARTITION = 60_000
_MIN_STATE_PARTITIONS = 2


class Replay:
    """Replays tables with a ``received_at`` column into streaming input directories, one period at a time.

    Each table is staged in a single pass, partitioned by period, so loading a period only moves files. The job runs
    once per period and stops after processing the available data. This preserves period order on any file system,
    and every run after the first resumes from the checkpoint.

    ``cuts`` are the period boundary timestamps. By default, the input is split into at least three periods of
    similar row count, enough to bound the batch size per task. With ``as_text``, only ``line_text`` is replayed,
    as plain text files.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        folder: str,
        cuts: Sequence[Column] = (),
        as_text: bool = False,
    ) -> None:
        timestamps_df = reduce(
            DataFrame.union, [df.select("received_at") for df in tables.values()]
        )
        self._tables = tables
        self._as_text = as_text
        self._spark = timestamps_df.sparkSession
        self._folder = Folder(self._spark, folder)

        # Adaptive query execution doesn't resize stateful stages, so derive the partition count from the input size.
        row_count = timestamps_df.count()
        target_partitions = max(
            math.ceil(row_count / _INPUT_ROWS_PER_STATE_PARTITION),
            _MIN_STATE_PARTITIONS,
        )
        num_partitions = min(target_partitions, shuffle_partitions(self._spark))
        self._settings = StreamSettings(
            self._folder.child("checkpoint"), state_partitions=num_partitions
        )

        num_periods = max(
            math.ceil(row_count / num_partitions / _PERIOD_ROWS_PER_STATE_PARTITION),
            _MIN_PERIODS,
        )
        cuts = cuts or _period_boundaries(timestamps_df, num_periods)
        self._period_count = len(cuts) + 1
        for name, df in tables.items():
            staging_df = df.select(
                "line_text" if as_text else "*", _period_index(cuts).alias("period")
            )
            writer = staging_df.hint("rebalance", "period").write.partitionBy("period")
            writer.save(
                self._folder.child(f"staged/{name}"), "text" if as_text else "parquet"
            )

    def inbox(self, name: str) -> str:
        """Return the path of a table's streaming input directory."""
        return self._folder.child(f"inbox/{name}")

    def stream(self, name: str) -> DataFrame:
        """Read a table's input directory as a stream."""
        if self._as_text:
            return read_text_stream(self._spark, self.inbox(name))
        return read_parquet_stream(
            self._spark, self.inbox(name), dict(self._tables[name].dtypes)
        )

    def run(self, start: Callable[[StreamSettings], StreamJob]) -> None:
        """Run the job over all periods."""
        for _ in self.run_by_period(start):
            pass

    def run_by_period(
        self, start: Callable[[StreamSettings], StreamJob]
    ) -> Iterator[int]:
        """Load each period and run the job on it, yielding the 1-based period number after each run."""
        for period in range(self._period_count):
            for name in self._tables:
                self._deliver(name, period)
            is_last = period == self._period_count - 1
            # Skip the no-data micro-batch until the last period; the next period's batch closes expired windows.
            spark_conf = {
                "spark.sql.streaming.noDataMicroBatches.enabled": str(is_last)
            }
            if self._folder.is_on_local_disk():
                spark_conf |= LOCAL_DISK_STREAM_SETTINGS
            with session_settings(self._spark, spark_conf):
                start(replace(self._settings, input_ends=is_last)).wait()
            yield period + 1

    def _deliver(self, name: str, period: int) -> None:
        staging_dir = Folder(
            self._spark, self._folder.child(f"staged/{name}/period={period}")
        )
        input_dir = Folder(self._spark, self.inbox(name))
        input_dir.create()
        for filename in staging_dir.data_files():
            input_dir.take_in(
                staging_dir.child(filename), f"period-{period}-{filename}"
            )


def replay(
    df: DataFrame,
    folder: str,
    start: Callable[..., StreamJob],
    *job_args: object,
    as_text: bool = False,
) -> None:
    """Replay all of ``df`` through a single-input job, started with ``start(stream, settings, *job_args)``."""
    backfill = Replay({"input": df}, folder, as_text=as_text)
    backfill.run(lambda settings: start(backfill.stream("input"), settings, *job_args))


def _period_boundaries(timestamps_df: DataFrame, num_periods: int) -> list[Column]:
    """Compute period boundaries from approximate ``received_at`` quantiles. Equal timestamps share a period."""
    probabilities = [period / num_periods for period in range(num_periods)]
    quantiles = timestamps_df.agg(
        percentile_approx(unix_micros("received_at"), probabilities, 40 * num_periods)
    ).first()[0]
    return [
        timestamp_micros(lit(micros)) for micros in sorted(set(quantiles or ()))[1:]
    ]


def _period_index(cuts: Sequence[Column], start_index: int = 0) -> Column:
    """Build an expression that finds a row's period index by binary search over the boundaries in ``cuts``."""
    if not cuts:
        return lit(start_index)
    middle = len(cuts) // 2
    right_branch = _period_index(cuts[middle + 1 :], start_index + middle + 1)
    return when(col("received_at") >= cuts[middle], right_branch).otherwise(
        _period_index(cuts[:middle], start_index)
    )
