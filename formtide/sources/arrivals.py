"""Arrival-time ranges that split a log into batches for incremental jobs and replays."""

from datetime import UTC, datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class ArrivalRange(NamedTuple):
    """A half-open interval ``[start, end)`` on ``received_at``. None means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def select(self, log_df: DataFrame) -> DataFrame:
        """Filter the log to this range, using predicates that are pushed down to the file scan."""
        if self.start is not None:
            log_df = log_df.where(col("received_at") >= self.start)
        if self.end is not None:
            log_df = log_df.where(col("received_at") < self.end)
        return log_df


def compute_arrival_ranges(log_df: DataFrame, n_ranges: int) -> list[ArrivalRange]:
    """Return up to ``n_ranges`` contiguous ranges that cover all time, with similar row counts."""
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    arrival_times = log_df.select(unix_seconds("received_at").alias("second"))
    quantiles = (
        arrival_times.approxQuantile("second", probabilities, relativeError=0.01)
        if probabilities
        else []
    )
    boundaries = [
        _EPOCH + timedelta(seconds=seconds) for seconds in sorted(set(quantiles))
    ]
    return [
        ArrivalRange(start, end) for start, end in pairwise([None, *boundaries, None])
    ]
