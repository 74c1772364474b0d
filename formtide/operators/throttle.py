"""Rate-limit requests with a cooldown that resets only when a request is admitted.

Admission depends on every earlier decision, so it cannot be expressed as a window function.
Instead, each request is linked to its successor, the first request at least one cooldown later.
The admitted requests are the successor chains that start after an idle period. Chains are
traversed by pointer doubling, so even sustained traffic from one user is processed in parallel.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from formtide.functions.times import to_micros
from formtide.operators.graphs import follow_chains
from formtide.operators.timeline import Timeline, latest
from formtide.sources.tables import REQUEST_ORDER


def throttle(requests: DataFrame, key: str, cooldown: timedelta) -> DataFrame:
    """Deduplicate requests and mark each as ``admitted`` or ``blocked_by`` an earlier request.

    A request is admitted if its key had no admitted request less than ``cooldown`` before it.
    Requests with a null key are always admitted.
    """
    keyed_requests = requests.where(col(key).isNotNull())
    chains = follow_chains(_find_successors(keyed_requests, key, cooldown))
    admitted_ids = chains.select(
        col("node").alias("request_id"), lit(True).alias("on_chain")
    )
    flagged_requests = (
        requests.distinct()
        .join(admitted_ids, "request_id", "left")
        .withColumn("admitted", col(key).isNull() | col("on_chain").isNotNull())
    )
    admitted = col("admitted")
    timeline = Timeline.of(flagged_requests, [key], REQUEST_ORDER, measured_on=requests)
    scanned = timeline.scan(last_admitted=latest(when(admitted, col("request_id"))))
    blocked_by = when(~admitted, col("last_admitted")).alias("blocked_by")
    return scanned.to_frame().select(*requests.columns, admitted, blocked_by)


def _find_successors(requests: DataFrame, key: str, cooldown: timedelta) -> DataFrame:
    """Link each request to the first one after its cooldown, unless that one starts a new chain.

    Each request is exploded into a cooldown start and end event, which are scanned in reverse time
    order. An end event picks up the successor. A start event picks up the earliest request whose
    cooldown would still be active, and begins a chain if that is its own request.
    """
    is_end = col("is_end")
    request_id = col("request_id")
    event_micros = unix_micros("ts") + when(is_end, to_micros(cooldown)).otherwise(0)
    boundary_events = requests.withColumn("is_end", explode(lit([False, True]))).select(
        key,
        request_id,
        is_end,
        (-event_micros).alias("time_back"),
        bitwise_not(request_id).alias("id_back"),
    )
    scanned = (
        Timeline.of_log(boundary_events, [key], ["time_back", "is_end", "id_back"])
        .scan(earliest_waiting=latest(when(is_end, request_id)))
        .with_columns(starts=~is_end & (col("earliest_waiting") == request_id))
        .scan(successor=latest(when(~is_end, struct(request_id, "starts"))))
    )
    target = when(is_end & ~col("successor.starts"), col("successor.request_id"))
    return (
        scanned.to_frame()
        .groupBy(key, request_id.alias("node"))
        .agg(F.max(target).alias("target"), F.max("starts").alias("reached"))
        .drop(key)
    )
