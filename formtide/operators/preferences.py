"""Derive each browser's language preference from the change log, using last-write-wins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from formtide.functions.languages import get_language_or_default
from formtide.operators.aggregates import last_per_key
from formtide.operators.timeline import (
    Timeline,
    following,
    grand_total,
    latest,
    previous,
    running_total,
)
from formtide.sources.tables import EVENT_ORDER


def get_latest_preferences(
    changes: DataFrame, key: str = "user_id", order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the latest change for each non-null user key.

    In streaming mode, an older change that arrives late never overwrites a newer one.
    """
    user_changes = changes.where(col(key).isNotNull()).select(key, *order, "lang")
    return last_per_key(user_changes, [key], order)


def join_preferences_asof(
    loads: DataFrame, changes: DataFrame, key: str = "user_id"
) -> DataFrame:
    """As-of join each page load to its user's latest strictly earlier preference change.

    Adds ``change_id`` and ``lang``, using the default language if the change is missing or blank.
    Loads and changes are unioned into one deduplicated timeline per user, which avoids a pairwise
    join and keeps the cost linear.
    """
    user_changes = changes.where(col(key).isNotNull()).select(
        key, "ts", col("event_id").alias("change_id"), "lang"
    )
    events = loads.unionByName(user_changes, allowMissingColumns=True)
    is_change = col("change_id").isNotNull()
    # Loads have a null change_id and nulls sort first, so they precede changes with the same ts.
    enriched_loads = (
        Timeline.of_log(events, [key], ["ts", "change_id", "load_id"])
        .scan(choice=latest(when(is_change, struct("change_id", "lang"))))
        .where(~is_change)
    )
    return enriched_loads.to_frame().select(
        *loads.columns,
        "choice.change_id",
        get_language_or_default(col("choice.lang")).alias("lang")
    )


def build_preference_periods(changes: DataFrame, key: str = "user_id") -> DataFrame:
    """Build SCD Type 2 validity periods, collapsing consecutive changes to the same language."""
    lang = get_language_or_default(col("lang")).alias("lang")
    user_changes = changes.where(col(key).isNotNull()).select(key, *EVENT_ORDER, lang)
    one = lit(1)
    periods = (
        Timeline.of_log(user_changes, [key], EVENT_ORDER)
        .scan(
            previous_lang=previous("lang"),
            place=running_total(one),
            total=grand_total(one),
        )
        .where(~col("lang").eqNullSafe(col("previous_lang")))
        .scan(period_no=running_total(one), successor=following(struct("ts", "place")))
    )
    end_position = coalesce("successor.place", col("total") + 1)
    return periods.to_frame().select(
        key,
        "period_no",
        "lang",
        "previous_lang",
        col("ts").alias("valid_from"),
        col("successor.ts").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
        (end_position - col("place")).alias("changes"),
    )
