"""Reconstruct inline field validation state from input and blur events.

A blur event always triggers validation. An input event triggers it only while the field is in
error, so input can clear an error or change its code, but never raise one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from formtide.form import QUOTE_FORM, Form
from formtide.functions.checks import get_advisory_code, sanitize_value
from formtide.functions.times import micros_between
from formtide.operators.interactions import is_kind
from formtide.operators.timeline import Timeline, following, previous
from formtide.sources.tables import EVENT_ORDER

LOAD_FIELD_KEY = ("load_id", "field_name")


def select_field_edits(events: DataFrame, form: Form = QUOTE_FORM) -> DataFrame:
    """Select input and blur events for the form's fields, with each value's advisory ``code``.

    The raw field value is dropped here, before any shuffle.
    """
    name = col("field_name")
    value = col("field_value")
    codes = (
        when(
            name == rule.name,
            get_advisory_code(sanitize_value(value, rule.control), rule),
        )
        for rule in form
    )
    edits = events.where(
        is_kind("input", "blur") & name.isin([rule.name for rule in form])
    )
    return edits.select(
        *LOAD_FIELD_KEY, *EVENT_ORDER, "kind", coalesce(*codes).alias("code")
    )


def compute_field_error_state(
    edits: DataFrame,
    keys: Sequence[str] = LOAD_FIELD_KEY,
    order_by: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Deduplicate edits and add their ``checked``, ``error_code`` and ``in_error`` state."""
    return _replay_edits(edits, keys, order_by).to_frame().drop("was_in_error")


def compute_error_intervals(
    edits: DataFrame,
    keys: Sequence[str] = LOAD_FIELD_KEY,
    order_by: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return one row for each time a field entered the error state.

    ``fixed_by`` is the kind of event that cleared the error, and ``micros`` is the error's
    duration. Both are null if the error was never cleared.
    """
    error_starts = (
        _replay_edits(edits, keys, order_by)
        .where(col("in_error") != col("was_in_error"))
        .scan(fix=following(struct("ts", "kind")))
        .where(col("in_error"))
    )
    return error_starts.to_frame().select(
        *keys,
        "error_code",
        col("fix.kind").alias("fixed_by"),
        micros_between("ts", "fix.ts").alias("micros"),
    )


def compute_final_error_state(
    edits: DataFrame, keys: Sequence[str] = LOAD_FIELD_KEY
) -> DataFrame:
    """Return each field's state after its last edit, without replaying the edits in order.

    A field is in error if and only if its last invalid blur follows its last valid value. Max
    aggregates are unaffected by duplicates and arrival order, so this also supports streaming,
    with one state row per field.
    """
    sort_key = struct(*EVENT_ORDER)
    is_valid = col("code").isNull()
    latest_events = edits.groupBy(*keys).agg(
        F.max(struct(*EVENT_ORDER, "code")).alias("last"),
        F.max(when(is_kind("blur") & ~is_valid, sort_key)).alias("raised"),
        F.max(when(is_valid, sort_key)).alias("cleared"),
    )
    in_error = coalesce(col("raised") > col("cleared"), col("raised").isNotNull())
    return latest_events.select(
        *keys,
        col("last.ts").alias("last_ts"),
        col("last.event_id").alias("last_event_id"),
        in_error.alias("in_error"),
        when(in_error, col("last.code")).alias("error_code"),
    )


def _replay_edits(
    edits: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Timeline:
    # An invalid input event leaves the error state unchanged; every other edit sets or clears it.
    state_update = when(col("code").isNull(), False).when(is_kind("blur"), True)
    was_in_error = col("was_in_error").eqNullSafe(True)
    checked = is_kind("blur") | was_in_error
    error_code = when(checked, col("code"))
    timeline = Timeline.of_log(edits, keys, order_by).scan(
        was_in_error=previous(state_update)
    )
    return timeline.with_columns(
        was_in_error=was_in_error,
        checked=checked,
        error_code=error_code,
        in_error=error_code.isNotNull(),
    )
