"""Convert name/value pairs and raw POST bodies into one row per request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, when, zeroifnull

from formtide.form import FIELDS, QUOTE_FORM, Form
from formtide.functions.strict_json import with_json_fields
from formtide.functions.text import null_to_empty
from formtide.operators.validation import validate_requests, sanitize_fields


def assemble_records(entries: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Pivot ordered name/value pairs into one record per submission, with ``last_received``.

    A repeated field takes the value with the highest ``pos``, even if it is null. Missing and null
    values become empty strings. Duplicates and arrival order do not affect the result, in batch or
    streaming mode.

    ``revision`` increases whenever a new entry sets or overrides a field. Given two snapshots of an
    append-only log, the record with the higher ``last_received`` and ``revision`` is more complete.
    """
    positions = [when(col("field_name") == name, col("pos")) for name in fields]
    values = (null_to_empty(max_by("field_value", pos)) for pos in positions)
    field_revisions = (
        zeroifnull(F.max(pos).cast("bigint") + (1 << 32)) for pos in positions
    )
    return entries.groupBy("submission_id").agg(
        *(value.alias(name) for name, value in zip(fields, values)),
        F.max("received_at").alias("last_received"),
        sum(field_revisions).alias("revision"),
    )


def validate_posts(posts: DataFrame, form: Form = QUOTE_FORM) -> DataFrame:
    """Parse and validate each JSON ``body``, adding the form fields, ``violations`` and ``status``.

    The status is the first match among malformed, not_object, wrong_type (a field is neither a
    string nor null), rejected and accepted. The other new columns are null for the first three.
    """
    field_names = [rule.name for rule in form]
    parse_error = (
        when(~col("_body.parsed"), "malformed")
        .when(~col("_body.is_object"), "not_object")
        .when(col("_body.has_other_types"), "wrong_type")
    )
    parsed = with_json_fields(posts, "body", field_names, "_body")
    records = parsed.select(
        *posts.columns, parse_error.alias("_defect"), "_body.strings.*"
    )
    validated = validate_requests(sanitize_fields(records, form), form)
    is_well_formed = col("_defect").isNull()
    validation_status = when(col("accepted"), "accepted").otherwise("rejected")
    return validated.select(
        *posts.columns,
        *(
            when(is_well_formed, col(name)).alias(name)
            for name in [*field_names, "violations"]
        ),
        coalesce("_defect", validation_status).alias("status"),
    )
