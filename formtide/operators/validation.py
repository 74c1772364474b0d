"""Sanitize and validate records against a form. All operations are stateless and shuffle-free."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, struct, when

from formtide.form import QUOTE_FORM, Form
from formtide.functions.checks import (
    get_advisory_code,
    get_advisory_message,
    blocking_checks,
    get_blocking_code,
    sanitize_value,
)
from formtide.functions.strict_json import encode_payload


def sanitize_fields(records: DataFrame, form: Form = QUOTE_FORM) -> DataFrame:
    """Replace each form field with the value that a browser would validate and submit."""
    return records.withColumns(_sanitized_columns(form))


def validate_requests(records: DataFrame, form: Form = QUOTE_FORM) -> DataFrame:
    """Add ``violations`` and ``accepted`` to sanitized records.

    ``violations`` is a comma-separated list of ``field:code`` items in form order, giving the first
    blocking check that each field fails. It is empty for an accepted record.
    """
    validated = records.withColumn("violations", _format_violations(form))
    return validated.withColumn("accepted", col("violations") == "")


def filter_accepted_records(raw_df: DataFrame, form: Form = QUOTE_FORM) -> DataFrame:
    """Sanitize raw records and keep those that pass all blocking checks."""
    return sanitize_fields(raw_df, form).where(_format_violations(form) == "")


def validate_raw_requests(raw_df: DataFrame, form: Form = QUOTE_FORM) -> DataFrame:
    """Add ``violations``, ``accepted`` and, for accepted records, the JSON ``payload``.

    The fields keep their raw values so that rejections can be debugged.
    """
    field_names = [rule.name for rule in form]
    validated = validate_requests(
        sanitize_fields(raw_df.withColumn("_raw", struct(*field_names)), form), form
    )
    encoded = validated.withColumn(
        "payload", encode_payload(when(validated.accepted, struct(*field_names)))
    )
    return encoded.withColumns({name: col("_raw")[name] for name in field_names}).drop(
        "_raw"
    )


def validate_fields(records: DataFrame, form: Form = QUOTE_FORM) -> DataFrame:
    """Run advisory checks on sanitized records, returning one row per record and field.

    The field columns are replaced by ``field_name``, ``is_valid``, ``code`` and ``error_message``.
    """
    return unpivot_advisory_codes(with_advisory_codes(records, form), form)


def with_advisory_codes(records: DataFrame, form: Form = QUOTE_FORM) -> DataFrame:
    """Replace each sanitized field with its advisory code, or null if it is valid."""
    return records.withColumns(_advisory_codes(form))


def unpivot_advisory_codes(codes: DataFrame, form: Form = QUOTE_FORM) -> DataFrame:
    """Unpivot the result of ``with_advisory_codes`` into one row per field."""
    field_names = [rule.name for rule in form]
    id_columns = [name for name in codes.columns if name not in field_names]
    code = col("code")
    return codes.unpivot(id_columns, field_names, "field_name", "code").select(
        *id_columns,
        "field_name",
        code.isNull().alias("is_valid"),
        code,
        get_advisory_message(code).alias("error_message"),
    )


def format_warnings(form: Form = QUOTE_FORM) -> Column:
    """List the advisory checks that a sanitized record fails, in the format of ``violations``."""
    return _format_field_codes(_advisory_codes(form))


def has_warning(form: Form = QUOTE_FORM) -> Column:
    """Return whether any sanitized field of a record fails its advisory check."""
    return format_warnings(form) != ""


def list_possible_violations(form: Form = QUOTE_FORM) -> list[str]:
    """List every ``field:code`` item that the form can report."""
    return [
        f"{rule.name}:{code}"
        for rule in form
        for code in blocking_checks(col(rule.name), rule)
    ]


@cache
def _sanitized_columns(form: Form) -> dict[str, Column]:
    return {rule.name: sanitize_value(col(rule.name), rule.control) for rule in form}


@cache
def _advisory_codes(form: Form) -> dict[str, Column]:
    return {rule.name: get_advisory_code(col(rule.name), rule) for rule in form}


@cache
def _format_violations(form: Form) -> Column:
    return _format_field_codes(
        {rule.name: get_blocking_code(col(rule.name), rule) for rule in form}
    )


def _format_field_codes(codes: dict[str, Column]) -> Column:
    return concat_ws(
        ",", *(concat(lit(f"{name}:"), code) for name, code in codes.items())
    )
