"""Table-driven blocking validation rules, with one row per release and field.

Rules are attached to each request as one array per field and evaluated in a single projection.
Requests are never exploded, and supporting a new release only requires adding rows to the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_instr,
    sort_array,
    struct,
    transform,
    udf,
    when,
)

from formtide.form import FIELDS
from formtide.functions.checks import (
    check_email_standard,
    check_length,
    check_required,
    get_first_failed_check,
)
from formtide.functions.patterns import translate_pattern, unmatched_regexes
from formtide.workspace import materialize

_CONSTRAINTS = (
    "control_type",
    "is_required",
    "min_length",
    "max_length",
    "pattern",
    "codes",
)


def read_rules(form_fields: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Select the rules for ``fields`` and translate their patterns for use in Spark."""
    translate_udf = udf(
        translate_pattern, "regex string, suits_java boolean", useArrow=True
    )
    return materialize(
        form_fields.where(col("field_name").isin(*fields))
        .withColumns(
            {"pattern": translate_udf("value_pattern"), "codes": col("choices.code")}
        )
        .select("field_id", "release_id", "pos", "field_name", *_CONSTRAINTS)
    )


def validate_by_release(
    requests: DataFrame, rules: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Validate each sanitized request against its release's rules and deduplicate the results.

    ``accepted`` and ``violations`` are null for a request whose release has no rules.
    """
    release_rules = rules.groupBy("release_id").agg(
        _collect_rules_by_field(rules, fields).alias("rules")
    )
    requests_with_rules = requests.join(release_rules, "release_id", "left")
    validated = _with_failures(
        requests_with_rules, rules, fields, reporting=("pos", "field_name", "field_id")
    )
    violations = transform(
        sort_array("failures"), lambda f: concat_ws(":", f.field_name, f.code)
    )
    results = validated.select(
        "request_id", "release_id", array_join(violations, ",").alias("violations")
    )
    accepted = (col("violations") == "").alias("accepted")
    return results.distinct().select("request_id", "release_id", accepted, "violations")


def with_rejecting_releases(
    requests: DataFrame, rules: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Add ``rejected_by``: the sorted releases that would reject each sanitized request.

    Releases share most rules, so each distinct rule is evaluated once. Requests are not shuffled.
    """
    distinct_rules = rules.groupBy("field_name", *_CONSTRAINTS).agg(
        collect_set("release_id").alias("releases")
    )
    requests_with_rules = requests.withColumn(
        "rules",
        distinct_rules.agg(_collect_rules_by_field(distinct_rules, fields)).scalar(),
    )
    validated = _with_failures(
        requests_with_rules, rules, fields, reporting=("releases",)
    )
    releases = sort_array(array_distinct(flatten("failures.releases")))
    return validated.select(*requests.columns, releases.alias("rejected_by"))


def _collect_rules_by_field(rules: DataFrame, fields: Sequence[str]) -> Column:
    rule = struct(*rules.columns)
    field = col("field_name")
    return struct(
        *(collect_list(when(field == name, rule)).alias(name) for name in fields)
    )


def _with_failures(
    requests_with_rules: DataFrame,
    rules: DataFrame,
    fields: Sequence[str],
    reporting: Sequence[str],
) -> DataFrame:
    """Add ``failures``: the ``reporting`` columns and error ``code`` of each violated rule.

    Falls back to Python only for fields with a pattern that is unsuitable for Java's regex engine.
    """
    fallback_fields = (
        rules.where(~col("pattern.suits_java"))
        .agg(collect_set("field_name"))
        .first()[0]
    )

    def find_unmatched(name: str) -> Column:
        patterns = F.filter(
            col("rules")[name]["pattern"], lambda pattern: ~pattern.suits_java
        )
        empty_array = array().cast("array<string>")
        return (
            unmatched_regexes(col(name), patterns["regex"])
            if name in fallback_fields
            else empty_array
        )

    def validate_field(name: str) -> Column:
        def evaluate_rule(rule: Column) -> Column:
            code = _declared_error_code(col(name), rule, col(f"unmatched_{name}"))
            return struct(
                *(rule[column].alias(column) for column in reporting),
                code.alias("code"),
            )

        return transform(col("rules")[name], evaluate_rule)

    failures = F.filter(
        concat(*map(validate_field, fields)), lambda result: result.code.isNotNull()
    )
    regex_checked = requests_with_rules.withColumns(
        {f"unmatched_{name}": find_unmatched(name) for name in fields}
    )
    return regex_checked.withColumn("failures", failures)


def _declared_error_code(value: Column, rule: Column, unmatched: Column) -> Column:
    control = rule.control_type
    pattern = rule.pattern
    is_empty = value == ""
    is_valid_option = coalesce(array_contains(rule.codes, value), lit(False))
    # Unlike rlike, regexp_instr caches the compiled pattern between consecutive rows.
    matches = when(
        pattern.suits_java, regexp_instr(value, pattern.regex) > 0
    ).otherwise(~array_contains(unmatched, pattern.regex))
    return get_first_failed_check(
        {
            "required": ~rule.is_required | check_required(value),
            "too_short": rule.min_length.isNull()
            | check_length(value, shortest=rule.min_length),
            "too_long": rule.max_length.isNull()
            | check_length(value, longest=rule.max_length),
            "type_mismatch": (control != "email") | check_email_standard(value),
            "pattern": pattern.regex.isNull() | is_empty | matches,
            "domain": (control != "select") | is_empty | is_valid_option,
        }
    )
