"""Form validation jobs: per-request results and aggregate metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    split,
    str_to_map,
    struct,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from formtide.form import FIELDS, QUOTE_FORM
from formtide.functions.checks import advisory_checks, blocking_checks
from formtide.functions.languages import resolve_locale
from formtide.functions.text import null_to_empty
from formtide.functions.times import seconds_between, to_utc_date
from formtide.operators.declared_rules import (
    validate_by_release,
    read_rules,
    with_rejecting_releases,
)
from formtide.operators.timeline import Timeline, previous
from formtide.operators.validation import (
    validate_requests,
    has_warning,
    list_possible_violations,
    sanitize_fields,
    unpivot_advisory_codes,
    format_warnings,
    with_advisory_codes,
)
from formtide.plans.inputs import read_accepted_requests, read_validated_requests
from formtide.sources.tables import FORM_FIELDS, QUOTE_REQUESTS, REQUEST_ORDER
from formtide.workspace import materialize

BASELINE_DAYS = 7


def accepted_by_language_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted requests and how many of them have a warning.

    Returns one row per language and service. Unsupported languages are reported in separate rows.
    """
    locale = resolve_locale(col("stored_lang"), col("has_selector"))
    requests = read_accepted_requests(
        spark,
        data_dir,
        locale["lang"].alias("lang"),
        locale["supported"].alias("standard_lang"),
        "service",
        has_warning().alias("warned"),
    )
    return requests.groupBy("lang", "service", "standard_lang").agg(
        count("*").alias("accepted"), count_if("warned").alias("warned")
    )


def sanitized_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize raw field values as a browser would, and flag the requests that changed."""
    raw_requests = (
        QUOTE_REQUESTS.read(spark, data_dir).select("request_id", *FIELDS).distinct()
    )
    raw_values = array(*(null_to_empty(col(name)) for name in FIELDS))
    sanitized = sanitize_fields(raw_requests.withColumn("before", raw_values))
    return sanitized.withColumn("changed", array(*FIELDS) != col("before")).drop(
        "before"
    )


def request_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard form's blocking rules to every request and list its violations."""
    return read_validated_requests(spark, data_dir, "accepted", "violations")


def field_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result and message of the page's advisory checks for each request and field."""
    requests = QUOTE_REQUESTS.read(spark, data_dir).select("request_id", *FIELDS)
    return unpivot_advisory_codes(
        with_advisory_codes(sanitize_fields(requests)).distinct()
    )


def field_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each request's validation result into one column per check, true if it passes.

    Columns are named by field, layer and code, such as ``phone_blocking_pattern``.
    """
    check_columns = (
        passes.alias(f"{rule.name}_{layer}_{code}")
        for rule in QUOTE_FORM
        for layer, build_checks in [
            ("blocking", blocking_checks),
            ("advisory", advisory_checks),
        ]
        for code, passes in build_checks(col(rule.name), rule).items()
    )
    return read_validated_requests(spark, data_dir, *check_columns)


def release_rule_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the rules declared by its site release."""
    requests = sanitize_fields(QUOTE_REQUESTS.read(spark, data_dir))
    return validate_by_release(requests, read_rules(FORM_FIELDS.read(spark, data_dir)))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each release's rules on all past requests and compare with the standard form."""
    form_fields = FORM_FIELDS.read(spark, data_dir)
    requests = validate_requests(sanitize_fields(QUOTE_REQUESTS.read(spark, data_dir)))
    evaluated = with_rejecting_releases(requests, read_rules(form_fields))
    deduplicated = evaluated.select("request_id", "accepted", "rejected_by").distinct()
    outcome_counts = materialize(
        deduplicated.groupBy("accepted", "rejected_by").count()
    )
    n_requests = zeroifnull(F.sum("count"))
    n_accepted = zeroifnull(F.sum(when(col("accepted"), col("count"))))
    rejections = (
        outcome_counts.withColumn("release_id", explode("rejected_by"))
        .groupBy("release_id")
        .agg(n_requests.alias("rejected"), n_accepted.alias("newly_rejected"))
    )
    totals = struct(n_requests.alias("requests"), n_accepted.alias("accepted"))
    releases = (
        form_fields.select("release_id")
        .distinct()
        .join(rejections, "release_id", "left")
        .fillna(0, ["rejected", "newly_rejected"])
        .withColumn("standard", outcome_counts.agg(totals).scalar())
    )
    accepted = col("standard.requests") - col("rejected")
    return releases.select(
        "release_id",
        "standard.requests",
        accepted.alias("accepted"),
        (accepted - col("standard.accepted") + col("newly_rejected")).alias(
            "newly_accepted"
        ),
        "newly_rejected",
    )


def validation_layer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each field's blocking and advisory codes to show where they disagree."""

    def get_field_code(column_name: str) -> Column:
        return coalesce(
            try_element_at(str_to_map(column_name), "field_name"), lit("ok")
        )

    is_blocked = col("blocking_code") != "ok"
    is_warned = col("advisory_code") != "ok"
    relation = (
        when(is_blocked == is_warned, "agree")
        .when(is_blocked, "blocked_only")
        .otherwise("warned_only")
    )
    group_keys = ["field_name", "blocking_code", "advisory_code"]
    counts = (
        read_validated_requests(
            spark, data_dir, "violations", format_warnings().alias("warnings")
        )
        .groupBy("violations", "warnings")
        .agg(count("*").alias("requests"), F.min("request_id").alias("example_id"))
        .withColumn("field_name", explode(lit(list(FIELDS))))
        .withColumns(
            {
                "blocking_code": get_field_code("violations"),
                "advisory_code": get_field_code("warnings"),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("requests").alias("requests"), F.min("example_id").alias("example_id")
        )
    )
    share = col("requests") / F.sum("requests").over(Window.partitionBy("field_name"))
    return counts.select(
        *group_keys,
        relation.alias("relation"),
        "requests",
        share.alias("share"),
        "example_id",
    )


def daily_violation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each blocking rule's daily failure rate and its baseline over the preceding week."""
    violations = list_possible_violations()
    request_violations = split("violations", ",")
    daily_counts = (
        read_validated_requests(
            spark, data_dir, to_utc_date("ts").alias("request_day"), "violations"
        )
        .groupBy("request_day")
        .agg(
            count("*").alias("requests"),
            *(
                count_if(array_contains(request_violations, name)).alias(name)
                for name in violations
            ),
        )
        .unpivot(["request_day", "requests"], violations, "violation", "failures")
    )
    violation_window = Window.partitionBy("violation")
    baseline_window = violation_window.orderBy(unix_date("request_day")).rangeBetween(
        -BASELINE_DAYS, -1
    )
    baseline = F.sum("failures").over(baseline_window) / F.sum("requests").over(
        baseline_window
    )
    rates = daily_counts.select(
        "request_day",
        "violation",
        "requests",
        "failures",
        (col("failures") / col("requests")).alias("rate"),
        baseline.alias("baseline_rate"),
        (F.max("failures").over(violation_window) > 0).alias("ever_occurs"),
    )
    return rates.where("ever_occurs").drop("ever_occurs")


def rule_relaxation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests rejected and page loads lost because of each blocking rule alone.

    ``sole_requests`` counts requests that violate no other rule. A page load counts as lost to a
    rule if it has such a request and no accepted request.
    """
    is_only_violation = col("violation") == col("violations")
    count_conditions = {
        "requests": lit(True),
        "sole_requests": is_only_violation,
        "unwarned_requests": is_only_violation & ~col("warned"),
    }
    load_counts = (
        read_validated_requests(
            spark, data_dir, "load_id", "violations", has_warning().alias("warned")
        )
        .withColumn("violation", explode(split("violations", ",")))
        .groupBy("load_id", "violation")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    # Accepted requests explode to an empty violation, and a page load has one row per violation.
    is_accepted = col("violation") == ""
    is_lost = (col("sole_requests") > 0) & ~col("converted")
    return (
        load_counts.withColumn(
            "converted", bool_or(is_accepted).over(Window.partitionBy("load_id"))
        )
        .where(~is_accepted)
        .groupBy("violation")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            count_if(is_lost).alias("lost_loads"),
        )
    )


def rejection_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For page loads whose first request was rejected, report whether and how a retry succeeded."""
    requests = validate_requests(sanitize_fields(QUOTE_REQUESTS.read(spark, data_dir)))
    is_accepted = col("accepted")
    request = struct(*REQUEST_ORDER, "violations", *FIELDS)
    page_loads = (
        Timeline.of_log(requests, ["load_id"], REQUEST_ORDER)
        .scan(earlier_accepted=previous(when(is_accepted, True)))
        .where(col("earlier_accepted").isNull())
        .to_frame()
        .groupBy("load_id")
        .agg(
            F.min(request).alias("first"),
            F.min(when(is_accepted, request)).alias("recovery"),
            count_if(~is_accepted).alias("rejected_attempts"),
        )
    )
    first = col("first")
    recovery = col("recovery")
    changed_fields = concat_ws(
        ",", *(when(first[name] != recovery[name], name) for name in FIELDS)
    )
    return page_loads.where(col("rejected_attempts") > 0).select(
        "load_id",
        first.violations.alias("first_violations"),
        "rejected_attempts",
        recovery.request_id.alias("recovered_id"),
        seconds_between(first.ts, recovery.ts).alias("seconds_to_recover"),
        when(recovery.isNotNull(), changed_fields).alias("changed_fields"),
    )
