"""Reports on request delivery outcomes, based on recorded responses. No server is contacted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from formtide.functions.responses import (
    CONNECTION_ERROR,
    ERROR,
    SUCCESS,
    decode_responses,
)
from formtide.functions.text import null_to_empty
from formtide.functions.times import micros_between, seconds_between, to_utc_date
from formtide.operators.aggregates import (
    with_cumulative_weights,
    percentile,
    with_count_rank,
)
from formtide.operators.catalog import translate
from formtide.operators.timeline import Timeline, following, previous, running_total
from formtide.plans.inputs import (
    read_accepted_requests,
    read_validated_requests,
    read_delivery_outcomes,
    display_language,
    read_translation_catalog,
)
from formtide.sources.tables import DELIVERY_RESPONSES, QUOTE_REQUESTS, REQUEST_ORDER
from formtide.workspace import materialize


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode recorded server responses and classify each as success, error or connection error."""
    return read_delivery_outcomes(spark, data_dir, "reply").select(
        "request_id",
        "reply.parsed",
        col("reply.result").alias("result_text"),
        col("reply.error").alias("error_text"),
        "outcome",
    )


def submission_outcome_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's state and translated notice from its validation result and response.

    A rejected request is ``blocked`` and has no notice; one without a response is ``sending``.
    """
    accepted = col("accepted")
    state = when(accepted, coalesce("outcome", lit("sending"))).otherwise("blocked")
    states = (
        read_validated_requests(
            spark, data_dir, "release_id", display_language(), "accepted"
        )
        .join(read_delivery_outcomes(spark, data_dir), "request_id", "left")
        .withColumn("state", state)
    )
    notice_key = when(accepted, concat(lit("formMessages."), "state"))
    notices = translate(
        states, read_translation_catalog(spark, data_dir), notice_key, "notice"
    )
    form_cleared = (col("state") == SUCCESS).alias("form_cleared")
    return notices.select("request_id", "state", "lang", "notice", form_cleared)


def delivery_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily delivery outcome counts, with exact median and p95 response latency."""
    outcome = col("outcome")
    latency = micros_between("ts", "answered_at")
    conditions = {
        "sent": lit(True),
        "successes": outcome == SUCCESS,
        "errors": outcome == ERROR,
        "connection_errors": outcome == CONNECTION_ERROR,
        "unanswered": outcome.isNull(),
    }
    by_latency = (
        read_accepted_requests(spark, data_dir, "ts")
        .join(
            read_delivery_outcomes(spark, data_dir, col("ts").alias("answered_at")),
            "request_id",
            "left",
        )
        .groupBy(
            to_utc_date("ts").alias("request_day"),
            when(latency >= 0, latency).alias("micros"),
        )
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    histogram = Timeline.of(materialize(by_latency), ["request_day"], ["micros"])
    return (
        with_cumulative_weights(histogram, weight="sent")
        .groupBy("request_day")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            (F.sum("successes") / F.sum("sent")).alias("success_rate"),
            (percentile("micros", 50) / 1e6).alias("median_seconds"),
            (percentile("micros", 95) / 1e6).alias("p95_seconds"),
        )
    )


def server_error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed deliveries by status and error text with numbers masked, and rank by count."""
    status = coalesce(col("http_status").cast("string"), lit("none"))
    template = regexp_replace(null_to_empty(col("reply.error")), "[0-9]+", "#")
    causes = (
        read_delivery_outcomes(
            spark, data_dir, "ts", status.alias("status"), template.alias("template")
        )
        .where(col("outcome") != SUCCESS)
        .groupBy("outcome", "status", "template")
        .agg(
            count("*").alias("responses"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return with_count_rank(materialize(causes), "responses", "cause_rank")


def delivery_outages(
    spark: SparkSession, data_dir: str, min_failures: int = 3
) -> DataFrame:
    """Detect endpoint outages: runs of consecutive connection errors across all users.

    Responses are ordered globally and split into slices when there are too many for one task.
    """
    response_log = DELIVERY_RESPONSES.read(spark, data_dir)
    responses = decode_responses(response_log).select(
        *REQUEST_ORDER, (col("outcome") == CONNECTION_ERROR).alias("failed")
    )
    failed = col("failed")
    next_response = col("successor")
    failures = (
        Timeline.of_log(responses, [], REQUEST_ORDER, measured_on=response_log)
        .scan(
            run=running_total((~failed).cast("int")),
            successor=following(struct("ts", failed.alias("failed"))),
        )
        .where(failed)
        .to_frame()
    )
    failure_runs = failures.groupBy("run").agg(
        min_by("request_id", struct(*REQUEST_ORDER)).alias("first_request_id"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("last_failure_at"),
        count("*").alias("failures"),
        F.max(when(~next_response.failed, next_response.ts)).alias("recovered_at"),
    )
    return failure_runs.where(col("failures") >= min_failures).drop("run")


def manual_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed requests with their manual retries to find enquiries that were never delivered.

    A request is a retry if the previous request in its page load failed and had the same email.
    """
    requests = read_accepted_requests(
        spark, data_dir, "load_id", "ts", lower("email").alias("email")
    )
    with_outcomes = requests.join(
        read_delivery_outcomes(spark, data_dir), "request_id", "left"
    )
    attempts = with_outcomes.fillna({"outcome": "unanswered"})
    is_retry = (col("before.outcome") != SUCCESS) & (
        col("before.email") == col("email")
    )
    attempt = struct(*REQUEST_ORDER, "outcome")
    request_log = QUOTE_REQUESTS.read(spark, data_dir)
    chains = (
        Timeline.of(attempts, ["load_id"], REQUEST_ORDER, measured_on=request_log)
        .scan(before=previous(struct("email", "outcome")))
        .scan(chain=running_total(when(is_retry, 0).otherwise(1)))
        .to_frame()
        .groupBy("load_id", "chain")
        .agg(
            F.min(attempt).alias("first"),
            F.max(attempt).alias("last"),
            count("*").alias("attempts"),
        )
    )
    first, last = col("first"), col("last")
    return chains.where(first.outcome != SUCCESS).select(
        first.request_id.alias("first_request_id"),
        "load_id",
        "attempts",
        first.outcome.alias("first_outcome"),
        last.outcome.alias("last_outcome"),
        seconds_between(first.ts, last.ts).alias("seconds"),
        (last.outcome != SUCCESS).alias("lost"),
    )


def peak_requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak of concurrent in-flight requests, for endpoint capacity planning.

    Each request contributes +1 at its start and -1 at its response, so the in-flight count is a
    running sum and needs no self-join.
    """
    requests = QUOTE_REQUESTS.read(spark, data_dir).select("request_id", "ts")
    responses = DELIVERY_RESPONSES.read(spark, data_dir).select("request_id", "ts")
    is_start = col("edge") == 0
    by_timestamp = (
        requests.distinct()
        .join(responses.distinct().withColumnRenamed("ts", "answered_at"), "request_id")
        .where(col("answered_at") > col("ts"))
        .select(posexplode(array("ts", "answered_at")).alias("edge", "ts"))
        .groupBy("ts")
        .agg(count_if(is_start).alias("started"), count_if(~is_start).alias("answered"))
    )
    starts = (
        Timeline.of(
            by_timestamp, [], ["ts"], measured_on=requests.unionByName(responses)
        )
        .scan(in_flight=running_total(col("started") - col("answered")))
        .where(col("started") > 0)
        .to_frame()
    )
    return starts.groupBy(to_utc_date("ts").alias("request_day")).agg(
        F.sum("started").alias("started"),
        F.max("in_flight").alias("peak"),
        min_by("ts", struct(-col("in_flight"), "ts")).alias("peak_at"),
    )
