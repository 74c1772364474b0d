"""Narrow, deduplicated views of the raw tables, shared as inputs by many jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from formtide.functions.languages import resolve_page_language
from formtide.functions.responses import SUCCESS, decode_responses
from formtide.operators.catalog import get_latest_bundles, load_catalog, parse_bundles
from formtide.operators.services import extract_service_options
from formtide.operators.validation import (
    filter_accepted_records,
    validate_requests,
    sanitize_fields,
)
from formtide.sources.tables import (
    DELIVERY_RESPONSES,
    FORM_FIELDS,
    LOCALE_BUNDLES,
    PAGE_LOADS,
    QUOTE_REQUESTS,
)


def read_validated_requests(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Return the ID and ``columns`` of each distinct request, after sanitization and validation."""
    requests = validate_requests(sanitize_fields(QUOTE_REQUESTS.read(spark, data_dir)))
    return requests.select("request_id", *columns).distinct()


def read_accepted_requests(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Return the ID and ``columns`` of each distinct accepted request, after sanitization."""
    requests = filter_accepted_records(QUOTE_REQUESTS.read(spark, data_dir))
    return requests.select("request_id", *columns).distinct()


def read_delivery_outcomes(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Decode responses into one row per answered request: its ID, ``outcome`` and ``columns``."""
    responses = decode_responses(DELIVERY_RESPONSES.read(spark, data_dir))
    return responses.select("request_id", "outcome", *columns).distinct()


def read_delivered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID of each request that received a success response."""
    return (
        read_delivery_outcomes(spark, data_dir)
        .where(col("outcome") == SUCCESS)
        .select("request_id")
    )


def read_distinct_loads(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Return the ID and ``columns`` of each distinct page load."""
    return PAGE_LOADS.read(spark, data_dir).select("load_id", *columns).distinct()


def with_conversion(loads: DataFrame, data_dir: str) -> DataFrame:
    """Add ``converted``, true for loads with an accepted request. Expects one row per load."""
    accepted = filter_accepted_records(
        QUOTE_REQUESTS.read(loads.sparkSession, data_dir)
    )
    converted = accepted.select("load_id").distinct().withColumn("converted", lit(True))
    return loads.join(converted, "load_id", "left").fillna({"converted": False})


def read_parsed_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf entries of the latest translation bundle, one row per release and language."""
    return get_latest_bundles(parse_bundles(LOCALE_BUNDLES.read(spark, data_dir)))


def read_translation_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the translation catalog, with one row per release, language and dotted key."""
    return load_catalog(read_parsed_bundles(spark, data_dir))


def read_service_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options of the service field, with one row per release and option."""
    return extract_service_options(FORM_FIELDS.read(spark, data_dir))


def display_language() -> Column:
    """Return the resolved display language of a page load or request as ``lang``."""
    return resolve_page_language(col("stored_lang"), col("has_selector")).alias("lang")


def device_or_unknown() -> Column:
    """Return the ``device`` of a page load, replacing null with "unknown"."""
    return coalesce("device", lit("unknown")).alias("device")
