"""Publish the translation catalog, localize page loads, and report coverage and impact."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    sort_array,
    struct,
    substr,
    when,
)

from formtide.functions.languages import DEFAULT_LANGUAGE
from formtide.functions.text import is_blank
from formtide.operators.aggregates import first_per_key
from formtide.operators.catalog import (
    BUNDLE_KEY,
    OPTIONS_GROUP,
    get_latest_bundles,
    label_options,
    load_catalog,
    localize,
    parse_bundles,
)
from formtide.operators.interactions import is_kind
from formtide.plans.inputs import (
    read_distinct_loads,
    read_service_options,
    read_parsed_bundles,
    display_language,
    read_translation_catalog,
    with_conversion,
)
from formtide.sources.stores import VersionedTable
from formtide.sources.tables import LOCALE_BUNDLES, QUOTE_REQUESTS, UI_EVENTS
from formtide.workspace import cached, new_workspace_path

# Default labels for page_localization, mapping output column to catalog key.
PAGE_LABELS = {
    "title": "title",
    "hero_button": "heroButton",
    "quote_title": "quoteTitle",
    "contact_title": "contact.title",
    "submit_label": "formPlaceholders.submit",
}
CATALOG_SCHEMA = (
    "release_id bigint, lang string, label_key string, label_text string, pos int"
)


def catalog_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten nested translation bundles into a catalog table of dotted keys in source order.

    The catalog and the quarantine table of unparseable bundles are each overwritten atomically.
    """
    out_dir = out_dir or new_workspace_path(spark, "catalog")
    catalog = VersionedTable(spark, f"{out_dir}/catalog", CATALOG_SCHEMA)
    quarantine = VersionedTable(
        spark, f"{out_dir}/unreadable_bundles", LOCALE_BUNDLES.schema
    )
    with cached(parse_bundles(LOCALE_BUNDLES.read(spark, data_dir))) as bundles:
        quarantine.replace(bundles.where(col("leaves").isNull()))
        catalog.replace(load_catalog(get_latest_bundles(bundles)))
    return catalog.read()


def option_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each release's service options in every language by position, as the page does."""
    return label_options(
        read_service_options(spark, data_dir), read_parsed_bundles(spark, data_dir)
    )


def page_localization(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] = PAGE_LABELS
) -> DataFrame:
    """Resolve each page load's language and join its translated labels and service options.

    Loads in a language missing from their release are retained with ``supported`` set to false.
    """
    sorted_options = sort_array(collect_list(struct("pos", "label")))
    options_by_bundle = (
        option_labels(spark, data_dir)
        .groupBy(*BUNDLE_KEY)
        .agg(
            array_join(sorted_options["label"], "|", null_replacement="").alias(
                "service_options"
            )
        )
    )
    loads = read_distinct_loads(spark, data_dir, "release_id", display_language())
    return (
        localize(loads, read_translation_catalog(spark, data_dir), labels)
        .join(options_by_bundle, BUNDLE_KEY, "left")
        .select("load_id", "lang", "supported", *labels, "service_options")
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing, blank and untranslated labels per bundle, with affected page load counts.

    A bundle is expected to contain every key defined in any language of its release.
    """
    catalog = read_translation_catalog(spark, data_dir)
    text = col("label_text")
    is_source_lang = col("lang") == DEFAULT_LANGUAGE
    expected_labels = catalog.groupBy("release_id", "label_key").agg(
        F.max(when(is_source_lang, text)).alias("source_text")
    )
    problem = (
        when(text.isNull(), "missing")
        .when(is_blank(text), "blank")
        .when(~is_source_lang & (text == col("source_text")), "untranslated")
    )
    loads = read_distinct_loads(spark, data_dir, "release_id", display_language())
    return (
        LOCALE_BUNDLES.read(spark, data_dir)
        .select(*BUNDLE_KEY)
        .distinct()
        .join(expected_labels, "release_id")
        .join(catalog, [*BUNDLE_KEY, "label_key"], "left")
        .select(*BUNDLE_KEY, "label_key", problem.alias("problem"))
        .where(col("problem").isNotNull())
        .join(
            loads.groupBy(*BUNDLE_KEY).agg(count("*").alias("loads")),
            BUNDLE_KEY,
            "left",
        )
        .fillna({"loads": 0})
    )


def catalog_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels added, removed, reworded or moved between consecutive releases."""
    release_pairs = (
        LOCALE_BUNDLES.read(spark, data_dir)
        .select("release_id")
        .distinct()
        .withColumn(
            "previous_release", lag("release_id").over(Window.orderBy("release_id"))
        )
        .dropna()
    )
    catalog = read_translation_catalog(spark, data_dir)

    def build_diff_side(prefix: str, release_col: str) -> DataFrame:
        renames = {
            "release_id": release_col,
            "label_text": f"{prefix}_text",
            "pos": f"{prefix}_pos",
        }
        return catalog.withColumnsRenamed(renames).join(release_pairs, release_col)

    join_keys = [*BUNDLE_KEY, "label_key", "previous_release"]
    change_type = (
        when(col("old_text").isNull(), "added")
        .when(col("new_text").isNull(), "removed")
        .when(col("old_text") != col("new_text"), "reworded")
        .when(col("old_pos") != col("new_pos"), "moved")
    )
    return (
        build_diff_side("old", "previous_release")
        .join(build_diff_side("new", "release_id"), join_keys, "full")
        .withColumn("change_type", change_type)
        .where(col("change_type").isNotNull())
        .select(*join_keys, "change_type", "old_text", "new_text", "old_pos", "new_pos")
    )


def mislabeled_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests where the selected option displayed another service's label."""
    prefix = f"{OPTIONS_GROUP}."
    option_key = [*BUNDLE_KEY, "service"]
    options = option_labels(spark, data_dir).withColumnRenamed("code", "service")
    mislabeled_options = (
        first_per_key(options, option_key, ["pos"])
        .where(col("label_key").startswith(prefix) & (col("service") != ""))
        .withColumn("intended_service", substr("label_key", lit(len(prefix) + 1)))
        .where(col("intended_service") != col("service"))
        .select(*option_key, "intended_service", col("label").alias("shown_label"))
    )
    requests = QUOTE_REQUESTS.read(spark, data_dir).withColumn(
        "lang", display_language()
    )
    affected_requests = requests.join(mislabeled_options, option_key)
    return affected_requests.select(
        "request_id", *mislabeled_options.columns
    ).distinct()


def unsupported_language_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scrolling and conversion across supported and unsupported languages."""
    loads = read_distinct_loads(
        spark, data_dir, "user_id", "release_id", display_language()
    )
    localized_loads = localize(
        loads, read_translation_catalog(spark, data_dir), labels={}
    )
    scrolled_loads = (
        UI_EVENTS.read(spark, data_dir)
        .where(is_kind("scroll"))
        .select("load_id")
        .distinct()
    )
    return (
        with_conversion(localized_loads, data_dir)
        .join(scrolled_loads.withColumn("scrolled", lit(True)), "load_id", "left")
        .groupBy("lang", "supported")
        .agg(
            count("*").alias("loads"),
            count_distinct("user_id").alias("users"),
            count_if("scrolled").alias("scrolled_loads"),
            count_if("converted").alias("converted_loads"),
        )
        .withColumn("conversion", col("converted_loads") / col("loads"))
    )
