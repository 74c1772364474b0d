"""Extract each release's services from its form options and page cards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
)


def extract_service_options(form_fields: DataFrame) -> DataFrame:
    """Return each release's service options as ``pos``, ``code`` and ``label``.

    Position 0 is the placeholder. If a release declares the field more than once, the declaration
    with the highest ``field_id`` is used.
    """
    return (
        form_fields.where(col("field_name") == "service")
        .groupBy("release_id")
        .agg(max_by("choices", "field_id").alias("choices"))
        .select("release_id", posexplode("choices").alias("pos", "choice"))
        .select("release_id", "pos", "choice.code", "choice.label")
    )


def match_cards_to_services(cards: DataFrame, options: DataFrame) -> DataFrame:
    """Left-join cards to options by release and position, adding the ``service`` code."""
    service_codes = options.select("release_id", "pos", col("code").alias("service"))
    return cards.join(service_codes, ["release_id", "pos"], "left")


def explode_card_features(cards: DataFrame, options: DataFrame) -> DataFrame:
    """Return one row per card feature, numbered from 1. A card with no features gets number 0."""
    exploded = match_cards_to_services(cards, options).select(
        "*", posexplode_outer("features").alias("place", "feature")
    )
    feature_no = coalesce(col("place") + 1, lit(0)).alias("feature_no")
    return exploded.select(
        "release_id", "pos", feature_no, "service", "title", "feature"
    )


def split_by_domain(
    rows: DataFrame, domain: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that match ``domain``, with its columns added, and the unmatched rows.

    ``domain`` must be unique on the join keys in ``on``. Rows with a null join key are unmatched.
    """
    return rows.join(domain, list(on)), rows.join(domain, list(on), "left_anti")
