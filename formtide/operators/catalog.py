"""Translation catalogs and lookups that add translated text to DataFrames.

A catalog grows with releases, not with traffic. Joins to it use no broadcast hint: Spark
broadcasts it while it is under the size threshold, and otherwise shuffles with skew handling.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline_outer,
    lit,
    size,
    try_element_at,
    udf,
    when,
)

from formtide.functions.bundles import LEAVES_SCHEMA, string_leaves
from formtide.operators.aggregates import last_per_key

BUNDLE_KEY = ["release_id", "lang"]

# Bundle keys for the service dropdown's placeholder and option labels.
PLACEHOLDER_KEY = "formPlaceholders.selectService"
OPTIONS_GROUP = "serviceOptions"


def parse_bundles(bundles: DataFrame) -> DataFrame:
    """Parse each bundle into a ``leaves`` column, which is null if parsing fails."""
    leaves = udf(string_leaves, LEAVES_SCHEMA, useArrow=True)("bundle")
    # The generator blocks predicate pushdown, so downstream filters can't re-evaluate the UDF.
    return bundles.select("*", explode(array(leaves)).alias("leaves"))


def get_latest_bundles(parsed_bundles: DataFrame) -> DataFrame:
    """Return the successfully parsed bundle with the highest ID for each release and language."""
    valid_bundles = parsed_bundles.where(col("leaves").isNotNull()).drop("bundle")
    return last_per_key(valid_bundles, BUNDLE_KEY, ["bundle_id"])


def load_catalog(parsed_bundles: DataFrame) -> DataFrame:
    """Flatten parsed bundles to one row per dotted key, with its position in its group."""
    leaves = parsed_bundles.select(*BUNDLE_KEY, inline_outer("leaves"))
    return leaves.where(~col("shadowed")).select(
        *BUNDLE_KEY, "label_key", "label_text", "pos"
    )


def localize(df: DataFrame, catalog: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Add a column per entry of ``labels``, containing that key's text in the row's language.

    ``supported`` indicates whether the catalog contains the row's release and language. Missing
    translations are null, with no fallback language. All input rows are preserved.
    """
    label_columns = (
        F.max(when(col("label_key") == key, col("label_text"))).alias(column)
        for column, key in labels.items()
    )
    per_bundle = catalog.groupBy(*BUNDLE_KEY).agg(
        lit(True).alias("supported"), *label_columns
    )
    return df.join(per_bundle, BUNDLE_KEY, "left").fillna({"supported": False})


def translate(
    df: DataFrame, catalog: DataFrame, key: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the translation of each row's ``key``, or null if there is none."""
    translations = catalog.select(
        *BUNDLE_KEY, col("label_key").alias("_key"), col("label_text").alias(output_col)
    )
    return (
        df.withColumn("_key", key)
        .join(translations, [*BUNDLE_KEY, "_key"], "left")
        .drop("_key")
    )


def label_options(options: DataFrame, parsed_bundles: DataFrame) -> DataFrame:
    """Label dropdown options in every language of their release, matching by position, not code.

    Option 0 gets the placeholder and option n the nth text of the options group. An option without
    a translation keeps its original label and has a null ``label_key``.
    """
    placeholders = F.filter("leaves", lambda leaf: leaf.label_key == PLACEHOLDER_KEY)
    texts_by_position = concat(
        array(try_element_at(placeholders, lit(-1))),
        F.filter("leaves", lambda leaf: leaf.parent == OPTIONS_GROUP),
    )
    bundle_texts = parsed_bundles.where(size("leaves") > 0).select(
        *BUNDLE_KEY, texts_by_position.alias("texts")
    )
    translation = get("texts", col("pos"))
    return options.join(bundle_texts, "release_id").select(
        *BUNDLE_KEY,
        "pos",
        "code",
        coalesce(translation.label_text, "label").alias("label"),
        translation.label_key.alias("label_key"),
    )
