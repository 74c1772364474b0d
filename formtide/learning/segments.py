"""Segment visitors by their page interactions."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, log1p, when

from formtide.learning.models import save_model
from formtide.operators.interactions import is_kind, is_impression
from formtide.sources.tables import UI_EVENTS
from formtide.workspace import materialize, new_workspace_path

EVENT_KIND_BY_FEATURE = {
    "scrolls": "scroll",
    "navs": "nav",
    "drags": "down",
    "submits": "submit",
}
FEATURE_COLUMNS = (*EVENT_KIND_BY_FEATURE, "items_seen")


def visitor_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segments: int = 5,
    starts: int = 2,
) -> DataFrame:
    """Segment visitors with k-means, and save the model under ``<out_dir>/segment_model``.

    Many users have identical counts, so training uses distinct profiles weighted by user count.
    The best of ``starts`` runs is kept, since k-means can converge to a poor local optimum.
    """
    profiles = materialize(build_visitor_profiles(UI_EVENTS.read(spark, data_dir)))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    points = materialize(profiles.groupBy(*FEATURE_COLUMNS).count()).select(
        _build_feature_vector(), "count"
    )
    # Unlike the default solver, the row solver handles fewer points than clusters.
    k_means = KMeans(k=segments, weightCol="count", solver="row", tol=0.01)
    candidates = [k_means.setSeed(seed).fit(points) for seed in range(starts)]
    model = PipelineModel(
        [min(candidates, key=lambda candidate: candidate.summary.trainingCost)]
    )
    save_model(
        spark,
        model,
        f"{out_dir or new_workspace_path(spark, 'segments')}/segment_model",
    )
    return assign_segments(profiles, model)


def build_visitor_profiles(events: DataFrame) -> DataFrame:
    """Count each known user's scrolls, link clicks, drags, submits and distinct items seen."""
    is_counted = is_kind(*EVENT_KIND_BY_FEATURE.values())
    # A single distinct() deduplicates counted events by event id and impressions by item.
    interactions = events.where(col("user_id").isNotNull()).select(
        "user_id",
        when(is_counted, col("kind")).alias("kind"),
        when(is_counted, col("event_id")).alias("event_id"),
        when(is_impression(), col("item")).alias("item"),
    )
    counts = (
        count_if(is_kind(kind)).alias(name)
        for name, kind in EVENT_KIND_BY_FEATURE.items()
    )
    return (
        interactions.distinct()
        .groupBy("user_id")
        .agg(*counts, count("item").alias("items_seen"))
    )


def assign_segments(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``segment``, the saved model's nearest cluster, to each visitor profile."""
    predictions = model.transform(profiles.select("*", _build_feature_vector()))
    return predictions.select(*profiles.columns, col("prediction").alias("segment"))


def _build_feature_vector() -> Column:
    return array_to_vector(array(*(log1p(name) for name in FEATURE_COLUMNS))).alias(
        "features"
    )
