"""Shared classifier helpers: a time-based holdout split, tokenization and smoothed training."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    timestamp_seconds,
    unix_date,
)

from formtide.functions.text import null_to_empty
from formtide.functions.times import to_utc_date

HOLDOUT_DAYS = 28
N_HASHED_FEATURES = 1 << 14

_SECONDS_PER_DAY = 86_400


def is_holdout(requests: DataFrame, days: int = HOLDOUT_DAYS) -> Column:
    """Return a predicate for whether ``ts`` is in the last ``days`` UTC days of ``requests``."""
    last_day = requests.agg(unix_date(to_utc_date(F.max("ts")))).first()[0] or 0
    return col("ts") >= timestamp_seconds(lit((last_day - days + 1) * _SECONDS_PER_DAY))


def words(text: Column) -> Column:
    """Tokenize the full text, in any script, into lowercase words, masking each digit as 0."""
    masked = regexp_replace(lower(null_to_empty(text)), "[0-9]", "0")
    return regexp_extract_all(masked, lit(r"[\p{L}\p{M}]+|0+"), 0)


def fit_on_tokens(
    examples: DataFrame, classifier: ProbabilisticClassifier, classes: int
) -> PipelineModel:
    """Fit a classifier on binary hashed ``tokens`` features and a zero-based ``label``.

    Class counts are smoothed by adding one featureless example per class. The model therefore sees
    every class, and a site with no labels yet gets uniform probabilities instead of an error.
    """
    prior = examples.sparkSession.range(classes, numPartitions=1).select(
        array().cast("array<string>").alias("tokens"), col("id").alias("label")
    )
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=N_HASHED_FEATURES,
        binary=True,
    )
    smoothed = examples.select("tokens", "label").unionByName(prior)
    return Pipeline(stages=[hashing_tf, classifier]).fit(smoothed)
