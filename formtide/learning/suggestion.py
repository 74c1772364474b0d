"""Predict the service from the message text, for requests whose service is missing or wrong."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit, when

from formtide.form import SERVICES
from formtide.learning.models import save_model
from formtide.learning.training import fit_on_tokens, is_holdout, words
from formtide.sources.tables import QUOTE_REQUESTS
from formtide.workspace import new_workspace_path


def service_suggestion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on earlier messages and suggest a service for each recent one.

    The model is saved under ``<out_dir>/service_model``.
    """
    requests = QUOTE_REQUESTS.read(spark, data_dir)
    in_holdout = is_holdout(requests)
    chosen_service = when(col("service").isin(*SERVICES), col("service"))
    messages = (
        requests.where(col("message") != "")
        .select("request_id", "ts", "message", chosen_service.alias("chosen_service"))
        .distinct()
    )
    training = messages.where(~in_holdout & col("chosen_service").isNotNull()).select(
        words(col("message")).alias("tokens"),
        (array_position(lit(list(SERVICES)), col("chosen_service")) - 1).alias("label"),
    )
    # Complement naive Bayes ignores the class priors, which shift with the season.
    classifier = NaiveBayes(modelType="complement", smoothing=0.1)
    model = fit_on_tokens(training, classifier, classes=len(SERVICES))
    save_model(
        spark,
        model,
        f"{out_dir or new_workspace_path(spark, 'suggestion')}/service_model",
    )
    suggestions = suggest_services(messages.where(in_holdout), model)
    return suggestions.select("request_id", "chosen_service", "suggested_service")


def suggest_services(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``suggested_service``, predicted from ``message`` alone."""
    predictions = model.transform(requests.withColumn("tokens", words(col("message"))))
    service = get(lit(list(SERVICES)), col("prediction").cast("int"))
    return predictions.select(*requests.columns, service.alias("suggested_service"))
