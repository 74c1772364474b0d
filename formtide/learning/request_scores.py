"""Train spam and lead-conversion classifiers on requests labelled by staff reviews.

Both jobs train on earlier requests and score a holdout set covering the last four weeks.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    exists,
    floor,
    get,
    least,
    length,
    lit,
    log2,
    lower,
    max_by,
    regexp_replace,
    size,
    struct,
    when,
)

from formtide.functions.contacts import (
    extract_email_domain,
    tokenize_name,
    normalize_phone,
)
from formtide.learning.models import load_model, save_model
from formtide.learning.training import fit_on_tokens, is_holdout, words
from formtide.operators.validation import (
    filter_accepted_records,
    validate_requests,
    has_warning,
    sanitize_fields,
)
from formtide.plans.inputs import display_language
from formtide.sources.tables import LEAD_REVIEWS, QUOTE_REQUESTS
from formtide.workspace import materialize, new_workspace_path

VERDICTS = ("won", "lost", "spam")


def spam_request_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score recent requests for spam, and save the model under ``<out_dir>/spam_model``."""
    requests = QUOTE_REQUESTS.read(spark, data_dir)
    reviews = LEAD_REVIEWS.read(spark, data_dir)
    model_dir = f"{out_dir or new_workspace_path(spark, 'spam')}/spam_model"
    scores = _train_and_score(
        requests, _build_labels(reviews, "spam"), is_holdout(requests), model_dir
    )
    return scores.withColumnRenamed("label", "is_spam")


def lead_win_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict win probabilities for recent accepted requests, and save ``<out_dir>/win_model``."""
    requests = QUOTE_REQUESTS.read(spark, data_dir)
    reviews = LEAD_REVIEWS.read(spark, data_dir)
    model_dir = f"{out_dir or new_workspace_path(spark, 'wins')}/win_model"
    accepted = filter_accepted_records(requests)
    scores = _train_and_score(
        accepted, _build_labels(reviews, "won"), is_holdout(requests), model_dir
    )
    return scores.withColumnRenamed("label", "won")


def score_requests(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Compute a ``score`` for raw batch or streaming requests with a saved spam or win model."""
    return model.transform(tokenize_requests(requests)).select(
        "request_id", _extract_score()
    )


def tokenize_requests(requests: DataFrame) -> DataFrame:
    """Build each raw request's tokens from its message words and categorical features."""
    email = lower("email")
    message = col("message")
    name_tokens = tokenize_name(col("name"))
    domain = extract_email_domain(col("email"))
    features = {
        "service": col("service"),
        "lang": display_language(),
        "violations": col("violations"),
        "warned": has_warning(),
        "domain": domain,
        "address_has_name": email.contains(get(name_tokens, 0)),
        "domain_has_name": exists(name_tokens, lambda token: domain.contains(token)),
        "domain_shape": regexp_replace(domain, "[a-z0-9]+", "x"),
        "has_phone": normalize_phone(col("phone")).isNotNull(),
        "name_words": least(size(name_tokens), lit(3)),
        "message_size": floor(log2(length(message) + 1)),
        "has_link": message.rlike(r"(?i)https?://|www\."),
    }
    tags = (
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    )
    tokens = concat(words(message), array(*tags))
    validated = validate_requests(sanitize_fields(requests))
    return validated.select("request_id", "ts", tokens.alias("tokens"))


def _build_labels(reviews: DataFrame, positive_verdict: str) -> DataFrame:
    """Label each request from its latest review. An unknown verdict gives a null label."""
    label = when(col("verdict").isin(*VERDICTS), col("verdict") == positive_verdict)
    latest_label = max_by(label, struct("reviewed_at", "review_id"))
    return reviews.groupBy("request_id").agg(latest_label.alias("label"))


def _train_and_score(
    requests: DataFrame, labels: DataFrame, in_holdout: Column, model_dir: str
) -> DataFrame:
    examples = materialize(
        tokenize_requests(requests).distinct().join(labels, "request_id", "left")
    )
    training = examples.where(~in_holdout & col("label").isNotNull())
    classifier = LogisticRegression(
        regParam=0.003, standardization=False, maxIter=20, tol=1e-4
    )
    model = fit_on_tokens(
        training.withColumn("label", col("label").cast("int")), classifier, 2
    )
    save_model(requests.sparkSession, model, model_dir)
    # The fitted model references the session through its summary, so it may not be serializable.
    reloaded = load_model(requests.sparkSession, model_dir)
    return reloaded.transform(examples.where(in_holdout)).select(
        "request_id", "label", _extract_score()
    )


def _extract_score() -> Column:
    return vector_to_array(col("probability"))[1].alias("score")
