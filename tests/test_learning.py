"""Test the ML jobs for holdout accuracy, data leakage and reuse of saved models."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from formtide.definitions import build_definition_sql
from formtide.learning.forecast import service_demand_forecast
from formtide.learning.models import load_model
from formtide.learning.request_scores import (
    lead_win_scores,
    score_requests,
    spam_request_scores,
)
from formtide.learning.segments import (
    FEATURE_COLUMNS,
    assign_segments,
    build_visitor_profiles,
    visitor_segments,
)
from formtide.learning.suggestion import service_suggestion, suggest_services
from formtide.sources.tables import QUOTE_REQUESTS, UI_EVENTS
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    make_df,
    query_site,
    make_request,
    to_sorted_tuples,
    write_site,
)

SECONDS_PER_DAY = 86_400

# Synthetic spam and legitimate messages.
JUNK = "Cheap followers https://junk.invalid"
ENQUIRY = "Please quote for the stairs"


@pytest.fixture
def large_site(sample_data):
    return str(sample_data / "sf0.1")


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_reviews(*verdicts):
    return [
        {
            "review_id": review_id,
            "request_id": request_id,
            "reviewed_at": at(0),
            "verdict": verdict,
        }
        for review_id, (request_id, verdict) in enumerate(verdicts)
    ]


def test_spam_scores_meet_auc_threshold(spark, large_site):
    scores_pdf = (
        spam_request_scores(spark, large_site).toArrow().drop_null().to_pandas()
    )
    assert area_under_roc(scores_pdf.is_spam, scores_pdf.score) >= 0.95


def test_win_scores_meet_auc_threshold_and_are_calibrated(spark, large_site):
    scores_pdf = lead_win_scores(spark, large_site).toArrow().drop_null().to_pandas()
    assert area_under_roc(scores_pdf.won, scores_pdf.score) >= 0.78
    assert scores_pdf.score.mean() == pytest.approx(scores_pdf.won.mean(), abs=0.05)


def test_holdout_verdicts_set_labels_without_affecting_scores(spark, tmp_path):
    train_rows = [
        make_request(n, SECONDS_PER_DAY - 1, message=[JUNK, ENQUIRY][n % 2])
        for n in range(10)
    ]
    holdout_rows = [
        make_request(10, SECONDS_PER_DAY, message=JUNK),
        make_request(11, 28 * SECONDS_PER_DAY, message=ENQUIRY),
    ]
    holdout_rows.append(
        make_request(
            12, 28 * SECONDS_PER_DAY, name=None, email=None, service=None, message=None
        )
    )
    train_verdicts = [(n, ["spam", "won"][n % 2]) for n in range(10)]
    results = []
    for name, holdout_verdicts in [
        ("one", [(10, "won"), (10, "spam")]),
        ("two", [(10, "lost"), (11, "?")]),
    ]:
        tables = {
            "quote_requests": train_rows + holdout_rows * 2,
            "lead_reviews": make_reviews(*train_verdicts, *holdout_verdicts),
        }
        site = write_site(tmp_path / name, **tables)
        results.append(
            to_sorted_tuples(spam_request_scores(spark, site, str(tmp_path)))
        )
    (ids, labels, scores), (_, other_labels, other_scores) = (
        zip(*rows) for rows in results
    )
    assert (ids, labels, other_labels) == (
        (10, 11, 12),
        (True, None, None),
        (False, None, None),
    )
    assert scores == pytest.approx(other_scores) and scores[0] > 0.5 > scores[1]

    saved_model = load_model(spark, str(tmp_path / "spam_model"))
    rescored_df = score_requests(
        make_df(spark, QUOTE_REQUESTS, holdout_rows), saved_model
    )
    assert_same_rows(to_sorted_tuples(rescored_df), list(zip(ids, other_scores)))


def test_scoring_works_in_a_session_that_observes_metrics(spark, tmp_path):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    site = write_site(tmp_path, quote_requests=[make_request(1)])
    assert_same_rows(to_sorted_tuples(lead_win_scores(session, site)), [(1, None, 0.5)])


def test_suggestions_meet_accuracy_threshold(spark, large_site):
    suggestions_pdf = (
        service_suggestion(spark, large_site).toArrow().drop_null().to_pandas()
    )
    assert (
        suggestions_pdf.suggested_service == suggestions_pdf.chosen_service
    ).mean() >= 0.7


def test_suggestions_depend_only_on_message_and_training_data(spark, tmp_path):
    train_rows = [
        make_request(1, message="snow", service="nieve"),
        make_request(2, message="tiles"),
    ]
    holdout_rows = [
        make_request(n, 40 * SECONDS_PER_DAY, message="SNOW!", service="oficinas")
        for n in range(3, 9)
    ]
    holdout_rows += [
        make_request(9, 40 * SECONDS_PER_DAY, message="tiles", service="?"),
        make_request(10, 40 * SECONDS_PER_DAY, message=None),
    ]
    site = write_site(tmp_path / "site", quote_requests=train_rows + holdout_rows * 2)
    assert to_sorted_tuples(service_suggestion(spark, site, str(tmp_path))) == [
        *((n, "oficinas", "nieve") for n in range(3, 9)),
        (9, None, "pisos"),
    ]
    saved_model = load_model(spark, str(tmp_path / "service_model"))
    unseen_df = spark.createDataFrame([("deep snow",)], "message string")
    assert to_sorted_tuples(suggest_services(unseen_df, saved_model)) == [
        ("deep snow", "nieve")
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, large_site):
    trend = query_site(large_site, build_definition_sql("service_demand_trend"))
    demand = {row[:2]: row[2] for row in to_sorted_tuples(trend)}
    rows = to_sorted_tuples(service_demand_forecast(spark, large_site))
    assert len(rows) == 14 * 6
    forecast_error = naive_error = 0
    for day, service, actual, forecast in rows:
        assert actual == demand[day, service] and forecast >= 0
        lag_weeks = (day - rows[0][0]).days // 7 + 1
        naive_error += abs(actual - demand[day - timedelta(weeks=lag_weeks), service])
        forecast_error += abs(actual - forecast)
    assert forecast_error < naive_error


@pytest.mark.parametrize(
    ("days_of_history", "expected"), [(21, 2.0), (1, 2.0), (0, 0.0)]
)
def test_holdout_spike_does_not_leak_into_forecast(
    spark, tmp_path, days_of_history, expected
):
    days = [*range(-days_of_history, 0)] * 2 + [*range(14)] * 9
    rows = [
        make_request(request_id, day * SECONDS_PER_DAY)
        for request_id, day in enumerate(days)
    ]
    forecast_df = service_demand_forecast(
        spark, write_site(tmp_path, quote_requests=rows * 2)
    )
    for _, service, actual, forecast in to_sorted_tuples(forecast_df):
        assert (actual, forecast) == pytest.approx(
            (9, expected) if service == "pisos" else (0, 0)
        )


def test_forecast_covers_full_horizon_with_short_history(spark, tmp_path):
    rows = to_sorted_tuples(
        service_demand_forecast(
            spark, write_site(tmp_path, quote_requests=[make_request(1)])
        )
    )
    assert len(rows) == 14 * 6 and sum(row[2] for row in rows) == 1


def test_segments_explain_most_of_the_variance(spark, large_site):
    users_pdf = visitor_segments(spark, large_site).toArrow().to_pandas()
    features = np.log1p(users_pdf[list(FEATURE_COLUMNS)])
    within_cluster_sse = (
        ((features - features.groupby(users_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(users_pdf.segment) == set(range(5))
    assert (
        within_cluster_sse
        <= 0.35 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_identical_profiles_share_segment_and_saved_model_reproduces_assignments(
    spark, tmp_path
):
    kinds_by_user = {
        1: ["scroll"] * 9,
        2: ["scroll"] * 9,
        3: ["intersect"] * 2 + ["nav", "down"],
        4: ["up"],
    }
    actions = [
        (user, kind) for user in kinds_by_user for kind in kinds_by_user[user]
    ] + [(None, "submit")]
    rows = [
        make_event(n, 0, kind, user_id=u, item="a", visible=True)
        for n, (u, kind) in enumerate(actions)
    ]
    site = write_site(tmp_path / "site", ui_events=rows * 2)
    segment_rows = to_sorted_tuples(visitor_segments(spark, site, str(tmp_path)))
    assert [row[:-1] for row in segment_rows] == [
        (1, 9, 0, 0, 0, 0),
        (2, 9, 0, 0, 0, 0),
        (3, 0, 1, 1, 0, 1),
        (4, 0, 0, 0, 0, 0),
    ]
    assert segment_rows[0][-1] == segment_rows[1][-1] != segment_rows[2][-1]
    saved_model = load_model(spark, str(tmp_path / "segment_model"))
    assert (
        to_sorted_tuples(
            assign_segments(
                build_visitor_profiles(make_df(spark, UI_EVENTS, rows)), saved_model
            )
        )
        == segment_rows
    )


def test_load_model_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
