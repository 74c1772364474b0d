"""Edge case tests for delivery reports, with hand-computed results."""

from tests.examples.rows import (
    DAY,
    ERROR,
    HOUR,
    NO_CONNECTION_RESPONSE,
    SUCCESS_RESPONSE,
    make_locale_bundles,
    day,
    reply,
)
from tests.support import at, make_request


def test_outcome_message_requires_translation_in_sender_language(expect):
    overrides = [{}, {"stored_lang": "en"}, {}, {"name": ""}]
    messages = {
        "success": "Gracias",
        "error": "Error",
        "sending": "Enviando",
        "blocked": "No",
    }
    expected = [
        (0, "success", "es", "Gracias", True),
        (1, "error", "en", None, False),
        (2, "sending", "es", "Enviando", False),
        (3, "blocked", "es", None, False),
    ]
    expect(
        "submission_outcome_messages",
        expected,
        quote_requests=[
            make_request(n, release_id=1, **override)
            for n, override in enumerate(overrides)
        ],
        delivery_responses=[reply(0), reply(1, 0, ERROR), reply(3), reply(9)],
        locale_bundles=make_locale_bundles((1, "es", {"formMessages": messages})),
    )


def test_negative_latencies_are_counted_but_excluded_from_latency_stats(expect):
    responses = [
        reply(0, 10),
        reply(1, 11.5, ERROR),
        reply(2, 13, NO_CONNECTION_RESPONSE),
        reply(3, 20),
    ]
    expected = [
        (day(0), 5, 3, 1, 1, 0, 0.6, 1.5, 10.0),
        (day(1), 1, 0, 0, 0, 1, 0.0, None, None),
    ]
    expect(
        "delivery_health_daily",
        expected,
        quote_requests=[
            *(make_request(n, 10) for n in range(5)),
            make_request(5, DAY),
            make_request(6, name=""),
        ],
        delivery_responses=[*responses, reply(4, 9), reply(6)],
    )


def test_tied_errors_share_rank_and_skip_next_rank(expect):
    responses = [
        reply(1, 1, body='{"error": "row 7 of 20"}'),
        reply(2, 2, body='{"error": "row 1234 of 5"}'),
        *(reply(n, n, NO_CONNECTION_RESPONSE) for n in (3, 4)),
        reply(5, 5, http_status=500),
        reply(6, 6),
    ]
    expected = [
        ("error", "200", "row # of #", 2, at(1), at(2), 1),
        ("connectionError", "none", "", 2, at(3), at(4), 1),
        ("connectionError", "500", "", 1, at(5), at(5), 3),
    ]
    expect("server_error_ranking", expected, delivery_responses=responses)


def test_outage_requires_three_consecutive_connection_failures(expect):
    response_by_code = {"x": NO_CONNECTION_RESPONSE, "e": ERROR, "s": SUCCESS_RESPONSE}
    responses = [
        reply(n, n // 2, response_by_code[code]) for n, code in enumerate("xxexxxsxxxx")
    ]
    expected = [(3, at(1), at(2), 3, at(3)), (7, at(3), at(5), 4, None)]
    expect("delivery_outages", expected, delivery_responses=responses)


def test_retry_chain_ends_on_success_or_email_change(expect):
    emails = [f"{name}@example.com" for name in ("ana", "ANA", "ana", "ana", "eva")]
    expected = [
        (0, 1, 3, "error", "success", 3.0, False),
        (3, 1, 1, "error", "error", 0.0, True),
    ]
    expect(
        "manual_retry_chains",
        expected,
        quote_requests=[
            make_request(n, 1.5 * n, email=email) for n, email in enumerate(emails)
        ],
        delivery_responses=[reply(0, 0, ERROR), reply(2), reply(3, 0, ERROR), reply(4)],
    )


def test_in_flight_interval_excludes_response_timestamp(expect):
    intervals = [
        (0, 5),
        (5, 9),
        (DAY - 1, DAY + 5),
        (DAY + 1, DAY + 2),
        (DAY + 2, DAY + 3),
        (7, 7),
    ]
    expect(
        "peak_requests_in_flight",
        [(day(0), 3, 1, at(0)), (day(1), 2, 2, at(DAY + 1))],
        quote_requests=[
            make_request(n, start, name="") for n, (start, _) in enumerate(intervals)
        ],
        delivery_responses=[reply(n, end) for n, (_, end) in enumerate(intervals)],
    )


def test_failure_rate_of_exactly_half_does_not_trigger_alert(expect):
    outcomes = [
        SUCCESS_RESPONSE,
        SUCCESS_RESPONSE,
        ERROR,
        ERROR,
        NO_CONNECTION_RESPONSE,
    ]
    responses = [reply(n, 5 * HOUR, outcome) for n, outcome in enumerate(outcomes)]
    responses += [
        reply(5, 6 * HOUR),
        reply(6, 6 * HOUR, ERROR, received_at=at(7 * HOUR)),
    ]
    expected = [
        (at(0), 5, 2, 1, 0.6, True),
        *((at(hour * HOUR), 6, 2, 1, 0.5, False) for hour in range(1, 6)),
        (at(6 * HOUR), 1, 0, 0, 0.0, False),
    ]
    expect("stream_outcome_alerts", expected, delivery_responses=responses)
