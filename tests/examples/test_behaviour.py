"""Edge case tests for interaction and user journey reports, with hand-computed results."""

from tests.examples.rows import (
    DAY,
    ONE_MICROSECOND,
    make_service_card,
    day,
    make_field_event,
    load,
    reply,
    make_service_field,
    make_intersect_event,
)
from tests.support import at, make_event, make_request

# In page load 1, input events correct the email, then the name and phone are left invalid.
FIELD_EVENT_ROWS = [
    make_field_event(1, "blur", "email", ""),
    make_field_event(2, "input", "email", "a"),
    make_field_event(5, "input", "email", "a@b.co"),
    make_field_event(6, "blur", "name", " "),
    make_field_event(7, "blur", "phone", "12"),
    make_field_event(8, "input", "message", "Hola"),
    make_field_event(9, "blur", "name", None, load_id=2),
]


def test_validating_field_hides_previous_field_error(expect):
    expected = [("name", "required", 2, 1, 0.5), ("phone", "phone", 1, 0, 0.0)]
    expect("hidden_error_messages", expected, field_events=FIELD_EVENT_ROWS)


def test_error_code_change_does_not_start_new_error_interval(expect):
    expected = [
        ("email", "required", 1, 1, 1, 4.0),
        ("name", "required", 2, 0, 0, None),
        ("phone", "phone", 1, 0, 0, None),
    ]
    expect("field_error_spells", expected, field_events=FIELD_EVENT_ROWS)


def test_rejected_request_does_not_count_as_abandonment(expect):
    expected = [("message", "name,phone", 1, 1, 1.0), ("name", "name", 1, 0, 0.0)]
    requests = [make_request(1, load_id=2, name="")]
    expect(
        "form_abandonment",
        expected,
        field_events=FIELD_EVENT_ROWS,
        quote_requests=requests,
    )


def test_send_lock_ends_at_first_settle_event(expect):
    kinds = ["submit", "submit", "submit", "settle", "settle", "submit"]
    events = [make_event(n, n / 2, kind) for n, kind in enumerate(kinds)]
    expected = [(1, 0, at(0), 1.5, 2), (1, 5, at(2.5), None, 0)]
    expect("send_lock_durations", expected, ui_events=events)


def test_dwell_time_ignores_redundant_visibility_events(expect):
    states = [
        (0, False),
        (1, True),
        (2, True),
        (4, False),
        (5, False),
        (6, True),
        (7.5, False),
    ]
    events = [
        make_intersect_event(n, second, "offer-1", visible)
        for n, (second, visible) in enumerate(states)
    ]
    events += [
        make_intersect_event(8, 0, "offer-1", load_id=2),
        make_intersect_event(9, 0, "offer-2"),
    ]
    expected = [("offer-1", 2, 3, 1, 4.5, 1.5), ("offer-2", 1, 1, 1, 0.0, None)]
    expect("item_dwell_time", expected, ui_events=events)


def test_scroll_depth_threshold_is_inclusive(expect):
    depths = [(1, 500), (2, 499.5), (2, float("inf")), (3, -20), (9, 800)]
    expected_reached = [("unknown", 0, 4, 4, 1.0), ("unknown", 500, 4, 1, 0.25)]
    expect(
        "scroll_depth_reach",
        expected_reached
        + [("unknown", depth, 4, 0, 0.0) for depth in range(1000, 10_001, 500)],
        page_loads=[load(n) for n in range(1, 5)],
        ui_events=[
            make_event(n, 0, "scroll", load_id=load_id, y=y)
            for n, (load_id, y) in enumerate(depths)
        ],
    )


def test_page_load_summary_aggregates_all_activity(expect):
    events = [
        make_event(n, n, "scroll", y=y) for n, y in enumerate([200, 300, 300, 250])
    ]
    kinds = [
        "move",
        "down",
        "move",
        "up",
        "move",
        "submit",
        "submit",
        "settle",
        "submit",
    ]
    events += [make_event(n, n, kind, x=n, base=0) for n, kind in enumerate(kinds, 10)]
    events += [
        make_intersect_event(20, 0, "a"),
        make_intersect_event(21, 1, "a"),
        make_intersect_event(22, 2, "b", visible=False),
    ]
    expect(
        "page_load_summary",
        [(1, day(0), 300.0, 1, 1, 1, 2, 1, 2, 2, 1), (3, day(1), None, *[0] * 8)],
        page_loads=[load(1), load(3, DAY)],
        ui_events=events,
        field_events=FIELD_EVENT_ROWS,
        quote_requests=[make_request(1), make_request(2, name="")],
    )


def test_funnel_stages_must_occur_in_order(expect):
    # (field event, request) times in seconds per page load; each has an impression at second 5.
    times = [(4, 9), (6, 5), (5, 5), (5, 5), (5, 5)]
    items = ["service-1"] * 5 + ["offer-1"]
    expect(
        "quote_funnel",
        [("unknown", "es", 6, 5, 4, 3, 2, 1)],
        page_loads=[load(n) for n in range(6)],
        ui_events=[
            make_intersect_event(n, 5, item, load_id=n) for n, item in enumerate(items)
        ],
        field_events=[
            make_event(n, second, "focus", load_id=n)
            for n, (second, _) in enumerate(times)
        ],
        quote_requests=[
            make_request(n, second, load_id=n, name="" if n == 2 else "Ana")
            for n, (_, second) in enumerate(times)
        ],
        delivery_responses=[reply(n) for n in (0, 1, 2, 4)],
    )


def test_request_at_impression_timestamp_counts_as_post_exposure(expect):
    expect(
        "card_exposure_conversion",
        [("pisos", 3, 2, 1, 2, 0.5), ("nieve", 3, 0, 0, 0, None)],
        page_loads=[load(n) for n in range(3)],
        form_fields=[make_service_field("pisos", "nieve")],
        service_cards=[
            make_service_card(1),
            make_service_card(2),
            make_service_card(3),
        ],
        ui_events=[
            make_intersect_event(n, 5 + n * ONE_MICROSECOND, "service-1", load_id=n)
            for n in range(2)
        ],
        quote_requests=[make_request(n, 5, load_id=n) for n in range(3)],
    )


def test_navigation_paths_end_in_request_or_exit(expect):
    clicks = [(1, "#a"), (1, "#a"), (1, "#a"), (1, None), (2, "#a")]
    expected = [
        ("(start)", "#a", 2, 2, 1.0),
        ("#a", "#a", 2, 1, 0.5),
        ("#a", "(request)", 1, 1, 0.25),
        ("#a", "(exit)", 1, 1, 0.25),
    ]
    events = [
        make_event(n, 9, "nav", load_id=load_id, item=item)
        for n, (load_id, item) in enumerate(clicks)
    ]
    expect(
        "navigation_transitions",
        expected,
        ui_events=events,
        quote_requests=[make_request(1)],
    )


def test_cohorts_include_inactive_weeks_and_cumulative_conversions(expect):
    visits = [
        (1, 0),
        (1, 1),
        (2, 7 * DAY - ONE_MICROSECOND),
        (2, 14 * DAY),
        (None, 21 * DAY),
    ]
    expect(
        "retention_cohorts",
        [
            (day(0), 0, 2, 2, 1.0, 1),
            (day(0), 1, 2, 0, 0.0, 1),
            (day(0), 2, 2, 1, 0.5, 2),
        ],
        page_loads=[
            load(n, second, user_id=user) for n, (user, second) in enumerate(visits)
        ],
        quote_requests=[make_request(1, load_id=1), make_request(2, load_id=3)],
    )


def test_thirty_day_attribution_window_is_inclusive(expect):
    touchpoints = [
        (0, "http://old.example"),
        (1, "HTTPS://A.example:8/x"),
        (9, "http:///"),
        (9, None),
    ]
    touchpoints += [
        (30 * DAY + 1, "http://b.example?q"),
        (30 * DAY + 2, "http://late.example"),
    ]
    expected_credits = [
        ("a.example", 1, 0, 0.25),
        ("(direct)", 0, 0, 0.5),
        ("b.example", 0, 1, 0.25),
    ]
    expect(
        "referrer_attribution",
        [*expected_credits, ("(none)", 1, 1, 1.0)],
        page_loads=[
            load(n, second, referrer=url) for n, (second, url) in enumerate(touchpoints)
        ],
        quote_requests=[
            make_request(1, 30 * DAY + 1),
            make_request(2, 9, user_id=None),
        ],
    )
