"""Edge case tests for validation and data quality reports, with hand-computed results."""

from formtide.form import FIELDS
from tests.examples.rows import (
    DAY,
    ONE_MICROSECOND,
    day,
    load,
    reply,
    make_form_field,
    make_service_field,
)
from tests.support import at, make_event, make_log_row, make_request


def test_accepted_requests_are_counted_by_display_language(expect):
    requests = [
        make_request(1, stored_lang=""),
        make_request(2, phone="123"),
        make_request(3, stored_lang="es", has_selector=False),
        make_request(4, stored_lang="EN", service="nieve"),
        make_request(5, name="A"),
    ]
    expected = [
        ("es", "pisos", True, 2, 1),
        ("en", "pisos", True, 1, 0),
        ("EN", "nieve", False, 1, 0),
    ]
    expect("accepted_by_language_service", expected, quote_requests=requests)


def test_rules_apply_per_release_and_are_backtested_on_all_requests(expect):
    rules = [
        make_service_field("nieve"),
        make_form_field(2, 1, "name", min_length=3, max_length=4, pos=0),
        make_form_field(3, 2, "phone", is_required=True, value_pattern="(unclosed"),
        make_form_field(4, 3, "other", is_required=True),
    ]
    requests = [
        make_request(1, release_id=1, name="😀😀", service="nieve"),
        make_request(2, release_id=1, name="😀😀!"),
        make_request(3, release_id=2, phone="(1)"),
        make_request(4, release_id=2),
        make_request(5, release_id=3),
    ]
    expected_validation = [
        (1, 1, True, ""),
        (2, 1, False, "name:too_long,service:domain"),
        (3, 2, True, ""),
        (4, 2, False, "phone:required"),
        (5, 3, None, None),
    ]
    expect(
        "release_rule_gate",
        expected_validation,
        form_fields=rules,
        quote_requests=requests,
    )
    expected_backtest = [(1, 5, 1, 0, 3), (2, 5, 1, 1, 4), (3, 5, 5, 1, 0)]
    expect(
        "rule_backtest", expected_backtest, form_fields=rules, quote_requests=requests
    )


def test_validation_layers_disagree_in_both_directions(expect):
    phones = ["(202) 555-0100", "123", "456", "abc"]
    expected = [
        ("phone", "pattern", "ok", "blocked_only", 1, 0.25, 0),
        ("phone", "ok", "phone", "warned_only", 2, 0.5, 1),
        ("phone", "pattern", "phone", "agree", 1, 0.25, 3),
        *((name, "ok", "ok", "agree", 4, 1.0, 0) for name in FIELDS if name != "phone"),
    ]
    requests = [make_request(n, phone=phone) for n, phone in enumerate(phones)]
    expect("validation_layer_disagreement", expected, quote_requests=requests)


def test_baseline_uses_seven_day_lookback(expect):
    day_by_request = {1: 0, 2: 0, 3: 7, 4: 8, 5: 16}
    requests = [
        make_request(n, d * DAY, name="" if n == 1 else "Ana")
        for n, d in day_by_request.items()
    ]
    expected = [
        (day(0), "name:required", 2, 1, 0.5, None),
        (day(7), "name:required", 1, 0, 0.0, 0.5),
        (day(8), "name:required", 1, 0, 0.0, 0.0),
        (day(16), "name:required", 1, 0, 0.0, None),
    ]
    expect("daily_violation_rates", expected, quote_requests=requests)


def test_load_counts_as_lost_only_if_no_request_was_accepted(expect):
    requests = [
        make_request(1, phone="(202) 555-0100"),
        make_request(2, phone="abc", load_id=2),
        make_request(3, load_id=2),
        make_request(4, phone="abc", name="A", load_id=3),
    ]
    expected = [("phone:pattern", 3, 2, 1, 1), ("name:too_short", 1, 0, 0, 0)]
    expect("rule_relaxation_impact", expected, quote_requests=requests)


def test_recovery_spans_first_request_to_first_accepted_request(expect):
    requests = [
        make_request(1, 0, name="", phone="1", email=" ana@example.com"),
        make_request(2, 2.5, name="A"),
        make_request(3, 2.5),
        make_request(4, 9, name=""),
        make_request(5, 0, load_id=2, service=""),
        make_request(6, 0, load_id=3),
        make_request(7, 0, load_id=3, name=""),
    ]
    expected = [
        (1, "name:required", 2, 3, 2.5, "name,phone"),
        (2, "service:required", 1, *[None] * 3),
    ]
    expect("rejection_recovery", expected, quote_requests=requests)


def test_field_length_uses_lower_median_for_even_count(expect):
    names = [None, "", "\xa0", "😀", "Ana", "Anna"]
    expected = [
        ("name", 6, 1, 1, 1, 2, 4, 2, 4, 4),
        ("phone", 6, 0, 6, 0, 0, 0, None, None, None),
    ]
    requests = [make_request(n, name=name) for n, name in enumerate(names)]
    expect(
        "field_profile",
        expected,
        "field_name in ('name', 'phone')",
        quote_requests=requests,
    )


def test_submission_is_assigned_to_week_of_first_entry(expect):
    field_values = [
        (1, "name", "a"),
        (1, "name", "b"),
        (2, "name", None),
        (2, "name", ""),
        (3, None, "x"),
    ]
    entries = [
        make_log_row(
            7 * DAY - (pos == 0),
            submission_id=id_,
            pos=pos,
            field_name=name,
            field_value=value,
        )
        for pos, (id_, name, value) in enumerate(field_values)
    ]
    expected = [
        (day(0), "name", True, True, 1, 1.0, 1, 1),
        (day(7), "name", True, False, 1, 0.5, 1, 0),
        (day(7), "", False, True, 1, 0.5, 0, 0),
    ]
    expect("entry_schema_drift", expected, form_entries=entries)


def test_row_is_late_only_if_delay_exceeds_ten_minutes(expect):
    events = [
        make_event(1, 0, "nav", received_at=at(600)),
        make_event(2, 0, "nav", received_at=at(600 + ONE_MICROSECOND)),
        make_event(3, DAY, "nav", received_at=at(DAY - ONE_MICROSECOND), load_id=9),
    ]
    expected = [
        ("ui_events", day(0), 6, 3, 1, 1, 1),
        ("page_loads", day(0), 2, 1, 0, 0, 0),
        ("delivery_responses", day(1), 2, 1, 0, 0, 1),
    ]
    logs = {
        "ui_events": events,
        "page_loads": [load(1)],
        "delivery_responses": [reply(7, DAY)],
    }
    expect("log_delivery_audit", expected, **logs)


def test_two_percent_domain_is_common_and_ties_break_by_frequency(expect):
    domains = (
        ["mail.com"] * 94
        + ["mall.org"] * 2
        + ["MAIL.co", "mal.or", "mail.org", "m.net"]
    )
    domains[:3] = ["mall.com", "mall.com", "maxl.com"]
    expected = [
        ("mail.co", "mail.com", 1, 1),
        ("mal.or", "mall.org", 2, 1),
        ("mail.org", "mall.org", 1, 1),
        ("maxl.com", "mail.com", 1, 1),
    ]
    requests = [
        make_request(n, email=f"made.up@{domain}") for n, domain in enumerate(domains)
    ]
    expect("email_domain_typos", expected, quote_requests=requests)


def test_duplicate_after_exactly_one_day_stays_in_same_group(expect):
    requests = [
        make_request(1),
        make_request(2, DAY, email="ANA@example.com", user_id=2),
        make_request(3, 2 * DAY),
        make_request(4, 3 * DAY + ONE_MICROSECOND),
        make_request(5, message="other"),
        make_request(6, name=""),
    ]
    expected = [
        (1, 1, 0, False),
        (2, 1, 1, True),
        (3, 1, 2, True),
        (4, 4, 0, False),
        (5, 5, 0, False),
    ]
    expect("duplicate_requests", expected, quote_requests=requests)
