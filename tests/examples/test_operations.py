"""Edge case tests for data retention, review backlog and release lift, with hand-computed results."""

import json

import pytest

from formtide.plans.retention import AUDIT_SCHEMA, personal_data_purge
from formtide.sources.stores import VersionedTable
from formtide.sources.tables import QUOTE_REQUESTS
from tests.examples.rows import (
    DAY,
    ERROR,
    HOUR,
    day,
    make_field_event,
    load,
    reply,
    make_form_field,
)
from tests.support import at, make_log_row, make_request, to_sorted_tuples, write_site


def make_reviews(*verdicts):
    return [
        {
            "review_id": review_id,
            "request_id": request_id,
            "reviewed_at": at(second),
            "verdict": verdict,
        }
        for review_id, (request_id, second, verdict) in enumerate(verdicts)
    ]


def test_purges_expired_pii_except_for_customers_and_recent_senders(spark, tmp_path):
    senders = [
        (0, "gone"),
        (0, "Again"),
        (0, "customer"),
        (0, "doubted"),
        (1, "just.in.time"),
    ]
    recent_post = make_log_row(
        90 * DAY + 1, post_id=2, body=json.dumps({"email": " again@EXAMPLE.com"})
    )
    entry = make_log_row(
        0, submission_id=7, pos=3, field_name="name", field_value="Ana"
    )
    site = write_site(
        tmp_path / "site",
        quote_requests=[
            make_request(n, second, email=f"{name}@example.com")
            for n, (second, name) in enumerate(senders)
        ],
        lead_reviews=make_reviews((2, 9, "won"), (3, 9, "won"), (3, 9, None)),
        posted_payloads=[make_log_row(0, post_id=1, body="{"), recent_post],
        form_entries=[entry, entry],
        field_events=[
            make_field_event(0, "input", "name", "A"),
            make_field_event(1, "input", "name", "An"),
        ],
    )
    output_dir = str(tmp_path / "out")
    assert to_sorted_tuples(personal_data_purge(spark, site, output_dir)) == [
        ("field_events", day(0), 2, 1, 1),
        ("form_entries", day(0), 1, 1, 0),
        ("posted_payloads", day(0), 1, 1, 0),
        ("posted_payloads", day(90), 1, 0, 1),
        ("quote_requests", day(0), 5, 2, 15),
    ]
    audit_df = (
        VersionedTable(spark, f"{output_dir}/audit", AUDIT_SCHEMA)
        .read()
        .drop("arrival_day")
    )
    assert to_sorted_tuples(
        audit_df.where("table_name in ('form_entries', 'quote_requests')")
    ) == [
        ("form_entries", 7, 3),
        ("quote_requests", 0, None),
        ("quote_requests", 3, None),
    ]
    purged_df = VersionedTable(
        spark, f"{output_dir}/quote_requests", QUOTE_REQUESTS.schema
    ).read()
    assert to_sorted_tuples(purged_df)[0] == (0, 1, 1, at(0), at(0), *[None] * 8)
    with pytest.raises(FileExistsError, match="earlier purge"):
        personal_data_purge(spark, site, output_dir, retention_days=1)


def test_backlog_age_uses_lower_median(expect):
    hours = [0, 6, 12, 30, 31, 32]
    reviews = make_reviews(
        (4, 0, "won"), (0, 3 * DAY, "lost"), (2, 3 * DAY, "spam"), (1, 0, None)
    )
    expected = [
        (day(0), "pisos", 3, 0, 3, 18.0, 24.0),
        (day(1), "pisos", 2, 1, 4, 36.0, 48.0),
        (day(2), "pisos", 0, 0, 4, 60.0, 72.0),
        (day(3), "pisos", 0, 2, 2, 66.0, 90.0),
    ]
    expect(
        "lead_review_backlog",
        expected,
        quote_requests=[make_request(n, hour * HOUR) for n, hour in enumerate(hours)],
        delivery_responses=[*map(reply, range(5)), reply(5, 0, ERROR)],
        lead_reviews=reviews,
    )


def test_releases_are_compared_only_on_shared_days_and_devices(expect):
    loads = [load(n, release_id=1 + 2 * (n >= 4)) for n in range(8)]
    loads += [load(8, DAY, release_id=3), load(9, device="tablet")]
    converted_load_ids = [0, 4, 5, 6, 7, 9]
    std_error = (2 * 5 / 8 * 3 / 8 * 8 / 7) ** 0.5 / 2
    expect(
        "release_conversion_lift",
        [
            (3, 1, 4, 4, 1.0, 0.25, 4.0, std_error, True),
            (4, 3, 0, 0, *[None] * 4, False),
        ],
        page_loads=loads,
        quote_requests=[
            make_request(n, load_id=n, name="") for n in converted_load_ids
        ],
        delivery_responses=[reply(n) for n in converted_load_ids],
        form_fields=[
            make_form_field(release, release, "name") for release in (1, 3, 4)
        ],
    )
