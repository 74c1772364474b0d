"""Hand-computed tests for report revisions and sheet exports. All contacts and messages are synthetic."""

import csv
import json
import random

import pytest

from formtide.plans.revisions import lead_report_revisions, read_report_history
from formtide.plans.sheets import read_sheets, request_sheet_export
from formtide.sources import files, stores
from tests.examples.rows import DAY, ERROR, day, reply
from tests.examples.test_operations import make_reviews
from tests.support import (
    VALID_FIELDS,
    at,
    crash,
    make_log_row,
    make_request,
    to_sorted_tuples,
    write_site,
)

HISTORY = [
    (day(0), "pisos", day(0), 1, False, 2, 1, 1, 1, 0),
    (day(0), "pisos", day(2), 2, False, 3, 2, 1, 1, 1),
    (day(0), "pisos", day(4), 3, True, 3, 2, 1, 0, 1),
    (day(3), "nieve", day(3), 1, True, 1, 0, 0, 0, 0),
]


@pytest.fixture
def revised_site(tmp_path):
    """Write a site dataset with late-arriving and revised records.

    Two verdicts are swapped on day 1, one request arrives after its response and review, and
    one verdict is reset to null.
    """
    swapped_verdicts = [
        (1, 5, "won"),
        (2, 5, "lost"),
        (1, DAY, "lost"),
        (2, DAY, "won"),
    ]
    return write_site(
        tmp_path / "site",
        quote_requests=[
            *[make_request(1), make_request(2)] * 2,
            make_request(3, received_at=at(2 * DAY)),
            make_request(4, 4 * DAY - 1, service="nieve"),
            make_request(5, name=""),
        ],
        delivery_responses=[reply(1), reply(1), reply(2, 0, ERROR), reply(3), reply(5)],
        lead_reviews=make_reviews(
            *swapped_verdicts, (3, 9, "spam"), (1, 4 * DAY, "won"), (1, 4 * DAY, None)
        ),
    )


@pytest.mark.parametrize("last_days", [[9], [0, 1, 1, 0, 3, 4]])
def test_history_is_independent_of_incremental_run_cutoffs(
    spark, tmp_path, revised_site, last_days
):
    for last_day in last_days:
        history_df = lead_report_revisions(
            spark, revised_site, str(tmp_path / "out"), day(last_day)
        )
    assert to_sorted_tuples(history_df) == HISTORY


def test_uncommitted_run_is_invisible_and_can_be_retried_with_new_cutoff(
    spark, tmp_path, revised_site, monkeypatch
):
    def fail_on_run_commit(session, folder):
        return crash() if "/runs/" in folder else files.mark_committed(session, folder)

    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stores, "mark_committed", fail_on_run_commit)
        lead_report_revisions(spark, revised_site, output_dir, day(4))
    assert to_sorted_tuples(read_report_history(spark, output_dir)) == []
    partial_history_df = lead_report_revisions(spark, revised_site, output_dir, day(1))
    assert to_sorted_tuples(partial_history_df) == [
        (day(0), "pisos", day(0), 1, True, 2, 1, 1, 1, 0)
    ]
    assert (
        to_sorted_tuples(lead_report_revisions(spark, revised_site, output_dir, day(4)))
        == HISTORY
    )


def list_sheet_files(output_dir):
    return sorted(output_dir.glob("*/service=*/week_start=*/sheet_no=*/*.csv"))


def test_arbitrary_text_round_trips_through_spark_and_python_csv_readers(
    spark, tmp_path, tiny_hot_keys
):
    rng = random.Random(0)
    fragments = [*"\"\\,;'=+-@#\t\n \0\x1a\x85\u2028\ufeffñ😀a", '""', '\\"', "null"]
    messages = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(3_000)
    ]
    rows = [
        make_request(n, n // 2 + 0.000001, message=text)
        for n, text in enumerate(messages)
    ]
    site = write_site(tmp_path / "site", quote_requests=rows * 2)
    output_dir = tmp_path / "out"
    sheets_df = request_sheet_export(spark, site, str(output_dir), sheet_rows=1_300)

    escaped = ["'" * text.startswith(tuple("=+-@\t\n")) + text for text in messages]
    assert to_sorted_tuples(
        sheets_df.select("record_id", "sheet_no", "row_no", "received_at", "message")
    ) == [
        (n, n // 1_300 + 1, n % 1_300 + 1, rows[n]["ts"], text)
        for n, text in enumerate(escaped)
    ]
    csv_messages = []
    for path in list_sheet_files(output_dir):
        with path.open(encoding="utf-8", newline="") as csv_file:
            csv_messages.append(
                [row["message"] for row in csv.DictReader(csv_file, strict=True)]
            )
    assert csv_messages == [escaped[:1_300], escaped[1_300:2_600], escaped[2_600:]]


def test_repeated_export_replaces_previous_export(spark, tmp_path, monkeypatch):
    post = make_log_row(
        0, post_id=1, body=json.dumps(VALID_FIELDS | {"phone": "+1 202 555 0100"})
    )
    rows = [make_request(2), make_request(1, 7 * DAY), make_request(3, name="")]
    site = write_site(tmp_path / "site", quote_requests=rows, posted_payloads=[post])
    output_dir = tmp_path / "out"
    request_sheet_export(spark, site, str(output_dir), sheet_rows=1)
    assert len(list_sheet_files(output_dir)) == 3
    sheets_df = request_sheet_export(spark, site, str(output_dir))
    assert len(retained_files := list_sheet_files(output_dir)) == 2
    assert to_sorted_tuples(
        sheets_df.select("channel", "record_id", "week_start", "row_no", "phone")
    ) == [
        ("form", 1, day(7), 1, ""),
        ("form", 2, day(0), 1, ""),
        ("post", 1, day(0), 2, "'+1 202 555 0100"),
    ]

    monkeypatch.setattr(files, "_RUN_TAG", "laterrun")
    request_sheet_export(spark, write_site(tmp_path / "empty"), str(output_dir))
    assert (
        to_sorted_tuples(read_sheets(spark, str(output_dir))) == []
        and list_sheet_files(output_dir) == retained_files
    )
