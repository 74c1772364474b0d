"""Test entity resolution and bot detection. All personal data is synthetic."""

import json
import random
from collections import defaultdict
from itertools import accumulate, count, product

import pytest
from pyspark.sql.functions import concat, count_distinct

from formtide.functions.contacts import typo_variants
from formtide.operators import matching
from formtide.operators.skew import HOT_KEY_ROWS_SETTING
from formtide.plans.automation import automated_visitor_detection
from formtide.plans.leads import fuzzy_lead_matching
from formtide.session import temporary_settings
from formtide.workspace import materialize
from tests.support import (
    at,
    evaluate_column_function,
    make_event,
    make_log_row,
    query_site,
    make_request,
    to_sorted_tuples,
    write_site,
)

# One list per person, holding the (name, email, phone) variants they submitted.
PEOPLE = [
    [
        ("Marta Peña", "marta.pena@example.com", ""),
        ("MARTA PENA", "Marta.Pena+obra@example,com", "202-555-0100"),
        ("Peña, Marta", "marta.pena@exmaple.com", None),
        ("Mrta", "office@example.org", "+1 (202) 555 0100"),
        ("Marta Peña", "", "202 555 0190"),
        (None, "marta.pena@example.com", ""),
    ],
    [("Oscar Vidal", "oscar@example.net", "202 555 0100")],
    [
        ("Lucia", "lucia.soler.1984@example.com", ""),
        ("Lucia Soler", "lucia@soler-1984.example", ""),
    ],
    [("Marta Peña", "someone.else@example.org", "303 555 0177")],
    [("Hugo Gil", "nobody@none.invalid", "000-000-0000")] * 2,
    [("Helen Park", "nobody@none.invalid", "000-000-0000")],
    [("R. Quintana", "rq@example.org", ""), ("Rosa Qintana", "rq@example.org", "")],
    [("Ana", "", "404 555 0123"), ("Ama", "", "404 555 0123")],
    [("Juan Diaz", "sales1@example.com", "")],
    [("Juan Roca", "sales2@example.com", "")],
    [("Ana", "", "")],
    [("Ana", None, "n/a")],
    [
        ("Long Winded", "a@" + "k." * 5000 + ending, "")
        for ending in ("com", "cmo", "co")
    ],
]


def test_typo_variants_overlap_for_one_edit_but_not_two(spark):
    text = "".join(chr(0x100 + n) for n in range(128))
    typos = [
        text[:n] + edited_suffix
        for n in (0, 62, 63, 64, 65, 127, 128)
        for suffix in [text[n:]]
        for edited_suffix in (
            "x" + suffix,
            "x" + suffix[1:],
            suffix[1:],
            suffix[1::-1] + suffix[2:],
        )
    ]
    original_keys, two_edit_keys, *one_edit_key_sets = map(
        set,
        evaluate_column_function(
            spark, typo_variants, [text, f"x{text[1:-1]}x", *typos]
        ),
    )
    assert (
        all(original_keys & keys for keys in one_edit_key_sets)
        and not original_keys & two_edit_keys
    )


def test_records_are_grouped_by_person_across_channels(spark, tmp_path):
    tables = defaultdict(list)
    expected = []
    ids = count()
    for variants in PEOPLE:
        labels = []
        for contact, record_id in zip(variants, ids):
            fields = dict(zip(("name", "email", "phone"), contact))
            channel = ("form", "entries", "post")[record_id % 3]
            labels.append(f"{channel}:{record_id}")
            if channel == "form":
                tables["quote_requests"] += [make_request(record_id, **fields)] * 2
            elif channel == "post":
                tables["posted_payloads"].append(
                    make_log_row(0, post_id=record_id, body=json.dumps(fields))
                )
            else:
                tables["form_entries"] += [
                    make_log_row(
                        0,
                        submission_id=record_id,
                        pos=pos,
                        field_name=name,
                        field_value=value,
                    )
                    for pos, (name, value) in enumerate(fields.items())
                ]
        expected += [(label, min(labels), len(labels)) for label in labels]
    tables["posted_payloads"].append({"post_id": -1, "received_at": at(0), "body": "{"})

    matched_df = fuzzy_lead_matching(spark, write_site(tmp_path, **tables))
    labelled_df = matched_df.selectExpr(
        "channel || ':' || record_id", "person_id", "person_records"
    )
    assert to_sorted_tuples(labelled_df) == sorted(expected)


@pytest.mark.parametrize("hot_key_rows", ["24", "1000000000"])
def test_single_mismatched_name_marks_email_as_shared(spark, hot_key_rows):
    # The first names are several edits apart, so only the email address can link them.
    family_names = [
        f"{a * 3}{b * 3} Quintana" for a, b in product("abcdefghij", repeat=2)
    ]
    extra_names = {"typo": "Rosa Qintana", "stranger": "Hugo Gil", "initials": "R. Q."}
    rows = [
        (name, f"{mailbox}@example.com", "")
        for mailbox, extra_name in extra_names.items()
        for name in [*family_names, extra_name]
    ]
    records_df = spark.createDataFrame(rows, "name string, email string, phone string")
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        matched_df = matching.match_people(records_df, label=concat("email", "name"))
    assert to_sorted_tuples(
        matched_df.groupBy("email").agg(count_distinct("person_id"))
    ) == [
        ("initials@example.com", 101),
        ("stranger@example.com", 101),
        ("typo@example.com", 1),
    ]


def test_names_sharing_an_email_are_compared_without_exploding_variants(
    spark, monkeypatch, capsys
):
    contacts_df = spark.createDataFrame(
        [
            (1, "own", "rosa", "quintana rosa"),
            (2, "own", "qintana", None),
            (3, "office", "hugo", "gil hugo"),
            (4, "office", "helen", "helen park"),
        ],
        "node bigint, address string, first_name string, full_name string",
    )
    monkeypatch.setattr(
        matching, "materialize", lambda df: df.explain() or materialize(df)
    )
    keys_df = matching._build_personal_address_keys(contacts_df)
    keys_df.explain()
    assert to_sorted_tuples(keys_df) == [(1, "own"), (2, "own")]
    assert "Generate" not in capsys.readouterr().out


def test_event_timing_flags_bots_but_not_busy_kiosk(spark, tmp_path):
    rng, ids = random.Random(0), count()

    def sample_event_times(num_events, mean_gap):
        return list(
            accumulate(rng.expovariate(1 / mean_gap) for _ in range(num_events))
        )

    # Scroll, input and request times for each page load, in seconds.
    behaviours = {
        "person": (sample_event_times(20, 1), sample_event_times(15, 4), [90]),
        "idle": ([], [], []),
        "autofill": ([1, 4], [], [70]),
        "kiosk": (
            sample_event_times(2000, 60),
            sample_event_times(2000, 60),
            [s + 60 for s in sample_event_times(150, 900)],
        ),
        "crawler": (range(12), [], []),
        "typist": ([], [n / 100 for n in range(12)], [45]),
        "spammer": ([], [], [2]),
        "flooder": ([], sample_event_times(3, 9), range(100, 200, 10)),
    }
    tables = defaultdict(list)
    for load_id, (scroll_times, input_times, request_times) in enumerate(
        behaviours.values()
    ):
        tables["page_loads"] += [make_log_row(0, load_id=load_id, user_id=None)] * 2
        tables["ui_events"] += [
            make_event(next(ids), s, "scroll", y=s, load_id=load_id)
            for s in scroll_times
        ] * 2
        tables["field_events"] += [
            make_event(next(ids), s, "input", load_id=load_id) for s in input_times
        ]
        tables["quote_requests"] += [
            make_request(next(ids), s, load_id=load_id, email=f"{s}@example.com")
            for s in request_times
        ]
    result_df = automated_visitor_detection(spark, write_site(tmp_path, **tables))
    named_results = zip(
        behaviours,
        to_sorted_tuples(result_df.select("load_id", "is_automated")),
        strict=True,
    )
    flagged = [name for name, (_, is_automated) in named_results if is_automated]
    assert flagged == ["crawler", "typist", "spammer", "flooder"]


def test_bots_with_human_timing_are_flagged_by_interaction_patterns(spark, tmp_path):
    rng, ids = random.Random(0), count()
    fields = {"name": "Ana Ruiz", "email": "ana@example.com", "message": "Dos pisos"}
    keystroke_inputs = [
        (name, text[: n + 1]) for name, text in fields.items() for n in range(len(text))
    ]
    # Scroll positions and the (field, value) after each input event, for each page load.
    behaviours = {
        "stepper": (range(100, 2000, 100), []),
        "wheel": ([*range(100, 1500, 100), 1300, 1200], []),
        "reader": (
            accumulate(rng.randrange(20, 300) for _ in range(20)),
            keystroke_inputs,
        ),
        "kiosk": ([rng.randrange(3000) for _ in range(2000)], keystroke_inputs * 20),
        "filler": ([], fields.items()),
    }
    tables = defaultdict(list)
    for load_id, (positions, inputs) in enumerate(behaviours.values()):
        event_times = accumulate(rng.expovariate(2) for _ in count())
        tables["page_loads"].append(make_log_row(0, load_id=load_id))
        tables["quote_requests"] += [make_request(load_id, 25, load_id=load_id)] * bool(
            inputs
        )
        tables["ui_events"] += [
            make_event(next(ids), next(event_times), "scroll", y=y, load_id=load_id)
            for y in positions
        ]
        tables["field_events"] += [
            make_event(
                next(ids),
                next(event_times),
                "input",
                load_id=load_id,
                field_name=name,
                field_value=text,
            )
            for name, text in inputs
        ]
    result_df = automated_visitor_detection(spark, write_site(tmp_path, **tables))
    assert to_sorted_tuples(
        result_df.where("is_automated").select("load_id", "reasons")
    ) == [
        (0, "even_scroll_steps,one_way_scrolling"),
        (4, "sent_within_seconds,fields_filled_at_once"),
    ]


def test_bot_detection_precision_and_recall_against_spam_reviews(spark, sample_data):
    site = str(sample_data / "sf0.1")
    spam_labels_sql = """
        SELECT load_id, avg((verdict = 'spam')::INT) > 0.5 AS is_spam
        FROM quote_requests JOIN lead_reviews USING (request_id)
        WHERE verdict IS NOT NULL GROUP BY load_id"""
    loads_pdf = automated_visitor_detection(spark, site).toArrow().to_pandas()
    loads_pdf = loads_pdf.merge(query_site(site, spam_labels_sql).to_pandas())
    assert loads_pdf.is_spam[loads_pdf.is_automated].mean() >= 0.9
    assert loads_pdf.is_automated[loads_pdf.is_spam].mean() >= 0.85
