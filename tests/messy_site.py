"""Generate a small site dataset with a high rate of edge cases and dirty data.

All names, addresses, numbers and malformed strings are synthetic. The data is skewed: one user and
one page load account for a third of the rows. Timestamps tie and fall exactly on boundaries, clock
skew reaches days in either direction, and rows are duplicated, a few of them dozens of times.
"""

import json
import random

from formtide.form import FIELDS, SERVICES
from tests.support import at

VALID_VALUES = {
    "name": ["Ana Ruiz", "Bo", "  ", "😀", "n" * 100, "Ana\r\nRuiz", "\xa0\ufeff"],
    "email": ["ana@example.com"] * 9
    + [
        "ANA@Example.com",
        " bo@example.com\n",
        "cy@exampel.com",
        "user@host",
        "di@example.org",
    ]
    + [f"p{number}@example.com" for number in range(6)],
    "phone": [
        "",
        None,
        "123",
        "----------",
        "000-000-0000",
        "+1 202-555-0100",
        "2025550100",
    ]
    + ["202 555 0101", "\u2003202\u2003555\u20030102\u2003"],
    "service": [*SERVICES, "pisos", "pisos", "pisos"],
    "message": [
        "",
        "",
        None,
        "hola",
        "m" * 500,
        "\r\n" * 500,
        'a"\\u001F\x1f\x0b\t\x7f\u2028/😀\r',
    ],
}
INVALID_VALUES = {
    "name": ["", None, "A", "A\n", "n" * 101, "😀" * 51],
    "email": [
        "",
        None,
        "ñ@example.com",
        "a@example..com",
        "a@@b.c",
        "a\xa0b@c.de",
        "a@-b.c",
        "a@.c",
    ],
    "phone": ["(202) 555-0100", "call me", "２０２５５５０１００"],
    "service": ["", None, "jardin", "Pisos", " nieve", "pisos\n"],
    "message": ["m" * 501, "😀" * 251],
}
RESPONSE_BODIES = [
    *['{"result":"success"}'] * 8,
    ' {"row":7,"result":"succ\\u0065ss"}\n',
    '{"result":"error","result":"success","x":{"a":1,"a":2}}',
    '{"result":"success","result":"error","error":"row 12 of 345"}',
    '{"result":"error","error":"row 6 of 7"}',
    '{"result":["success"],"error":{"code":1}}',
    '{"result":1,"error":null,"Result":"success"}',
    *['[{"result":"success"}]', '"success"', "42", "{}", " null", "", None, "<html>"],
    *["{'result':'success'}", '{"result":"success",}', '{"result":"success","n":NaN}'],
    *[
        '{"result":"success"} x',
        '{"result":"success"}]',
        '{"result":"success"}}',
        "1,2",
    ],
]
LANGUAGES = ["es", "es", "en", "en", None, "", "pt", "fr", "EN"]
REFERRERS = [
    *[
        "https://a.example/x",
        "HTTP://A.Example:80",
        "http://b.example?q#f",
        "https://c.example",
    ],
    *[None, "", "https:///path", "ftp://a.example", " https://c.example"],
]
UI_KINDS = [
    *["scroll", "intersect", "move"] * 4,
    *["down", "submit", "nav"] * 2,
    *["up", "leave", "settle", "resize"],
]
SECONDS_PER_DAY = 86_400


def generate_messy_site(seed):
    """Return generated rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_timestamps():
        offset = pick([0, 0, 0, 1, 2, 6, 7, 15, 30, 31]) * SECONDS_PER_DAY + pick(
            [0, 0, 1800, 3601, SECONDS_PER_DAY - 60]
        )
        offset += pick([0, 0, 0.000001, 20, 40, 59.5, 60, 80, 100, 120, 150, 190, 600])
        delay = pick(
            [
                0,
                1,
                1,
                1,
                300,
                600,
                600,
                600.000001,
                -90,
                -2 * SECONDS_PER_DAY,
                3 * SECONDS_PER_DAY,
            ]
        )
        return {"ts": at(offset), "received_at": at(offset + delay)}

    def make_common_columns():
        user_id = pick([7, rng.randrange(10, 24), pick([None, rng.randrange(10, 60)])])
        load_id = pick([1, rng.randrange(2, 12), rng.randrange(2, 130)])
        return {"user_id": user_id, "load_id": load_id, **make_timestamps()}

    def make_page_columns():
        return {
            "release_id": pick([1, 1, 2, 2, 4, 5, 99, None]),
            "stored_lang": pick(LANGUAGES),
            "has_selector": pick([True, True, True, False, None]),
        }

    def pick_field_value(field, invalid_rate=0.08):
        field = field if field in FIELDS else "name"
        return pick(
            (INVALID_VALUES if rng.random() < invalid_rate else VALID_VALUES)[field]
        )

    def make_form_values():
        return {field: pick_field_value(field) for field in FIELDS}

    def make_log_rows(id_column, count, make_row):
        rows = [
            {**make_row(), id_column: id_}
            for id_ in rng.sample(range(1, count + 1), count)
        ]
        return add_duplicates(rows)

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rng.sample(rows, 2) * 30
        return rng.sample(rows, len(rows))

    def make_ui_event():
        return {
            **make_common_columns(),
            "kind": pick(UI_KINDS),
            "item": pick(
                ["service-1", "service-2", "service-2", "offer-1", "#ofertas", None]
            ),
            "visible": pick([True, True, False, False, None]),
            "y": pick(
                [-5, 100, 100.5, 200, 250, 500, 9e4, None, float("nan"), float("-inf")]
            ),
            "x": pick([0, 35, 90, 2**31 - 1, -(2**31), None]),
            "base": pick([0, 50, 2**31 - 1, None]),
        }

    def make_field_event():
        field = pick([*FIELDS, "email", "email", "Name", None])
        kind = pick(["input", "input", "blur", "focus"])
        return {
            **make_common_columns(),
            "kind": kind,
            "field_name": field,
            "field_value": pick_field_value(field, 0.6),
        }

    def make_page_load():
        device = pick(["mobile", "desktop", None])
        return {
            **make_common_columns(),
            **make_page_columns(),
            "device": device,
            "referrer": pick(REFERRERS),
        }

    def make_response(request):
        latency = at(
            pick([-1, 0, 0.25, 0.25, 2, 20, 60, 60.000001, 2 * SECONDS_PER_DAY])
        ) - at(0)
        delay = at(pick([0, 0, 0, 600, 601, -SECONDS_PER_DAY])) - at(0)
        return {
            "request_id": request["request_id"] + pick([0] * 12 + [1000]),
            "ts": request["ts"] + latency,
            "received_at": request["ts"] + latency + delay,
            "http_status": pick([200] * 6 + [299, 199, 300, 500, None]),
            "body": pick(RESPONSE_BODIES),
        }

    def make_form_entries(submission_id):
        names = [
            *FIELDS,
            *rng.choices([*FIELDS, "Email", "extra", "", None], k=pick([0, 1, 3])),
        ]
        names = pick([names] * 8 + [names[2:], ["extra", None]])
        if submission_id == 0:
            names += [f"field-{i}" for i in range(60)]
        return [
            {"submission_id": submission_id, "pos": pos, "field_name": name}
            | {
                "field_value": pick_field_value(name),
                "received_at": make_timestamps()["received_at"],
            }
            for pos, name in enumerate(names)
        ]

    def make_posted_payload(post_id):
        payload = json.dumps(make_form_values())
        suffixes = [
            ',"name":7}',
            ',"phone":{"a":1,"a":2}}',
            ',"Name":[]}',
            ",}",
            "} x",
            "}}",
        ]
        edge_cases = [payload[:-1] + suffix for suffix in suffixes] + [
            '{"name":false,' + payload[1:]
        ]
        body = pick(
            [
                payload,
                payload,
                payload,
                pick(edge_cases),
                pick([*RESPONSE_BODIES[-13:], f"[{payload}]"]),
            ]
        )
        return {
            "post_id": post_id,
            "received_at": make_timestamps()["received_at"],
            "body": body,
        }

    def make_review(review_id):
        return {
            "review_id": review_id,
            "request_id": rng.randrange(1, 330),
            "reviewed_at": at(pick([0, 1])),
            "verdict": pick(["won", "lost", "spam", "SPAM", None]),
        }

    requests = make_log_rows(
        "request_id",
        320,
        lambda: {**make_common_columns(), **make_page_columns(), **make_form_values()},
    )
    answered_requests = rng.sample(
        list({row["request_id"]: row for row in requests}.values()), 280
    )
    return {
        "quote_requests": requests,
        "delivery_responses": add_duplicates(
            [make_response(request) for request in answered_requests]
        ),
        "form_entries": add_duplicates(
            [row for i in range(50) for row in make_form_entries(i)]
        ),
        "posted_payloads": [make_posted_payload(i) for i in range(120)],
        "lead_reviews": [make_review(i) for i in range(300)],
        "page_loads": make_log_rows("load_id", 120, make_page_load),
        "language_changes": make_log_rows(
            "event_id", 200, lambda: {**make_common_columns(), "lang": pick(LANGUAGES)}
        ),
        "ui_events": make_log_rows("event_id", 2500, make_ui_event),
        "field_events": make_log_rows("event_id", 1200, make_field_event),
        "locale_bundles": _make_locale_bundles(),
        "form_fields": _make_form_fields(),
        "service_cards": _make_service_cards(),
    }


def _make_locale_bundles():
    spanish = """{"title": "Hola", "contact": {"title": "Contacto"}, "heroButton": "Pide",
        "formPlaceholders": {"selectService": "Elige", "submit": "Manda"},
        "serviceOptions": {"oficinas": "O", "count": 6, "pisos": "P", "more": {"x": "X"}},
        "formMessages": {"sending": "...", "success": "Bien", "blocked": "No"}}"""
    incomplete = """{"title": "Hola", "heroButton": "\\u00a0 ", "quoteTitle": "", "list": ["a"],
        "serviceOptions": {"pisos": "F", "oficinas": "Of", "a.b": "Dotted"},
        "formMessages": {"error": "Oops", "connectionError": null}}"""
    colliding_keys = """{"heroButton": 1, "title": "First", "heroButton": "Pide", "title": "Adi\\u00f3s",
        "contact": {"title": "Inner", "hours": {"week": "8-18"}}, "contact.title": "Outer",
        "serviceOptions": {"oficinas": "O", "pisos": "P", "x": "1", "y": "2", "z": "3", "w": "4"},
        "serviceOptions.nieve": "Not an option"}"""
    bundles = [
        (1, "es", spanish),
        (1, "en", incomplete),
        (2, "es", '{"title": "Superseded"}'),
        (2, "es", colliding_keys),
        (2, "en", '{"title": "Cut'),
        (2, "pt", '{"title": "Trailing comma",}'),
        (
            4,
            "es",
            '{"title": "Cuatro", "group": {"gone": "x"}, "group": {"kept": "y"}}',
        ),
        (4, "en", '["not an object"]'),
        (4, "fr", "{}"),
        (6, "es", '{"title": "Not a number", "n": NaN}'),
    ]
    columns = ("release_id", "lang", "bundle")
    return [
        {"bundle_id": i, **dict(zip(columns, row))} for i, row in enumerate(bundles)
    ]


def _make_form_fields():
    def make_choices(*codes):
        return [{"code": code, "label": code and code.title()} for code in codes]

    rules = [
        (1, 0, "name", "text", True, 2, 100, None, None),
        (1, 1, "email", "email", True, None, None, None, None),
        (1, 2, "phone", "tel", False, None, None, r"[0-9\+\-\s]*", None),
        (
            1,
            3,
            "service",
            "select",
            True,
            None,
            None,
            None,
            make_choices("", *SERVICES),
        ),
        (1, 4, "message", "textarea", False, None, 500, None, None),
        (
            2,
            0,
            "service",
            "select",
            False,
            None,
            None,
            None,
            make_choices("", "pisos", None, "pisos", "jardin"),
        ),
        (2, 1, "phone", "tel", True, 7, 14, r"[0-9\s()-]+|call me", None),
        (2, 1, "name", "text", False, None, 8, "(unclosed", None),
        (2, 2, "company", "text", True, None, None, None, None),
        (3, 0, "company", "text", True, None, None, None, None),
        (4, 0, "service", "select", False, None, None, None, None),
        (5, 0, "name", "email", False, None, None, None, None),
        (5, 1, "name", "text", True, 3, None, "[A-Z].*", None),
    ]
    columns = ("release_id", "pos", "field_name", "control_type", "is_required")
    columns += ("min_length", "max_length", "value_pattern", "choices")
    return [{"field_id": i, **dict(zip(columns, row))} for i, row in enumerate(rules)]


def _make_service_cards():
    cards = [
        (1, 1, "Offices", ["a", None, "a"]),
        (1, 2, None, []),
        (1, 9, "Without an option", ["b"]),
        (2, 1, "Floors", None),
        (2, 2, "With a null code", ["c"]),
        (2, 3, "Floors again", [None]),
        (4, 1, "Without choices", ["d"]),
    ]
    columns = ("release_id", "pos", "title", "features")
    return [{"card_id": i, **dict(zip(columns, row))} for i, row in enumerate(cards)]
