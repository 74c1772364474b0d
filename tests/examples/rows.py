"""Synthetic row builders for tests with hand-computed expected results."""

import json
from datetime import timedelta

from tests.support import START_TIME, make_event, make_log_row

HOUR, DAY = 3600, 86_400
ONE_MICROSECOND = 0.000001

SUCCESS_RESPONSE = {"http_status": 200, "body": '{"result":"success"}'}
ERROR = {"http_status": 200, "body": '{"result":"error"}'}
NO_CONNECTION_RESPONSE = {"http_status": None, "body": None}


def day(offset):
    """Return the date ``offset`` days after the start date, which is a Monday."""
    return START_TIME.date() + timedelta(days=offset)


def load(load_id, second=0, **columns):
    return make_log_row(second, load_id=load_id, **{"release_id": 1, **columns})


def reply(request_id, second=0, answer=SUCCESS_RESPONSE, **columns):
    return make_log_row(second, request_id=request_id, **{**answer, **columns})


def make_intersect_event(event_id, second, item, visible=True, **columns):
    return make_event(
        event_id, second, "intersect", item=item, visible=visible, **columns
    )


def make_field_event(second, kind, name, value, **columns):
    """Build a field event, using ``second`` as its event ID."""
    return make_event(
        second, second, kind, field_name=name, field_value=value, **columns
    )


def make_locale_bundles(*bundle_specs):
    """Build bundle rows from (release, language, content), JSON-encoding non-string content."""
    return [
        {
            "bundle_id": bundle_id,
            "release_id": release_id,
            "lang": lang,
            "bundle": content if isinstance(content, str) else json.dumps(content),
        }
        for bundle_id, (release_id, lang, content) in enumerate(bundle_specs)
    ]


def make_form_field(field_id, release_id, name, **columns):
    defaults = {"pos": field_id, "control_type": "text", "is_required": False}
    return (
        {"field_id": field_id, "release_id": release_id, "field_name": name}
        | defaults
        | columns
    )


def make_service_field(*codes, field_id=1):
    choices = [{"code": code, "label": code.title()} for code in ("", *codes)]
    return make_form_field(
        field_id, 1, "service", control_type="select", choices=choices
    )


def make_service_card(pos, **columns):
    return {"card_id": pos, "release_id": 1, "pos": pos, **columns}
