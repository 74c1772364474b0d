"""Edge case tests for translation, preference and service reports, with hand-computed results."""

from tests.examples.rows import (
    DAY,
    make_locale_bundles,
    make_service_card,
    day,
    load,
    reply,
    make_service_field,
)
from tests.support import at, make_event, make_log_row, make_request


def make_language_changes(*changes):
    return [
        make_log_row(second, event_id=n, lang=lang)
        for n, (second, lang) in enumerate(changes)
    ]


def test_cards_join_to_options_by_position(expect):
    cards = [
        make_service_card(1, title="Nieve", features=["Sal", None, "Sal"]),
        make_service_card(2, features=[]),
        make_service_card(4, title="Extra"),
    ]
    expected = [
        (1, 1, 1, "nieve", "Nieve", "Sal"),
        (1, 1, 2, "nieve", "Nieve", None),
        (1, 1, 3, "nieve", "Nieve", "Sal"),
        (1, 2, 0, "pisos", None, None),
        (1, 4, 0, None, "Extra", None),
    ]
    fields = [
        make_service_field("old"),
        make_service_field("nieve", "pisos", "oficinas", field_id=2),
    ]
    expect("service_dimension", expected, service_cards=cards, form_fields=fields)


def test_malformed_bundle_reports_all_keys_missing(expect):
    bundles = make_locale_bundles(
        (1, "es", {"a": "Hola", "b": "\xa0"}),
        (1, "en", {"a": "Hola", "b": "Bye", "c": "New"}),
        (1, "fr", "{"),
    )
    expected = [
        (1, "es", "b", "blank", 2),
        (1, "es", "c", "missing", 2),
        (1, "en", "a", "untranslated", 1),
        *((1, "fr", key, "missing", 0) for key in "abc"),
    ]
    loads = [load(1), load(2), load(3, has_selector=False), load(4, release_id=2)]
    expect("catalog_coverage", expected, locale_bundles=bundles, page_loads=loads)


def test_catalog_diff_compares_with_previous_release(expect):
    bundles = make_locale_bundles(
        (2, "es", {"same": "ñ", "a": "1", "b": "2", "gone": "3"}),
        (5, "es", '{ "same": "ñ", "b": "2", "a": "uno", "new": "4" }'),
    )
    expected = [
        (5, "es", "a", 2, "reworded", "1", "uno", 1, 2),
        (5, "es", "b", 2, "moved", "2", "2", 2, 1),
        (5, "es", "gone", 2, "removed", "3", None, 3, None),
        (5, "es", "new", 2, "added", None, "4", None, 3),
    ]
    expect("catalog_release_diff", expected, locale_bundles=bundles)


def test_misaligned_options_are_reported_as_mislabeled(expect):
    services = ["nieve", "oficinas", "comercial"]
    expect(
        "mislabeled_service_requests",
        [(0, 1, "es", "nieve", "pisos", "Pisos")],
        quote_requests=[
            make_request(n, release_id=1, service=s) for n, s in enumerate(services)
        ],
        form_fields=[make_service_field(*services)],
        locale_bundles=make_locale_bundles(
            (1, "es", {"serviceOptions": {"pisos": "Pisos", "oficinas": "O"}})
        ),
    )


def test_language_support_is_determined_per_release(expect):
    expect(
        "unsupported_language_impact",
        [("es", True, 2, 1, 1, 1, 0.5), ("es", False, 1, 0, 0, 0, 0.0)],
        page_loads=[load(1), load(2), load(3, release_id=2, user_id=None)],
        ui_events=[
            make_event(1, 0, "scroll"),
            make_event(2, 0, "scroll"),
            make_event(3, 0, "nav", load_id=2),
        ],
        quote_requests=[
            make_request(1),
            make_request(2, load_id=3, name=""),
            make_request(3, load_id=9),
        ],
        locale_bundles=make_locale_bundles((1, "es", {"title": "Hola"})),
    )


def test_preference_history_keeps_zero_length_periods(expect):
    expected = [
        (1, 1, "es", None, at(0), at(5), False, 2),
        (1, 2, "en", "es", at(5), at(5), False, 1),
        (1, 3, "es", "en", at(5), None, True, 1),
    ]
    changes = make_language_changes((0, "es"), (1, None), (5, "en"), (5, ""))
    expect("preference_history", expected, language_changes=changes)


def test_language_drift_only_counts_loads_strictly_after_change(expect):
    stored_langs = [(5, "en"), (6, "en"), (6, None), (7, "es"), (7, "")]
    expect(
        "stored_language_drift",
        [("en", "en", True, 1, 1, 0, 0.25), ("en", "es", False, 3, 1, 2, 0.75)],
        page_loads=[
            load(n, second, stored_lang=lang)
            for n, (second, lang) in enumerate(stored_langs)
        ],
        language_changes=make_language_changes((5, "en")),
    )


def test_distinct_lead_counts_are_not_additive_across_subtotals(expect):
    next_week_request = make_request(
        2, 7 * DAY, email="ANA@example.com", stored_lang="fr"
    )
    requests = [make_request(1, 7 * DAY - 1), next_week_request]
    metrics = {
        ("2025-09-01", "es"): (1, 1, 1),
        ("2025-09-01", "all"): (1, 1, 1),
        ("all", "es"): (1, 1, 1),
        ("2025-09-08", "other"): (1, 1, 0),
        ("2025-09-08", "all"): (1, 1, 0),
        ("all", "other"): (1, 1, 0),
        ("all", "all"): (2, 1, 1),
    }
    expected = [
        (week, s, lang, *counts)
        for (week, lang), counts in metrics.items()
        for s in ("pisos", "all")
    ]
    expect(
        "service_demand_cube",
        expected,
        quote_requests=requests,
        delivery_responses=[reply(1)],
    )


def test_rolling_seven_day_window_drops_request_on_eighth_day(expect):
    requests = [
        make_request(1),
        make_request(2, service="nieve"),
        make_request(3, 7 * DAY),
        make_request(4, 7 * DAY),
    ]
    expected = [
        (day(6), "pisos", 0, 1, 0, None, 1),
        (day(6), "nieve", 0, 1, 0, None, 1),
        (day(6), "oficinas", 0, 0, 0, None, 3),
        (day(7), "pisos", 2, 2, 1, 2.0, 1),
        (day(7), "nieve", 0, 0, 1, 0.0, 2),
        (day(7), "oficinas", 0, 0, 0, None, 2),
    ]
    predicate = (
        f"request_day >= '{day(6)}' and service in ('pisos', 'nieve', 'oficinas')"
    )
    expect("service_demand_trend", expected, predicate, quote_requests=requests)
