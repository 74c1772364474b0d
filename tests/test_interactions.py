"""Test the stateful page rules with worked examples and an event-by-event simulation."""

import random
from collections import defaultdict

from formtide.operators.field_errors import (
    select_field_edits,
    compute_field_error_state,
    compute_final_error_state,
)
from formtide.operators.interactions import (
    assign_drag_episodes,
    summarize_drag_episodes,
    get_first_impressions,
    movement_flags,
    select_pointer_events,
    select_scroll_samples,
    select_submit_events,
    suppress_in_flight,
)
from formtide.operators.preferences import get_latest_preferences, join_preferences_asof
from formtide.operators.records import assemble_records
from formtide.operators.sessions import sessionize
from formtide.sources.tables import (
    FIELD_EVENTS,
    FORM_ENTRIES,
    LANGUAGE_CHANGES,
    PAGE_LOADS,
    UI_EVENTS,
)
from tests.support import at, make_event, make_df, make_log_row, to_sorted_tuples


def test_scroll_comparisons_are_strict(spark):
    offsets = [250, 250, 100, 100.5, 200, 300, 299]
    events_df = make_df(
        spark,
        UI_EVENTS,
        [make_event(n, n, "scroll", y=y) for n, y in enumerate(offsets)],
    )
    flags_df = movement_flags(select_scroll_samples(events_df)).select(
        "event_id", "past_threshold", "advancing"
    )
    assert [row[1:] for row in to_sorted_tuples(flags_df)] == [
        (True, True),
        (True, False),
        (False, False),
        (True, False),
        (True, False),
        (True, True),
        (True, False),
    ]


def test_drags_are_anchored_at_pointer_down(spark):
    actions = [
        ("move", 10, 0),
        ("down", 100, 50),
        ("move", 90, 50),
        ("move", 140, 70),
        ("down", 20, 5),
    ]
    actions += [("move", 21, 5), ("leave", 21, 3), ("move", 30, 3), ("down", 30, 3)]
    rows = [
        make_event(n, n, kind, x=x, base=base)
        for n, (kind, x, base) in enumerate(actions)
    ]
    pointer_df = select_pointer_events(make_df(spark, UI_EVENTS, rows))
    moves_df = assign_drag_episodes(pointer_df).select("event_id", "episode", "target")
    assert to_sorted_tuples(moves_df) == [(2, 1, 70), (3, 1, -30), (5, 2, 3)]
    assert to_sorted_tuples(summarize_drag_episodes(pointer_df)) == [
        (1, 1, at(1), 2, -30, "down", 3.0),
        (1, 2, at(4), 1, 3, "leave", 2.0),
        (1, 3, at(8), 0, None, "open", None),
    ]


def test_input_can_clear_but_not_enter_error_state(spark):
    edits = [
        ("input", "a"),
        ("blur", "a"),
        ("input", ""),
        ("input", "a@b.c"),
        ("input", "a"),
    ]
    rows = [
        make_event(n, n, kind, field_name="email", field_value=v)
        for n, (kind, v) in enumerate(edits)
    ]
    states_df = compute_field_error_state(
        select_field_edits(make_df(spark, FIELD_EVENTS, rows))
    )
    assert to_sorted_tuples(states_df.select("event_id", "checked", "error_code")) == [
        (0, False, None),
        (1, True, "email"),
        (2, True, "required"),
        (3, True, None),
        (4, False, None),
    ]


def test_asof_join_uses_latest_preference_strictly_before_load(spark):
    preferences = [(3, 10, "en"), (1, 20, "pt"), (2, 20, "fr"), (4, 30, "")]
    rows = [
        make_log_row(second, event_id=event_id, lang=lang)
        for event_id, second, lang in preferences
    ]
    changes_df = make_df(
        spark,
        LANGUAGE_CHANGES,
        [*rows, make_log_row(0, event_id=9, user_id=None, lang="en")],
    )
    loads = [
        *(make_log_row(s, load_id=s) for s in (10, 11, 21, 31)),
        make_log_row(40, load_id=40, user_id=None),
    ]
    joined_df = join_preferences_asof(make_df(spark, PAGE_LOADS, loads), changes_df)
    assert to_sorted_tuples(joined_df.select("load_id", "change_id", "lang")) == [
        (10, None, "es"),
        (11, 3, "en"),
        (21, 2, "fr"),
        (31, 4, "es"),
        (40, None, "es"),
    ]
    assert to_sorted_tuples(get_latest_preferences(changes_df)) == [(1, at(30), 4, "")]


def test_keeps_only_first_impression_per_item(spark):
    intersections = [
        ("a", False),
        ("a", True),
        ("b", True),
        ("a", False),
        ("a", True),
        ("c", False),
    ]
    rows = [
        make_event(n, n, "intersect", item=item, visible=v)
        for n, (item, v) in enumerate(intersections)
    ]
    impressions_df = get_first_impressions(make_df(spark, UI_EVENTS, rows))
    assert to_sorted_tuples(impressions_df.select("item", "event_id")) == [
        ("a", 1),
        ("b", 2),
    ]


def test_duplicate_fields_use_last_entry_even_if_null(spark):
    entries = [
        ("name", "first"),
        ("email", "a@b.c"),
        ("name", " last "),
        ("email", None),
        ("Phone", "1"),
    ]
    rows = [
        {
            "submission_id": 1,
            "pos": pos,
            "field_name": name,
            "field_value": value,
            "received_at": at(-pos),
        }
        for pos, (name, value) in enumerate(entries)
    ]
    records_df = assemble_records(make_df(spark, FORM_ENTRIES, rows))
    assert to_sorted_tuples(records_df.drop("revision")) == [
        (1, " last ", "", "", "", "", at(0))
    ]


def test_gap_equal_to_timeout_continues_session(spark):
    seconds = [1799, 3599, 5399, 7199.000001]
    events_df = make_df(
        spark,
        UI_EVENTS,
        [make_event(n, second, "nav") for n, second in enumerate(seconds)],
    )
    assert to_sorted_tuples(
        sessionize(events_df, "user_id", {"clicks": events_df.kind == "nav"})
    ) == [
        (1, 1, at(1799), at(5399), 3),
        (1, 2, at(7199.000001), at(7199.000001), 1),
    ]


def make_random_log(make_columns):
    """Return random events in event-time order, plus a shuffled copy containing duplicates."""
    rng = random.Random(0)
    rows = [
        make_event(
            event_id,
            rng.randrange(40),
            load_id=rng.choice([0, rng.randrange(20)]),
            **make_columns(rng),
        )
        for event_id in range(1500)
    ]
    rows_with_duplicates = rows + rows[::7]
    return sorted(rows, key=lambda row: (row["ts"], row["event_id"])), rng.sample(
        rows_with_duplicates, len(rows_with_duplicates)
    )


def test_page_rules_match_simulation(spark, tiny_hot_keys):
    kinds = ["scroll", "down", "up", "leave", "settle", *["move", "submit"] * 4]
    ordered_rows, shuffled_rows = make_random_log(
        lambda rng: {"kind": rng.choice(kinds)}
        | {name: rng.randrange(400) for name in ("x", "y", "base")}
    )
    offsets = defaultdict(int)
    anchors = {}
    in_flight = {}
    expected_advancing = []
    expected_targets = []
    expected_blockers = []
    for row in ordered_rows:
        event_id = row["event_id"]
        load_id = row["load_id"]
        match row["kind"]:
            case "scroll":
                expected_advancing.append(
                    (event_id, row["y"] > max(200, offsets[load_id]))
                )
                offsets[load_id] = row["y"]
            case "down":
                anchors[load_id] = row
            case "up" | "leave":
                anchors.pop(load_id, None)
            case "move" if load_id in anchors:
                expected_targets.append(
                    (
                        event_id,
                        anchors[load_id]["base"]
                        - 2 * (row["x"] - anchors[load_id]["x"]),
                    )
                )
            case "submit":
                expected_blockers.append((event_id, in_flight.get(load_id)))
                in_flight.setdefault(load_id, event_id)
            case "settle":
                in_flight.pop(load_id, None)

    events_df = make_df(spark, UI_EVENTS, shuffled_rows)
    for result_df, column, expected in [
        (
            movement_flags(select_scroll_samples(events_df)),
            "advancing",
            expected_advancing,
        ),
        (
            assign_drag_episodes(select_pointer_events(events_df)),
            "target",
            expected_targets,
        ),
        (
            suppress_in_flight(select_submit_events(events_df)),
            "blocked_by",
            expected_blockers,
        ),
    ]:
        assert to_sorted_tuples(result_df.select("event_id", column)) == sorted(
            expected
        )


def test_field_errors_match_simulation(spark, tiny_hot_keys):
    ordered_rows, shuffled_rows = make_random_log(
        lambda rng: {
            "kind": rng.choice(["input", "input", "blur"]),
            "field_name": rng.choice(["name", "service"]),
            "field_value": rng.choice(["", " ", None, "filled"]),
        }
    )
    in_error, expected = defaultdict(bool), []
    for row in ordered_rows:
        field_key = row["load_id"], row["field_name"]
        checked = in_error[field_key] or row["kind"] == "blur"
        in_error[field_key] = checked and row["field_value"] != "filled"
        expected.append((row["event_id"], checked, in_error[field_key]))

    edits_df = select_field_edits(make_df(spark, FIELD_EVENTS, shuffled_rows))
    states_df = compute_field_error_state(edits_df).select(
        "event_id", "checked", "in_error"
    )
    assert to_sorted_tuples(states_df) == sorted(expected)
    final_df = compute_final_error_state(edits_df).select(
        "load_id", "field_name", "in_error"
    )
    assert to_sorted_tuples(final_df) == sorted(
        (*field_key, state) for field_key, state in in_error.items()
    )
