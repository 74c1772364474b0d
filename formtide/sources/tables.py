"""The raw tables of a site, each stored as ``<data_dir>/<name>.parquet``.

Logs are delivered at least once, so they may contain exact duplicates. Jobs therefore select the id
and the few columns they need before calling ``distinct()``. Duplicates are removed map-side,
however many there are, and large text columns stay out of the shuffle.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from formtide.functions.times import to_micros, micros_between

LATENESS_ALLOWANCE = timedelta(minutes=10)

# Browser timestamps can tie and ids are not chronological, so the sort key needs both.
EVENT_ORDER = ("ts", "event_id")
REQUEST_ORDER = ("ts", "request_id")


@dataclass(frozen=True)
class Table:
    """A raw table definition. Rows that match on the ``identity`` columns are duplicates."""

    name: str
    identity: tuple[str, ...]
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` without deduplicating it."""
        return self.read_path(spark, self.path(data_dir))

    def read_path(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read ``path`` using this table's schema."""
        return spark.read.schema(self.schema).format(file_format).load(path)


def is_late_arrival(allowed_lateness: timedelta = LATENESS_ALLOWANCE) -> Column:
    """Return whether a row arrived more than ``allowed_lateness`` after its browser timestamp."""
    return micros_between("ts", "received_at") > to_micros(allowed_lateness)


_BROWSER_COLUMNS = "user_id bigint, load_id bigint, ts timestamp, received_at timestamp"
_PAGE_COLUMNS = "release_id bigint, stored_lang string, has_selector boolean"

QUOTE_REQUESTS = Table(
    "quote_requests",
    ("request_id",),
    f"request_id bigint, {_BROWSER_COLUMNS}, {_PAGE_COLUMNS}, "
    "name string, email string, phone string, service string, message string",
)
DELIVERY_RESPONSES = Table(
    "delivery_responses",
    ("request_id",),
    "request_id bigint, ts timestamp, received_at timestamp, http_status int, body string",
)
FORM_ENTRIES = Table(
    "form_entries",
    ("submission_id", "pos"),
    "submission_id bigint, pos int, field_name string, field_value string, received_at timestamp",
)
POSTED_PAYLOADS = Table(
    "posted_payloads",
    ("post_id",),
    "post_id bigint, received_at timestamp, origin_host string, body string",
)
LEAD_REVIEWS = Table(
    "lead_reviews",
    ("review_id",),
    "review_id bigint, request_id bigint, reviewed_at timestamp, verdict string",
)
PAGE_LOADS = Table(
    "page_loads",
    ("load_id",),
    f"{_BROWSER_COLUMNS}, {_PAGE_COLUMNS}, device string, referrer string",
)
LANGUAGE_CHANGES = Table(
    "language_changes",
    ("event_id",),
    f"event_id bigint, {_BROWSER_COLUMNS}, lang string",
)
UI_EVENTS = Table(
    "ui_events",
    ("event_id",),
    f"event_id bigint, {_BROWSER_COLUMNS}, "
    "kind string, item string, visible boolean, y double, x int, base int",
)
FIELD_EVENTS = Table(
    "field_events",
    ("event_id",),
    f"event_id bigint, {_BROWSER_COLUMNS}, kind string, field_name string, field_value string",
)
LOCALE_BUNDLES = Table(
    "locale_bundles",
    ("bundle_id",),
    "bundle_id bigint, release_id bigint, lang string, bundle string",
)
FORM_FIELDS = Table(
    "form_fields",
    ("field_id",),
    "field_id bigint, release_id bigint, pos int, field_name string, control_type string, "
    "is_required boolean, min_length int, max_length int, value_pattern string, "
    "choices array<struct<code string, label string>>",
)
SERVICE_CARDS = Table(
    "service_cards",
    ("card_id",),
    "card_id bigint, release_id bigint, pos int, title string, features array<string>",
)

TABLES = (
    QUOTE_REQUESTS,
    DELIVERY_RESPONSES,
    FORM_ENTRIES,
    POSTED_PAYLOADS,
    LEAD_REVIEWS,
    PAGE_LOADS,
    LANGUAGE_CHANGES,
    UI_EVENTS,
    FIELD_EVENTS,
    LOCALE_BUNDLES,
    FORM_FIELDS,
    SERVICE_CARDS,
)
