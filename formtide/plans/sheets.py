"""Export accepted requests as CSV sheets for staff, partitioned by service and week."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit, when

from formtide.functions.text import null_to_empty
from formtide.functions.times import to_utc_week_start
from formtide.operators.timeline import Timeline, running_total
from formtide.plans.leads import read_channel_records
from formtide.sources.files import (
    iter_committed_folders,
    is_own,
    mark_committed,
    glob_paths,
    name_of,
    make_run_scoped_name,
    remove_own,
)
from formtide.workspace import materialize, new_workspace_path, release_stages

FREE_TEXT_FIELDS = ("name", "email", "phone", "message")

_SHEET_KEY = ["service", "week_start", "sheet_no"]
_SORT_COLUMNS = ["received_at", "channel", "record_id"]
_SHEET_COLUMNS = ["row_no", *_SORT_COLUMNS, *FREE_TEXT_FIELDS]
_SCHEMA = (
    "row_no int, received_at timestamp, channel string, record_id bigint, name string, "
    "email string, phone string, message string, service string, week_start date, sheet_no int"
)
# Use RFC 4180 quoting. By default, Spark escapes with backslashes and trims values.
_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def request_sheet_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheet_rows: int = 50_000,
) -> DataFrame:
    """Export the accepted requests of all channels as weekly CSV sheets, and read them back.

    Records for each service and week are paginated in arrival order, ``sheet_rows`` per sheet.
    Text is preserved as entered, apart from escaping to prevent formula injection.
    """
    out_dir = out_dir or new_workspace_path(spark, "sheets")
    records = reduce(DataFrame.unionByName, read_channel_records(spark, data_dir))
    accepted = records.where(col("violations") == "").select(
        "service", *_SORT_COLUMNS, *FREE_TEXT_FIELDS
    )
    accepted = materialize(accepted)
    write_sheets(paginate(accepted, sheet_rows), out_dir)
    release_stages(accepted)
    return read_sheets(spark, out_dir)


def escape_formula(value: Column) -> Column:
    """Prefix a value with an apostrophe if a spreadsheet could interpret it as a formula."""
    return when(value.rlike(r"\A[=+\-@\t\n]"), concat(lit("'"), value)).otherwise(value)


def paginate(records: DataFrame, sheet_rows: int) -> DataFrame:
    """Add ``week_start``, ``sheet_no`` and ``row_no``. Duplicate records are counted once."""
    if sheet_rows < 1:
        raise ValueError("A sheet must hold at least one record.")
    weekly_records = records.withColumn("week_start", to_utc_week_start("received_at"))
    numbered = Timeline.of_log(weekly_records, _SHEET_KEY[:2], _SORT_COLUMNS).scan(
        place=running_total(lit(1))
    )
    row_offset = col("place") - 1
    indices = {
        "sheet_no": floor(row_offset / sheet_rows),
        "row_no": row_offset % sheet_rows,
    }
    paginated = numbered.with_columns(
        **{name: (index + 1).cast("int") for name, index in indices.items()}
    )
    return paginated.to_frame().drop("place")


def write_sheets(paginated: DataFrame, out_dir: str) -> str:
    """Write one file per sheet to a new numbered folder under ``out_dir`` and return its path.

    Once committed, the export supersedes all previous ones, so readers never mix sheets from two
    exports. Superseded exports from the current run are deleted; others are left to their owner.
    """
    spark = paginated.sparkSession
    previous_exports = glob_paths(spark, f"{out_dir}/export-{'[0-9]' * 6}-*")
    export_number = (
        int(name_of(previous_exports[0]).split("-")[1]) + 1 if previous_exports else 1
    )
    export_dir = f"{out_dir}/{make_run_scoped_name(f'export-{export_number:06d}')}"
    escaped = paginated.withColumns(
        {name: escape_formula(col(name)) for name in FREE_TEXT_FIELDS}
    )
    sheets = escaped.select(*_SHEET_KEY, *_SHEET_COLUMNS).repartition(*_SHEET_KEY)
    writer = sheets.sortWithinPartitions(*_SHEET_KEY, "row_no").write.partitionBy(
        _SHEET_KEY
    )
    writer.options(maxRecordsPerFile=0, **_CSV_OPTIONS).csv(export_dir)
    mark_committed(spark, export_dir)
    for superseded_dir in filter(is_own, previous_exports):
        remove_own(spark, superseded_dir)
    return export_dir


def read_sheets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest committed export under ``out_dir``, leaving formula escaping in place."""
    export_dir = next(iter_committed_folders(spark, out_dir, "export-"), None)
    if export_dir is None:
        raise FileNotFoundError(f"{out_dir} holds no complete export.")
    # charToEscapeQuoteEscaping defaults to NUL (unset), so the parser would drop NULs from values.
    reader = spark.read.options(
        charToEscapeQuoteEscaping='"', mode="FAILFAST", **_CSV_OPTIONS
    )
    sheets = reader.csv(export_dir, _SCHEMA)
    text_columns = (null_to_empty(col(name)).alias(name) for name in FREE_TEXT_FIELDS)
    return sheets.select(
        "channel", "record_id", *_SHEET_KEY, "row_no", "received_at", *text_columns
    )
