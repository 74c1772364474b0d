import pytest

from formtide.registry import JOBS
from formtide.sources.tables import TABLES
from tests.support import assert_same_rows, to_sorted_tuples, write_site

LOG_TABLE_NAMES = {table.name for table in TABLES if " ts " in table.schema} | {
    "form_entries"
}


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job with every log row duplicated and checks its output."""

    def assert_job_output(job, expected, where="true", **tables):
        input_tables = {
            name: rows * 2 if name in LOG_TABLE_NAMES else rows
            for name, rows in tables.items()
        }
        result = JOBS[job](spark, write_site(tmp_path / job, **input_tables))
        assert_same_rows(to_sorted_tuples(result.where(where)), expected)

    return assert_job_output
