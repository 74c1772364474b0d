"""Check jobs against their SQL definitions on three datasets, and smoke-test jobs without one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from formtide.definitions import get_definition_names
from formtide.operators.skew import HOT_KEY_ROWS_SETTING
from formtide.registry import JOBS
from tests.messy_site import generate_messy_site
from tests.support import assert_matches_definition, write_site

DEFINED_JOBS = [name for name in JOBS if name in get_definition_names()]
OTHER_JOBS = [name for name in JOBS if name not in DEFINED_JOBS]


@pytest.fixture(scope="module")
def sites(spark, sample_data, tmp_path_factory):
    return {
        "sample": str(sample_data / "sf0.01"),
        "messy": write_site(
            tmp_path_factory.mktemp("messy"), **generate_messy_site(seed=1)
        ),
        "empty": write_site(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, sites):
    """Run the selected cases concurrently, since one small job leaves most cores idle.

    The messy site uses a hot-key threshold of 24 rows to exercise slicing and salting.
    """
    skew_session = spark.newSession()
    skew_session.conf.set(HOT_KEY_ROWS_SETTING, "24")

    def run_job(site, name):
        return JOBS[name](
            skew_session if site == "messy" else spark, sites[site]
        ).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["site"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("site", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_result_matches_sql_definition(results, sites, site, name):
    assert_matches_definition(results[site, name].result(), name, sites[site])


@pytest.mark.parametrize("site", ["messy", "empty"])
@pytest.mark.parametrize("name", OTHER_JOBS)
def test_jobs_without_sql_handle_messy_and_empty_input(results, site, name):
    assert (results[site, name].result().num_rows > 0) == (site == "messy")
