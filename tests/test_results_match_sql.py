"""Compare each job with its reference SQL query on realistic, adversarial and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tableguard.crosscheck import has_sql
from tableguard.jobs import JOBS
from tests.support.compare import assert_matches_sql


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected job. Jobs are mostly idle on input this small, so they run concurrently."""
    tests = [item for item in request.session.items if item.path == request.path]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_sql, JOBS)))
def test_job_matches_reference_sql(name, results, data_dir, empty_dir):
    result = results[name].result()
    assert_matches_sql(result, data_dir, name)
    assert result.num_rows > 0 or data_dir == empty_dir
