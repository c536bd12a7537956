"""Run every job end to end on three datasets.

The sample dataset uses the default configuration. The edge-case dataset (``awkward_dir``) uses tiny
thresholds, so that every operator takes its code path for hot keys and large lookups, and a time
zone with daylight saving time. The third dataset is empty.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from homesift.catalog import jobs, get_sql_definition
from homesift.session import configured
from tests.builders import TINY_LIMITS
from tests.compare import assert_matches_definition

JOBS = jobs()
SPARK_CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": {**TINY_LIMITS, "spark.sql.session.timeZone": "Europe/Prague"},
    "empty_dir": {},
}
# Jobs without a SQL definition have dedicated tests on the sample dataset.
JOB_DATASET_CASES = [
    (name, data)
    for data in SPARK_CONF_BY_DATASET
    for name in JOBS
    if get_sql_definition(JOBS[name]) or data != "sample_dir"
]


@pytest.fixture(scope="module")
def runs(
    request: pytest.FixtureRequest, spark
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, since a single small job leaves most cores idle."""

    def check_job(name: str, data: str, data_dir: str) -> None:
        session = spark.newSession()
        with configured(session, SPARK_CONF_BY_DATASET[data]):
            result_df = JOBS[name](session, data_dir)
            if get_sql_definition(JOBS[name]):
                assert_matches_definition(result_df, JOBS[name], data_dir)
            else:
                assert bool(result_df.collect()) == (data != "empty_dir")

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            check_job, **case, data_dir=request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), JOB_DATASET_CASES)
def test_job_matches_sql_definition(runs, name, data):
    runs[name, data].result()
