"""Compare each job with its reference SQL, where it has one, on sample, edge-case and empty tables."""

from functools import partial

import pytest

from tallyhouse import jobs
from tallyhouse.expected import statements
from tests.support import assert_matches_sql, get_physical_plan, write_sources

JOBS_WITH_SQL = [name for name in jobs.__all__ if name in statements()]
JOBS_WITHOUT_SQL = [name for name in jobs.__all__ if name not in statements()]


def check_job(spark, sources, job, tables):
    result_df = getattr(jobs, job)(spark, sources[tables])
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_physical_plan(result_df)
    assert_matches_sql(result_df, job, sources[tables])


@pytest.fixture(scope="module")
def sources(data_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_sources(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, sources, side_by_side, job, tables):
    side_by_side(partial(check_job, spark, sources))


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_handles_empty_tables(
    spark, sources, side_by_side, job
):
    fixed_row_counts = {"fit_weight_tuning": 2, "price_model_release": 6}

    def check_row_count(job):
        assert getattr(jobs, job)(
            spark, sources["empty"]
        ).count() == fixed_row_counts.get(job, 0)

    side_by_side(check_row_count)
