"""Test the corpus jobs' exactly computed columns against reference SQL on sample and edge-case documents."""

import pytest

from demandtide.llm import jobs
from tests.llm.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    jobs.line_quality_report: "text_measures",
    jobs.contamination_report: "benchmark_overlap",
    jobs.source_mix: "source_targets",
    jobs.secret_report: "signature_counts",
    jobs.jaccard_link_report: "jaccard_components",
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir)
