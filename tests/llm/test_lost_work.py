"""Test that jobs return the same rows after shuffle output is lost, as happens on executor failure."""

import pytest

from demandtide.llm import jobs
from tests.support import assert_same_rows
from tests.test_lost_work import losing_work

SHUFFLING_JOBS = [
    jobs.deduplicated_lines,
    jobs.near_duplicate_report,
    jobs.source_mix,
    jobs.pseudo_likelihood_scores,
    jobs.jaccard_link_report,
    jobs.token_alignment_report,
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, job):
    expected = job(spark, small_dir).toArrow()
    with losing_work(spark) as injected_failures:
        actual = job(spark, small_dir).toArrow()
    assert injected_failures
    assert_same_rows(actual, expected, tolerance=1e-6)
