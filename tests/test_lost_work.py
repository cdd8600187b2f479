"""Jobs return the same rows when shuffle outputs and cached blocks are dropped to simulate executor loss."""

import random
import threading
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError

from demandtide.catalog import get_jobs
from demandtide.operators import joins
from tests.support import LARGE_DATA_CONF, assert_same_rows, sql_conf


@contextmanager
def losing_work(spark):
    """Continually evict cached blocks and unregister one completed map output per new shuffle while active."""
    env = spark.sparkContext._jsc.sc().env()
    tracker = env.mapOutputTracker()
    block_manager = env.blockManager()
    rng = random.Random(0)
    stop_event = threading.Event()
    affected_shuffle_ids = set()

    def get_shuffle_ids():
        return {
            int(shuffle_id)
            for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
        }

    def inject_faults(existing_shuffle_ids):
        while not stop_event.wait(0.005):
            for shuffle_id in (
                get_shuffle_ids() - existing_shuffle_ids - affected_shuffle_ids
            ):
                # Spark may clean a shuffle up at any moment.
                with suppress(Py4JJavaError):
                    if n_outputs := tracker.getNumAvailableOutputs(shuffle_id):
                        tracker.unregisterMapOutput(
                            shuffle_id,
                            rng.randrange(n_outputs),
                            block_manager.shuffleServerId(),
                        )
                        affected_shuffle_ids.add(shuffle_id)
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                block_manager.removeRdd(rdd_id)

    thread = threading.Thread(target=inject_faults, args=[get_shuffle_ids()])
    thread.start()
    try:
        yield affected_shuffle_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "order_batches_append",
        "order_lines_load",
        "harmonic_fit",
        "daily_csv_merge",
        "stream_order_totals",
    ],
)
def test_results_are_unchanged_after_simulated_executor_loss(
    spark, small_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "HOT_KEY_MIN_ROWS", 0)
    expected = get_jobs()[name](spark, small_dir).toArrow()
    with sql_conf(spark, LARGE_DATA_CONF), losing_work(spark) as affected_shuffle_ids:
        actual = get_jobs()[name](spark, small_dir).toArrow()
    assert affected_shuffle_ids
    assert_same_rows(actual, expected)
