"""Test per-source size targets and the Pareto sampling used to meet them."""

import math
import random

import pytest
from pyspark.sql import functions as F

from demandtide.functions.draws import DEFAULT_SEED, RandomSampler
from demandtide.llm.mixing import Mixture, assign_cyclic_weights
from demandtide.runtime import create_small_df
from tests.llm.support import assert_no_python_udfs, collect_sorted_by_id
from tests.support import LARGE_DATA_CONF, sql_conf

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(spark, sizes_by_source):
    source_size_pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "word " * size, source)
        for doc_id, (source, size) in enumerate(source_size_pairs)
    ]
    return create_small_df(spark, rows, "doc_id bigint, text string, source string")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = make_corpus(
        spark, {source: [1] for source in (None, "b", "𝔴", "ｗ", "B")}
    )
    assert dict(assign_cyclic_weights(docs_df, [5, 2, 1]).collect()) == {
        "B": 5,
        "b": 2,
        "ｗ": 1,
        "𝔴": 5,
        None: 2,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs_df = make_corpus(
        spark, {"a": [10], "b": [10] * 3, "c": [10] * 6, "unweighted": [10, 10]}
    )
    weights_df = create_small_df(
        spark, [("a", 5.0), ("b", 2.0), ("c", 1.0)], WEIGHTS_SCHEMA
    )
    totals_df = (
        Mixture(weights_df)
        .allocate(docs_df)
        .groupBy("source", "target")
        .agg(F.sum("taken"))
    )
    assert sorted(totals_df.collect()) == [
        ("a", 20, 20),
        ("b", 60, 60),
        ("c", 100, 100),
        ("unweighted", 0, 0),
    ]


def test_samples_each_source_in_pareto_rank_order(spark):
    rng = random.Random(1)
    docs_df = make_corpus(
        spark,
        {
            source: [rng.randrange(80) for _ in range(n)]
            for source, n in (("a", 900), ("b", 500), (None, 700))
        },
    )
    with sql_conf(spark, LARGE_DATA_CONF):
        allocated_df = Mixture(
            assign_cyclic_weights(docs_df, [5, 2, 1]), share=1.2
        ).allocate(docs_df.repartition(5))
        rows = allocated_df.withColumn(
            "uniform", RandomSampler(DEFAULT_SEED, "doc_id", "size").uniform("mix")
        ).collect()
    assert_no_python_udfs(allocated_df)
    for source in ("a", "b", None):
        source_rows = [row for row in rows if row.source == source and row.size]
        full_copies, remaining = divmod(
            round(source_rows[0].target), source_rows[0].source_size
        )
        for row in sorted(
            source_rows,
            key=lambda row: row.uniform / (1 - row.uniform) / math.log1p(row.size),
        ):
            assert row.copies == full_copies + (2 * remaining > row.size)
            remaining -= row.size
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 40.5
        )


def test_inclusion_odds_follow_preference_weights(spark):
    docs_df = make_corpus(spark, {"a": [5] * 4000})
    mixture = Mixture(
        assign_cyclic_weights(docs_df, [1]),
        share=0.5,
        preference=lambda size: 1 + F.col("doc_id") % 2 * 8,
    )
    copies = collect_sorted_by_id(mixture.allocate(docs_df), "copies")
    assert sum(copies) == 2000
    assert sum(copies[1::2]) / 2000 == pytest.approx(0.75, abs=0.03)


def test_sample_contains_allocated_copies(spark):
    docs_df = make_corpus(spark, {"a": range(1, 30), "b": range(60)})
    mixture = Mixture(assign_cyclic_weights(docs_df, [5, 2]))
    allocations = collect_sorted_by_id(mixture.allocate(docs_df), "doc_id", "copies")
    sampled_df = mixture.draw(
        docs_df.repartition(3).withColumns(
            {"size": F.lit("x"), "copy": F.lit("x"), "a.b": F.lit(1)}
        )
    )
    assert sampled_df.columns == [*docs_df.columns, "size", "copy", "a.b"]
    assert sorted(sampled_df.select("doc_id", "copy", "size").collect()) == [
        (doc_id, copy + 1, "x")
        for doc_id, copies in allocations
        for copy in range(copies)
    ]
