"""Build a distributed suffix array over many sequences and find repeats via longest common prefix (LCP) intervals.

The input has one row per element: its ``position`` (unique, and consecutive within a sequence), the exclusive
``end`` position of its sequence, and its ``rank`` in the alphabet. Suffixes never extend past ``end``.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from demandtide.llm.documents import common_prefix_length
from demandtide.llm.lookups import materialize_with_salt
from demandtide.runtime import create_small_df
from demandtide.sources.scratch import Materializer

# Number of prefix doublings between ranking passes, so a key holds up to KEY_RANKS ranks.
DOUBLINGS_PER_RANKING = 4
KEY_RANKS = 1 << DOUBLINGS_PER_RANKING

# Number of adjacent suffixes scanned per task, and number of blocks whose open intervals each later pass merges.
BLOCK_SUFFIXES, BLOCKS_PER_PASS = 1 << 16, 256

_INTERVAL_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("index", "position", "lcp", "source")}
)


def rank_by_key(salted: DataFrame, key_col: str, min_count: int = 1) -> DataFrame:
    """Add a ``rank`` with the same ordering and ties as ``key_col``. Materialize the result before reusing it.

    Keys with fewer than ``min_count`` rows are dropped. Only distinct keys are sorted, and ``salt`` is part of
    the join key when joining them back, so a hot key stays spread across many tasks.
    """
    keys = salted.groupBy(key_col).agg(
        F.collect_set("salt").alias("salts"), F.count("*").alias("n")
    )
    ranks = (
        keys.where(F.col("n") >= min_count)
        .orderBy(key_col)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    salted_ranks = ranks.select(key_col, "rank", F.explode("salts").alias("salt")).hint(
        "shuffle_hash"
    )
    return salted.join(salted_ranks, [key_col, "salt"]).drop("salt")


def build_suffix_array(
    elements: DataFrame, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Return the suffixes (sort ``index``, ``position``, ``lcp`` with the previous suffix) and their count."""
    levels = _run_prefix_doubling(elements, materialize)
    covered = reduce(
        DataFrame.unionByName, (level.where("is_covered") for level in levels.values())
    )
    size = (F.col("end") - F.col("position")).alias("size")
    adjacent_pairs, count = _pair_adjacent_suffixes(
        covered.select(_extend_rank_history().alias("history"), "position", size),
        materialize,
    )
    return _compute_lcp(adjacent_pairs, levels), count


def find_longest_previous_matches(
    suffixes: DataFrame,
    count: int,
    materialize: Materializer,
    block_size: int = BLOCK_SUFFIXES,
) -> DataFrame:
    """Return the ``length`` and ``source`` of the longest earlier match for each ``position`` that starts a repeat.

    The suffixes in an LCP interval are the occurrences of one repeat. Intervals are closed bottom-up, and only
    the earliest occurrence in each propagates to its parent. Each task closes the intervals within its block
    and emits one row to the next pass for each interval that crosses the block boundary.
    """
    sentinel = suffixes.sparkSession.range(1).selectExpr(
        f"{count + 1}L as index", "-1L as position", "0L as lcp"
    )
    open_intervals = suffixes.unionByName(sentinel)
    block_span = block_size
    matches = []
    while True:
        blocks = open_intervals.withColumn(
            "block", F.expr(f"index div {block_span}L")
        ).groupBy("block")
        intervals = materialize(
            blocks.applyInArrow(_close_intervals, from_arrow_schema(_INTERVAL_SCHEMA))
        )
        matches.append(
            intervals.where("source is not null").selectExpr(
                "position", "lcp as length", "source"
            )
        )
        if block_span > count + 1:
            return reduce(DataFrame.union, matches)
        open_intervals = intervals.where("source is null").drop("source")
        block_span = block_span * BLOCKS_PER_PASS


def _run_prefix_doubling(
    elements: DataFrame, materialize: Materializer
) -> dict[int, DataFrame]:
    """Build a sort ``key`` over each suffix's first 2, 4, 8, ... elements by prefix doubling (Manber and Myers, 1993).

    A key is doubled by appending the key that starts where it ends, which needs only the suffix's own sequence.
    Replacing keys with ranks requires a global sort, so it is deferred until they hold ``KEY_RANKS`` ranks.
    Returns one level per width, the number of elements a rank represents. Once a key spans a whole sequence
    (``is_covered``), that sequence is excluded from later levels.
    """
    sequence_window = Window.partitionBy("end").orderBy("position")
    max_length = elements.agg(F.max(F.col("end") - F.col("position"))).first()[0] or 0
    df = elements.select("position", "end", "rank", F.array("rank").alias("history"))
    levels, width = {}, 1
    while True:
        is_covered = (
            F.col("end") - F.first("position").over(sequence_window)
            <= width * KEY_RANKS
        )
        df = df.select(
            "position",
            "end",
            "history",
            F.array("rank").alias("key"),
            is_covered.alias("is_covered"),
        )
        for doubling in range(DOUBLINGS_PER_RANKING):
            next_key = F.lead("key", width << doubling).over(sequence_window)
            df = df.withColumn("key", F.concat("key", F.coalesce(next_key, F.array())))
        level = levels[width] = materialize_with_salt(df, materialize)
        width *= KEY_RANKS
        if width >= max_length:
            return levels
        df = rank_by_key(level.where("not is_covered"), "key").withColumn(
            "history", _extend_rank_history()
        )


def _extend_rank_history() -> Column:
    """Return the ranks of a suffix's consecutive, increasingly wide segments, up to the end of its ``key``.

    The result is a sort key that is comparable across levels. ``history`` already covers the key's first rank.
    """
    return F.concat("history", F.slice("key", 2, KEY_RANKS))


def _pair_adjacent_suffixes(
    suffixes: DataFrame, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Return each suffix with its sort ``index`` and its predecessor's position (``other``), plus the suffix count.

    ``n_equal`` is the common prefix length of the two rank histories, and ``limit`` is the shorter suffix's length.
    Each range partition is sorted by one task. Only its row count and last suffix are collected to the driver.
    """
    partitioned = materialize(
        suffixes.repartitionByRange("history", "position").withColumn(
            "part", F.spark_partition_id()
        )
    )
    suffix = F.struct("history", "position", "size")
    partition_stats = sorted(
        partitioned.groupBy("part")
        .agg(F.count("*").alias("n"), F.max(suffix).alias("last"))
        .collect()
    )
    offsets = list(accumulate((row.n for row in partition_stats), initial=0))
    boundaries = create_small_df(
        suffixes.sparkSession,
        zip(
            (row.part for row in partition_stats),
            offsets,
            [None, *(row.last.asDict() for row in partition_stats)],
        ),
        "part int, offset bigint, before struct<history: array<bigint>, position: bigint, size: bigint>",
    )
    window = Window.partitionBy("part").orderBy("history", "position")
    index = F.col("offset") + F.row_number().over(window)
    previous = F.coalesce(F.lag(suffix).over(window), "before")
    paired = partitioned.join(F.broadcast(boundaries), "part").withColumns(
        {"index": index, "previous": previous}
    )
    adjacent_pairs = paired.select(
        "index",
        "position",
        F.col("previous.position").alias("other"),
        F.coalesce(
            common_prefix_length(F.col("history"), F.col("previous.history")), F.lit(0)
        ).alias("n_equal"),
        F.least("size", "previous.size").alias("limit"),
    )
    return materialize(adjacent_pairs), offsets[-1]


def _compute_lcp(adjacent_pairs: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Compute the ``lcp`` of the suffixes at ``position`` and ``other``.

    The rank histories give the exact LCP unless they first differ at a rank that represents several elements.
    In that case, the LCP is refined by comparing keys from successively narrower levels.
    """
    n_equal = F.col("n_equal")
    lcp = F.col("lcp")
    limit = F.col("limit")
    widths = [1, *(width for width in levels for _ in range(KEY_RANKS - 1))]
    mismatch_width = F.lit([*widths, 1])[n_equal]
    matched_length = F.lit(list(accumulate(widths, initial=0)))[n_equal]
    lower_bounds = adjacent_pairs.withColumn("lcp", F.least(matched_length, limit))
    is_exact = (mismatch_width == 1) | (lcp == limit)
    pairs = lower_bounds.where(F.lit(False))
    for width in reversed(list(levels)[:-1]):
        pairs = pairs.union(
            lower_bounds.where(~is_exact & (mismatch_width == width * KEY_RANKS))
        )
        keys = levels[width].where("not is_covered").select("position", "key")
        for side in ("position", "other"):
            lookup_position = F.col(side) + F.least(lcp, limit - 1)
            pairs = pairs.withColumn("at", lookup_position).join(
                keys.toDF("at", f"{side}_key"), "at"
            )
        n_matching_ranks = common_prefix_length(
            F.col("position_key"), F.col("other_key")
        )
        pairs = pairs.withColumn(
            "lcp", F.least(lcp + n_matching_ranks * width, limit)
        ).select(lower_bounds.columns)
    return pairs.union(lower_bounds.where(is_exact)).select("index", "position", "lcp")


def _close_intervals(block: pa.Table) -> pa.Table:
    """Close the LCP intervals contained in one block.

    Output rows with a ``source`` are matches of length ``lcp``. The rest are open intervals, whose ``lcp`` is
    relative to the preceding row.
    """
    columns = block.sort_by("index").select(["index", "position", "lcp"]).to_pydict()
    stack, matches = [], []
    for index, position, lcp in zip(*columns.values()):
        while len(stack) > 1 and stack[-1]["lcp"] >= max(lcp, stack[-2]["lcp"]):
            closed, parent = stack.pop(), stack[-1]
            parent["position"], later_position = sorted(
                (parent["position"], closed["position"])
            )
            if closed["lcp"]:
                matches.append(
                    closed | {"position": later_position, "source": parent["position"]}
                )
        stack.append({"index": index, "position": position, "lcp": lcp})
    return pa.Table.from_pylist(stack + matches, _INTERVAL_SCHEMA)
