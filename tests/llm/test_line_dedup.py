"""Test suffix array construction and deduplication of line runs against brute force."""

import random
from os.path import commonprefix

import corpus_pipeline
from demandtide.llm.jobs import deduplicated_lines
from demandtide.llm.line_dedup import dedup_lines
from demandtide.llm.suffix_array import (
    find_longest_previous_matches,
    build_suffix_array,
)
from demandtide.runtime import create_small_df
from demandtide.sources.scratch import stored
from tests.llm.support import collect_sorted_by_id, documents
from tests.support import sql_conf


def shared(left, right):
    return len(commonprefix([left, right]))


def build_and_verify_suffix_array(spark, sequences):
    """Verify suffix order and LCP against brute force, then return (suffix array, size, suffixes by position)."""
    suffixes, rows = {}, []
    for sequence in sequences:
        start = len(rows)
        rows += [
            (start + offset, start + len(sequence), rank)
            for offset, rank in enumerate(sequence)
        ]
        suffixes |= {
            start + offset: sequence[offset:] for offset in range(len(sequence))
        }

    suffix_array_df, count = build_suffix_array(
        create_small_df(spark, rows, "position bigint, end bigint, rank bigint"), stored
    )
    suffix_array_df = stored(suffix_array_df)
    indexes, positions, lcps = zip(*sorted(suffix_array_df.collect()))
    ordered_suffixes = [suffixes[position] for position in positions]
    assert list(indexes) == list(range(1, count + 1)) and sorted(positions) == sorted(
        suffixes
    )
    assert ordered_suffixes == sorted(suffixes.values())
    assert list(lcps) == list(map(shared, [[], *ordered_suffixes], ordered_suffixes))
    return suffix_array_df, count, suffixes


def test_sorts_suffixes_ending_or_diverging_near_rank_widths_across_partitions(spark):
    long_seq = random.Random(3).choices(range(2), k=600)
    boundary_lengths = (15, 16, 17, 31, 32, 33, 255, 256, 257, 272, 511, 512, 530)
    sequences = [
        long_seq,
        long_seq,
        [1] * 300,
        *(long_seq[:n] for n in boundary_lengths),
        *([*long_seq[:n], 7, 0] for n in boundary_lengths),
    ]
    with sql_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        build_and_verify_suffix_array(spark, sequences)


def test_suffix_order_lcp_and_previous_matches_agree_with_brute_force(spark):
    rng = random.Random(1)
    long_seq = rng.choices(range(3), k=50)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(25)]
    sequences += [
        long_seq,
        long_seq[5:],
        long_seq[:37] + [7] + long_seq[38:],
        [1] * 40,
        [1] * 16,
        [0, 1] * 16,
    ]
    suffix_array_df, count, suffixes = build_and_verify_suffix_array(spark, sequences)

    expected_lengths = {
        pos: max(
            (shared(suffixes[pos], suffixes[prev_pos]) for prev_pos in range(pos)),
            default=0,
        )
        for pos in suffixes
    }
    for block_suffixes in (2, 13, 10_000):
        matches = find_longest_previous_matches(
            suffix_array_df, count, stored, block_suffixes
        ).collect()
        assert sorted(row[:2] for row in matches) == [
            item for item in expected_lengths.items() if item[1]
        ]
        assert all(
            source < pos and shared(suffixes[pos], suffixes[source]) == n
            for pos, n, source in matches
        )


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(2)
    common_lines = ["a", "b b", "c c c", "d d d d d d"]
    docs = [
        [
            rng.choice([*common_lines, *common_lines, f"once {doc} {line}"])
            for line in range(rng.randrange(14))
        ]
        for doc in range(40)
    ]
    seen, expected = set(), []
    for lines in docs:
        removed = set()
        for start in range(len(lines)):
            runs = [
                tuple(lines[start:stop]) for stop in range(start + 1, len(lines) + 1)
            ]
            removed.update(
                *(
                    range(start, start + len(run))
                    for run in runs
                    if run in seen and len(" ".join(run).split()) >= 6
                )
            )
            seen.update(runs)
        expected.append(
            (
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    with sql_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        result_df = dedup_lines(
            documents(spark, map("\n".join, docs)).repartition(3), min_words=6
        )
    assert collect_sorted_by_id(result_df, "text", "n_lines_removed") == expected


def test_runs_skip_blank_lines_stop_at_document_boundaries_and_report_source(spark):
    texts = [
        "intro\none two\nthree four",
        "five six",
        "\nnew\none two\n \nthree four\n\nfive six",
    ]
    texts.append("three four\nfive six")
    assert collect_sorted_by_id(
        dedup_lines(documents(spark, texts), min_words=4),
        "text",
        "n_words_removed",
        "removed_runs",
    ) == [
        (texts[0], 0, []),
        (texts[1], 0, []),
        ("\nnew\n\nfive six", 4, [(2, 2, 0, 1)]),
        ("", 4, [(0, 2, 2, 4)]),
    ]


def test_job_and_stage_keep_only_first_occurrence_of_short_line(spark, tmp_path):
    nine_words = "one two three four five six seven eight nine"
    # The last document has 19 words after deduplication, one below the pipeline's minimum.
    unique_lines = [f"{'own ' * (19 - i // 49)}{i}" for i in range(50)]
    texts = [f"{nine_words}\n{line}\nYes." for line in unique_lines]
    docs_df = documents(spark, texts)
    data_dir = str(tmp_path)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    expected = [texts[0], *unique_lines[1:]]
    assert collect_sorted_by_id(deduplicated_lines(spark, data_dir), "text") == expected
    assert (
        collect_sorted_by_id(
            corpus_pipeline.remove_repeated_lines(spark, docs_df, data_dir), "text"
        )
        == expected[:-1]
    )
