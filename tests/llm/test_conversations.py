"""Test conversation repair against exhaustive search. All chat turns here are synthetic."""

import hashlib
import random
import re
from itertools import groupby, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandtide.llm import jobs
from demandtide.llm.conversations import TURN_OVERHEAD_BYTES, repair_conversations
from demandtide.llm.repair_search import END, EditCosts, RepairSearch
from demandtide.runtime import create_small_df
from tests.support import to_sorted_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
SHAPES = st.lists(
    st.sampled_from([role + fault for role in "suuaa?" for fault in "--bdt"]),
    max_size=3,
)
COSTS = st.builds(EditCosts, *[st.integers(1, 7)] * 4)


def get_candidate_edits(role, fault, costs):
    """Yield (cost, edit code, resulting roles) for each possible edit of a turn."""
    yield costs.delete, "D", []
    if fault not in "bd":
        penalty = costs.truncated * (fault == "t")
        yield penalty, "K", [role]
        yield from (
            (penalty + costs.rerole, "R", [new_role])
            for new_role in ("user", "assistant")
        )


def repair_by_exhaustive_search(shape, costs):
    inserts = [
        (costs.insert * len(roles), "I" * len(roles), list(roles))
        for roles in ("", "u", "a", "ua", "au")
    ]
    steps = [inserts]
    for role, fault in shape:
        steps += [list(get_candidate_edits(role, fault, costs)), inserts]
    return min(
        (sum(cost for cost, _, _ in script), "".join(codes for _, codes, _ in script))
        for script in product(*steps)
        if VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for _, _, roles in script for role in roles)
        )
    )


def repair_by_dynamic_programming(turns, costs=EditCosts()):
    """Return the optimal (cost, audit, turns) for (role, text, fault) rows, tracking the best script per last role."""

    def extend_scripts(scripts, edits):
        best = {}
        for (cost, audit, output_turns), (edit_cost, codes, added) in product(
            scripts, edits
        ):
            initials = "^" + "".join(
                (role or "?")[0] for role, _ in output_turns[-1:] + added
            )
            if not added or initials[-2:] in ("^s", "^u", "su", "ua", "au"):
                script = (cost + edit_cost, audit + codes, output_turns + added)
                best[initials[-1]] = min(script, best.get(initials[-1], script))
        return list(best.values())

    inserts = [
        (0, "", []),
        *((costs.insert, "I", [(role, "")]) for role in ("user", "assistant")),
    ]
    scripts = extend_scripts(extend_scripts([(0, "", [])], inserts), inserts)
    for role, text, fault in turns:
        edits = [
            (cost, code, [(new_role, text) for new_role in roles])
            for cost, code, roles in get_candidate_edits(role, fault, costs)
        ]
        scripts = extend_scripts(
            extend_scripts(extend_scripts(scripts, edits), inserts), inserts
        )
    return min(
        script
        for script in scripts
        if VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in script[2]))
    )


def compute_reference_repairs(rows):
    """Return the expected reports and repaired turns for (conv_id, turn, role, text) rows."""
    reports, repaired = [], []
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    for conv_id, conv_rows in groupby(sorted_rows, lambda row: row[0]):
        turns, seen, turn_numbers = [], set(), set()
        for _, turn_number, role, text in conv_rows:
            stripped = (text or "").encode().strip()
            fault = (
                "b"
                if not stripped
                else (
                    "d"
                    if (role, text) in seen
                    else "-" if stripped[-1:] in b".!?" else "t"
                )
            )
            turns.append((role, text, fault))
            seen.add((role, text))
            turn_numbers |= {turn_number} - {None}
        cost, audit, output_turns = repair_by_dynamic_programming(turns)
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        initials = [(role or "?")[0] for role, _, _ in turns]
        n_invalid_transitions = sum(
            prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(initials)
        )
        fault_counts = [sum(turn[2] == fault for turn in turns) for fault in "bdt"]
        digest = hashlib.sha256(
            "\n".join(map(":".join, output_turns)).encode()
        ).hexdigest()
        reports.append(
            (conv_id, n_gaps, *fault_counts, n_invalid_transitions, cost, audit, digest)
        )
        repaired += [
            (conv_id, turn_number, *turn)
            for turn_number, turn in enumerate(output_turns)
        ]
    return reports, repaired


def generate_malformed_turns(seed, conv_id, n_turns):
    rng = random.Random(seed)
    for i in range(n_turns):
        role = rng.choice(
            [("user", "assistant")[i % 2]] * 9
            + ["system", "user", "agent", "Tool", "", None]
        )
        text = rng.choice(
            [f"Line {i}."] * 6
            + [f"Cut {i}", "Yes!\n", "Why? 😀", "a.\xa0", " \x0b", "", None]
        )
        row = (conv_id, rng.choice([2 * i] * 8 + [2 * i - 2, None]), role, text)
        yield from [row] * rng.choice([1] * 9 + [2])


def assert_matches_reference(repairs, rows):
    reports, repaired = compute_reference_repairs(rows)
    assert sorted(to_sorted_tuples(repairs.report()), key=repr) == sorted(
        reports, key=repr
    )
    assert sorted(
        to_sorted_tuples(repairs.turns().drop("edit", "old_turn")), key=repr
    ) == sorted(repaired, key=repr)


@settings(deadline=None, max_examples=60)
@given(SHAPES, COSTS)
def test_repair_search_matches_exhaustive_search(shape, costs):
    assert RepairSearch(costs).cheapest(shape) == repair_by_exhaustive_search(
        shape, costs
    )


@settings(deadline=None)
@given(st.lists(SHAPES, max_size=15), COSTS)
def test_longer_searches_are_optimal_and_bounds_are_admissible(parts, costs):
    search = RepairSearch(costs)
    shape = sum(parts, [])
    assert (
        search.cheapest(shape)
        == repair_by_dynamic_programming(
            [(role, "", fault) for role, fault in shape], costs
        )[:2]
    )
    for position, bound in enumerate(search.suffix_bounds(shape)[: len(shape)]):
        assert all(
            bound <= search.cheapest(shape[position:], state)[0] for state in range(END)
        )


@pytest.mark.parametrize("piece_bytes", [4 << 20, 6 * TURN_OVERHEAD_BYTES, 1])
def test_repair_of_malformed_conversations_is_independent_of_chunk_size(
    spark, piece_bytes
):
    sizes = {None: 9, -(2**63): 1, **{i: i % 9 + 1 for i in range(80)}, 100: 200}
    rows = [
        row
        for seed, (conv_id, size) in enumerate(sizes.items())
        for row in generate_malformed_turns(seed, conv_id, size)
    ]
    rows += [(101, None, "user", "Again.")] * 30 + [
        (102, 1, "user", "word " * 300_000),
        (102, 2, None, None),
    ]
    rows += [(103, i, "user", " ") for i in range(15)] + [
        (103, 15, "system", "Hi."),
        (103, 16, "user", "A."),
    ]
    conflicting_columns = {
        name: F.lit("x")
        for name in ("piece", "key", "cost", "turns", "row", "is_repeat", "a.b")
    }
    turns_df = (
        create_small_df(spark, rows, TURNS_SCHEMA)
        .repartition(5)
        .withColumns(conflicting_columns)
    )
    assert_matches_reference(
        repair_conversations(turns_df, piece_bytes=piece_bytes), rows
    )


def test_large_conversation_of_duplicate_rows_is_split_into_bounded_chunks(spark):
    turns_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "7L conv_id", "0L turn", "'user' role", "'Hi.' text"
    )
    repairs = repair_conversations(turns_df)
    assert repairs.parts.agg(F.max(F.length("audit"))).first()[0] <= 513
    report = repairs.report().first()
    assert (report.duplicate, report.cost, report.audit) == (
        29_999,
        4 * 29_999 + 3,
        "K" + "D" * 29_999 + "I",
    )


def test_repairs_worked_example_and_reports_empty_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 1, "user", "Hi?"),
        (1, 4, "user", "Hello."),
    ]
    repairs = repair_conversations(
        create_small_df(spark, [*rows, (1, 5, "user", "And")], TURNS_SCHEMA)
    )
    transcript = b"system:Be brief.\nuser:Hi?\nassistant:Hello."
    assert to_sorted_tuples(
        repairs.report(
            expected=create_small_df(spark, [(1,), (2,), (2,)], "conv_id bigint")
        )
    ) == [
        (1, 2, 0, 1, 1, 3, 11, "KKDRD", hashlib.sha256(transcript).hexdigest()),
        (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()),
    ]
    assert to_sorted_tuples(repairs.turns())[-1] == (
        1,
        2,
        "assistant",
        "Hello.",
        "R",
        4,
    )


def test_empty_table_returns_empty_results(spark):
    assert_matches_reference(
        repair_conversations(create_small_df(spark, [], TURNS_SCHEMA)), []
    )


def test_jobs_match_reference_on_sample_data(spark, sample_dir):
    reports, repaired = compute_reference_repairs(
        to_sorted_tuples(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    )
    assert (
        sorted(to_sorted_tuples(jobs.conversation_repair_report(spark, sample_dir)))
        == reports
    )
    assert (
        sorted(
            row[:4]
            for row in to_sorted_tuples(jobs.repaired_conversations(spark, sample_dir))
        )
        == repaired
    )
