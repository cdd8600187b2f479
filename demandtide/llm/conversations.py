"""Detect faults in chat conversations and repair their structure at minimum edit cost.

Each input row is a turn, with ``conv_id``, a ``turn`` number, ``role`` and ``text``. A conversation is normally
processed as a single chunk (the ``piece`` column). Oversized conversations are split into several chunks, which are
searched in parallel for every pair of start and end states. Chunking does not affect the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from demandtide.llm import repair_search
from demandtide.llm.documents import with_struct_fields
from demandtide.llm.repair_search import (
    END,
    START,
    EditCosts,
    RepairSearch,
    find_best_boundary_states,
    replay_edits,
)
from demandtide.operators.joins import null_safe_join, join_dimension
from demandtide.operators.quality import flag_first
from demandtide.operators.spread import add_running_total
from demandtide.runtime import checkpointed, get_shuffle_partitions
from demandtide.sources.scratch import scratch_tables

FAULT_CODES = {
    "blank": repair_search.BLANK,
    "duplicate": repair_search.DUPLICATE,
    "truncated": repair_search.TRUNCATED,
}
COUNT_COLUMNS = ["gaps", *FAULT_CODES, "illegal", "cost"]

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")

# Added to each turn's size when chunking, to limit the number of short turns per chunk.
TURN_OVERHEAD_BYTES = 8 << 10

_CONTENT_COLUMNS = ["conv_id", "role", "text"]
_SORT_COLUMNS = ["turn", "role", "text", "is_repeat"]
_PLAN_SCHEMA = "cost bigint, audit string, remaining array<struct<edit: string, place: int, role: string>>"
_OPTIONS_SCHEMA = "array<struct<entry: int, goal: int, cost: bigint>>"
_LAST_TURN_SCHEMA = "struct<turn: bigint, initial: string>"


@dataclass(frozen=True)
class RepairResult:
    """Repaired chunks: ``whole`` holds unsplit conversations and ``parts`` the chunks of larger ones, if any."""

    whole: DataFrame
    parts: DataFrame | None

    def turns(self) -> DataFrame:
        """Return repaired turns: ``conv_id``, zero-based ``turn``, ``role``, ``text``, ``edit`` and ``old_turn``."""
        chunks = self.whole.withColumn("before", F.lit(0).cast("bigint"))
        if self.parts is not None:
            chunks = chunks.unionByName(self.parts)
        turns = chunks.select("conv_id", "before", F.posexplode("repaired"))
        return turns.selectExpr("conv_id", "before + pos as turn", "col.*")

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation, with zero counts for any ``conv_id`` in ``expected`` that has no turns.

        Each row counts missing turn numbers (``gaps``), ``blank``, ``duplicate`` and ``truncated`` turns, and
        invalid role transitions (``illegal``). It also includes the repair's ``cost`` and ``audit``, and
        ``repaired_sha256``, the digest of the repaired turns formatted as ``role:text`` lines.
        """
        reports = self.whole.select(
            "conv_id",
            *COUNT_COLUMNS,
            "audit",
            F.sha2(_format_transcript(), 256).alias("repaired_sha256"),
        )
        if self.parts is not None:
            reports = reports.unionByName(_aggregate_chunk_reports(self.parts, reports))
        if expected is None:
            return reports
        defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
        }
        combined = reports.unionByName(
            expected.select("conv_id"), allowMissingColumns=True
        )
        return (
            combined.groupBy("conv_id")
            .agg(*(F.max(name).alias(name) for name in defaults))
            .fillna(defaults)
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), *, piece_bytes: int = 4 << 20
) -> RepairResult:
    """Repair each conversation so it is either empty or an optional system turn followed by user/assistant pairs.

    A turn is assigned the first fault that applies: *blank* if it contains only whitespace, *duplicate* if its
    role and text occurred earlier, or *truncated* if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate
    turns are always deleted. A repair may also reassign roles and insert empty turns. Roles are identified by
    their first letter. ``piece_bytes`` limits per-task memory and does not affect the result.

    Turns are sorted by number, nulls first, with ties broken by role and text. Repeated rows count as duplicates.
    Null text is blank, null or unknown roles are never left unchanged, and a null ``conv_id`` is a regular id. Texts
    and conversations can be any length. Other columns are ignored, and empty input produces empty results.
    """
    turns = turns.selectExpr("conv_id", "bigint(turn) as turn", "role", "text")
    search = RepairSearch(costs)
    turn_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
        + TURN_OVERHEAD_BYTES
    )
    # Hash the id so that null ids also get a non-null join key.
    keyed = turns.withColumn("key", F.xxhash64("conv_id"))
    with scratch_tables(turns.sparkSession) as materialize:
        large_keys = materialize(
            keyed.groupBy("key")
            .agg((F.sum(turn_bytes) > piece_bytes).alias("is_large"))
            .where("is_large")
        )
        if large_keys.isEmpty():
            return RepairResult(
                _repair_chunks(_chunk_small_conversations(turns), search), None
            )
        flagged = join_dimension(keyed, large_keys, "key", "left")
        unsplit_chunks = _chunk_small_conversations(
            flagged.where("is_large is null").select(turns.columns)
        )
        split_chunks = _resolve_boundary_states(
            _chunk_large_conversations(
                flagged.where("is_large").select(turns.columns), turn_bytes, piece_bytes
            ),
            search,
        )
        return RepairResult(
            checkpointed(_repair_chunks(unsplit_chunks, search)),
            _add_turn_offsets(checkpointed(_repair_chunks(split_chunks, search))),
        )


def _chunk_small_conversations(turns: DataFrame) -> DataFrame:
    is_duplicate = (
        F.row_number().over(Window.partitionBy(*_CONTENT_COLUMNS).orderBy("turn")) > 1
    )
    flagged = turns.repartition("conv_id").withColumns(
        {"is_repeat": is_duplicate, "piece": F.lit(0).cast("bigint")}
    )
    boundary_columns = {
        "entry": F.lit(START),
        "goal": F.lit(END),
        "previous": F.lit(None).cast(_LAST_TURN_SCHEMA),
    }
    return _collect_chunks(flagged).withColumns(boundary_columns)


def _chunk_large_conversations(
    turns: DataFrame, turn_bytes: Column, piece_bytes: int
) -> DataFrame:
    """Split conversations into chunks of about ``piece_bytes``, avoiding skew even when all rows are identical."""
    flagged = flag_first(turns, _CONTENT_COLUMNS, ["turn"]).withColumn(
        "is_repeat", ~F.col("is_first")
    )
    with_row_ids = checkpointed(
        flagged.withColumn("row", F.monotonically_increasing_id())
    )
    with_totals, _ = add_running_total(
        with_row_ids, ["conv_id", *_SORT_COLUMNS, "row"], turn_bytes, "reach"
    )
    chunked = with_totals.withColumn("piece", F.expr(f"reach div {piece_bytes}"))
    return checkpointed(
        _collect_chunks(
            chunked.repartition(
                get_shuffle_partitions(turns.sparkSession), "conv_id", "piece"
            )
        )
    )


def _collect_chunks(flagged: DataFrame) -> DataFrame:
    """Collect each chunk's sorted ``turns`` and its ``shape``, the per-turn role and fault codes used by the search."""
    last_char = F.right(
        F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), F.lit(1)
    )
    fault = (
        F.when(last_char == "", FAULT_CODES["blank"])
        .when(F.col("is_repeat"), FAULT_CODES["duplicate"])
        .when(~last_char.isin(*SENTENCE_ENDS), FAULT_CODES["truncated"])
        .otherwise(repair_search.NO_FAULT)
    )
    role_code = F.left("role", F.lit(1))
    role_code = F.when(role_code.isin("s", "u", "a"), role_code).otherwise(
        repair_search.OTHER_ROLE
    )
    turn = F.struct(*_SORT_COLUMNS, role_code.alias("initial"), fault.alias("fault"))
    chunks = flagged.groupBy("conv_id", "piece").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return chunks.withColumn(
        "shape", F.transform("turns", lambda turn: F.concat(turn.initial, turn.fault))
    )


def _resolve_boundary_states(chunks: DataFrame, search: RepairSearch) -> DataFrame:
    """Add each chunk's ``entry`` and ``goal`` states, and the last turn of the preceding chunk as ``previous``.

    Only the state transition costs, a few dozen numbers per chunk, are grouped by conversation.
    """

    def list_transitions(shape: tuple[str, ...]) -> list[tuple[int, int, int]]:
        repairs = (
            (search.cheapest(shape, *state_pair), state_pair)
            for state_pair in product(range(END), range(END + 1))
        )
        feasible = sorted(
            (audit, *state_pair, cost) for (cost, audit), state_pair in repairs if audit
        )
        return [option[1:] for option in feasible]

    @F.arrow_udf(_OPTIONS_SCHEMA)
    def list_transitions_udf(shapes: pa.Array) -> pa.Array:
        return pa.array(
            map(cache(list_transitions), map(tuple, shapes.to_pylist())), options_type
        )

    def resolve_conversation(group: pa.Table) -> pa.Table:
        group = group.sort_by("piece")
        transitions = [
            [tuple(option.values()) for option in chunk_options]
            for chunk_options in group["options"].to_pylist()
        ]
        previous_turns = [None, *group["last"].to_pylist()[:-1]]
        return pa.table(
            [
                group["conv_id"],
                group["piece"],
                *map(list, zip(*find_best_boundary_states(transitions))),
                previous_turns,
            ],
            schema=arrow_schema,
        )

    options_type = to_arrow_type(DataType.fromDDL(_OPTIONS_SCHEMA))
    last_turn = F.expr(
        "named_struct('turn', element_at(turns, -1).turn, 'initial', element_at(turns, -1).initial)"
    )
    summaries = chunks.select(
        "conv_id",
        "piece",
        list_transitions_udf("shape").alias("options"),
        last_turn.alias("last"),
    )
    output_schema = summaries.selectExpr(
        "conv_id", "piece", "0 as entry", "0 as goal", "last as previous"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    states = summaries.groupBy("conv_id").applyInArrow(
        resolve_conversation, output_schema
    )
    return null_safe_join(chunks, states, ["conv_id", "piece"], "left")


def _repair_chunks(chunks: DataFrame, search: RepairSearch) -> DataFrame:
    """Return each chunk's counts, ``audit`` and ``repaired`` turns. Counts are additive across a conversation."""

    def plan_repair(
        shape: tuple[str, ...], entry_state: int, goal_state: int
    ) -> tuple[int, str, list]:
        cost, audit = search.cheapest(shape, entry_state, goal_state)
        return cost, audit, list(replay_edits(shape, audit, entry_state))

    # Text stays in the JVM. Short conversations have few distinct shapes, so search results are cached per batch.
    @F.arrow_udf(_PLAN_SCHEMA)
    def plan_repair_udf(
        shapes: pa.Array, entry_states: pa.Array, goal_states: pa.Array
    ) -> pa.Array:
        plans = map(
            cache(plan_repair),
            map(tuple, shapes.to_pylist()),
            entry_states.to_pylist(),
            goal_states.to_pylist(),
        )
        return pa.array(plans, plan_type)

    def build_turn(planned_turn: Column) -> Column:
        original = F.get("turns", planned_turn.place)
        role = F.coalesce(planned_turn.role, original.role)
        text = F.coalesce(original.text, F.lit(""))
        fields = {
            "role": role,
            "text": text,
            "edit": planned_turn.edit,
            "old_turn": original.turn,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    plan_type = to_arrow_type(DataType.fromDDL(_PLAN_SCHEMA))
    turn_numbers = F.array_distinct(
        F.array_compact(F.array_prepend("turns.turn", F.col("previous.turn")))
    )
    gaps = F.try_subtract(
        F.array_max(turn_numbers) - (F.size(turn_numbers) - 1),
        F.array_min(turn_numbers),
    )
    role_codes = F.concat_ws("", "previous.initial", "turns.initial")
    faults = F.concat_ws("", "turns.fault")
    invalid_pair_pattern = f"(?!{'|'.join(repair_search.VALID_ROLE_PAIRS)}).(?=.)"
    return with_struct_fields(chunks, plan_repair_udf("shape", "entry", "goal")).select(
        "conv_id",
        "piece",
        F.when(F.size(turn_numbers) == 0, 0).otherwise(gaps).alias("gaps"),
        *(
            F.regexp_count(faults, F.lit(code)).cast("bigint").alias(name)
            for name, code in FAULT_CODES.items()
        ),
        F.regexp_count(role_codes, F.lit(invalid_pair_pattern))
        .cast("bigint")
        .alias("illegal"),
        "cost",
        "audit",
        F.transform("remaining", build_turn).alias("repaired"),
    )


def _add_turn_offsets(chunks: DataFrame) -> DataFrame:
    """Add ``before``, the number of repaired turns in earlier chunks of the same conversation."""
    sizes = chunks.select("conv_id", "piece", F.size("repaired").alias("size"))
    turn_offset = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("piece")
    ) - F.col("size")
    return null_safe_join(
        chunks,
        sizes.withColumn("before", turn_offset).drop("size"),
        ["conv_id", "piece"],
        "left",
    )


def _aggregate_chunk_reports(chunks: DataFrame, template_df: DataFrame) -> DataFrame:
    """Build one report per large conversation. SHA-256 is sequential, so chunks are streamed through it in order."""

    def build_reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            counts, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for chunk in group:
                counts = {
                    name: count + (chunk[name] or 0) for name, count in counts.items()
                }
                audits.append(chunk["audit"])
                if chunk["transcript"]:
                    digest.update(separator + chunk["transcript"])
                    separator = b"\n"
            report = {
                "conv_id": conv_id,
                **counts,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([report], arrow_schema)

    arrow_schema = to_arrow_schema(template_df.schema)
    chunk_reports = chunks.select(
        "conv_id",
        "piece",
        *COUNT_COLUMNS,
        "audit",
        _format_transcript().cast("binary").alias("transcript"),
    )
    return (
        chunk_reports.repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(build_reports, template_df.schema)
    )


def _format_transcript() -> Column:
    return F.array_join(
        F.transform("repaired", lambda turn: F.concat_ws(":", turn.role, turn.text)),
        "\n",
    )
