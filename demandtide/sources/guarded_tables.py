"""Tables that enforce primary key, not-null and length constraints, rejecting the entire write on any violation.

Each write is staged in its own directory, and row-level violations are counted as it is written. Only the key columns
are read back. If validation passes, an empty marker file commits the write. Readers rely only on commit markers, so
they never see a rejected, interrupted or in-progress write. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandtide.operators.joins import filter_to_key_range
from demandtide.operators.quality import ConstraintError
from demandtide.sources.warehouse import Warehouse

CREATE = "create"
REPLACE = "replace"
APPEND = "append"


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on a table. ``key`` is unique and non-null; ``max_length`` limits string lengths in code points."""

    key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)

    def nulls(self) -> dict[str, Column]:
        """Map each not-null constraint to its violation predicate."""
        return {
            f"{name} is not null": F.isnull(name)
            for name in (*self.key, *self.not_null)
        }

    def lengths(self) -> dict[str, Column]:
        """Map each length constraint to its violation predicate."""
        return {
            f"length({name}) <= {limit}": F.length(name) > limit
            for name, limit in self.max_length.items()
        }

    def is_sound(self) -> Column:
        """Return a predicate for rows that satisfy all not-null and length constraints."""
        return ~_any_true((self.nulls() | self.lengths()).values())


@dataclass(frozen=True)
class WriteReport:
    """Row counts for a write: input rows, violations by constraint type, and violations by constraint (``broken``).

    ``n_repeated`` counts duplicates: rows whose key matches an existing row or an earlier row in the same write.
    """

    n_offered: int
    n_null: int
    n_too_long: int
    n_repeated: int
    broken: dict[str, int]


class WriteRejectedError(ConstraintError):
    """Raised when a write violates the constraints listed in ``report``. The table is left unchanged."""

    def __init__(self, path: str, report: WriteReport) -> None:
        super().__init__(
            f"{path} refused {report.n_offered} rows, of which these many break a rule: {report.broken}"
        )
        self.report = report


class ConstrainedTable:
    """A warehouse table whose schema and constraints are persisted with it, so they apply to every caller."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.path = warehouse.path(name)
        self._spark = warehouse.spark
        self._files = warehouse.files
        metadata = self._files.read_record(f"{self.path}/_declaration.json")
        if not metadata:
            raise LookupError(f"no guarded table has been created at {self.path}")
        self.schema = StructType.fromDDL(metadata["schema"])
        self.rules = TableConstraints(**metadata["rules"])

    @classmethod
    def create(
        cls, warehouse: Warehouse, name: str, schema: str, rules: TableConstraints
    ) -> ConstrainedTable:
        """Create an empty table, replacing any existing constrained table with the same name."""
        path, fs = warehouse.path(name), warehouse.files
        if unknown_cols := {*rules.key, *rules.not_null, *rules.max_length} - set(
            StructType.fromDDL(schema).names
        ):
            raise ValueError(
                f"the rules name columns that the table lacks: {sorted(unknown_cols)}"
            )
        commit_markers = fs.names_in(f"{path}/_accepted")
        if fs.exists(path) and not fs.exists(f"{path}/_accepted"):
            raise FileExistsError(f"{path} exists and is not a guarded table")
        fs.write_text(
            f"{path}/_accepted/{_commit_marker_name(len(commit_markers), CREATE, 'none')}",
            "",
        )
        fs.write_text(
            f"{path}/_declaration.json",
            json.dumps({"schema": schema, "rules": asdict(rules)}),
        )
        return cls(warehouse, name)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that later writes don't affect."""
        return self._spark.read.schema(self.schema).parquet(*self._live_folders())

    def replace(self, rows: DataFrame) -> WriteReport:
        """Overwrite the table with ``rows``, which may be read from it, or raise :class:`WriteRejectedError`."""
        return self._write(rows, REPLACE)

    def append(self, rows: DataFrame) -> WriteReport:
        """Append all ``rows``, or raise :class:`WriteRejectedError`."""
        return self._write(rows, APPEND)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and interrupted writes, safe to delete once no reader uses them."""
        write_dirs = (
            f"{self.path}/_writes/{write_id}"
            for write_id in self._files.names_in(f"{self.path}/_writes")
        )
        return sorted(set(write_dirs) - set(self._live_folders()))

    def _write(self, rows: DataFrame, mode: str) -> WriteReport:
        write_id = uuid.uuid4().hex
        nulls = self.rules.nulls()
        lengths = self.rules.lengths()
        write_dir = self._files.new_folder(f"{self.path}/_writes/{write_id}")
        totals = {
            "n_offered": F.lit(True),
            "n_null": _any_true(nulls.values()),
            "n_too_long": _any_true(lengths.values()),
        }
        metrics = (
            F.count_if(predicate).alias(metric)
            for metric, predicate in (totals | nulls | lengths).items()
        )
        # Observe the metrics in the write stage so that retried tasks are counted only once.
        observation = Observation()
        rows.select(self.schema.names).to(self.schema).observe(
            observation, *metrics
        ).write.parquet(write_dir, "append")

        n_duplicates = self._n_repeated(
            self._spark.read.schema(self.schema).parquet(write_dir), mode
        )
        violation_counts = {rule: observation.get[rule] for rule in nulls | lengths}
        violation_counts[f"unique ({', '.join(self.rules.key)})"] = n_duplicates
        violations = {
            rule: n_rows for rule, n_rows in violation_counts.items() if n_rows
        }
        report = WriteReport(
            *(observation.get[metric] for metric in totals), n_duplicates, violations
        )
        if violations:
            self._files.release(write_dir)
            raise WriteRejectedError(self.path, report)
        self._accept(mode, write_id)
        return report

    def _n_repeated(self, staged_df: DataFrame, mode: str) -> int:
        """Count duplicate rows by key. Partial aggregation before the shuffle keeps heavily duplicated keys cheap."""
        key_cols = list(self.rules.key)
        if not key_cols:
            return 0
        keys_df = staged_df.select(key_cols)
        if mode == APPEND:
            keys_df = keys_df.union(
                filter_to_key_range(
                    self.read().select(key_cols), staged_df, key_cols[0]
                )
            )
        duplicate_counts_df = keys_df.groupBy(key_cols).agg(
            (F.count("*") - 1).alias("_surplus")
        )
        return duplicate_counts_df.agg(F.sum("_surplus")).first()[0] or 0

    def _accept(self, mode: str, name: str) -> None:
        self._files.write_text(
            f"{self.path}/_accepted/{_commit_marker_name(len(self._receipts()), mode, name)}",
            "",
        )

    def _receipts(self) -> list[str]:
        return self._files.names_in(f"{self.path}/_accepted")

    def _live_folders(self) -> list[str]:
        live_dirs = []
        for _, mode, write_id in (marker.split("-") for marker in self._receipts()):
            if mode != APPEND:
                live_dirs.clear()
            if mode != CREATE:
                live_dirs.append(f"{self.path}/_writes/{write_id}")
        return live_dirs


def _commit_marker_name(version: int, mode: str, name: str) -> str:
    return f"{version:012d}-{mode}-{name}"


def _any_true(conditions: Iterable[Column]) -> Column:
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))
