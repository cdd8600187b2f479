"""Incremental change tracking for order and order line files that are added, rewritten, compacted or deleted.

The *ledger* records each line file's contribution to each day. The *manifest* lists the files that the ledger
covers. Each run compares the manifest with the current file listing and appends one batch of signed entries:

- sums from new files are added;
- sums from modified or deleted files are reversed using the existing ledger entries;
- lines with no matching order stay pending, aggregated per order, and move to their date once the order arrives;
- if an order file is modified or deleted, line files that overlap its order ID range are reprocessed.

Summed across files, a batch's entries are the delta that makes the totals match a full rebuild.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.operators.joins import join_dimension
from demandtide.runtime import run_concurrently, create_small_df
from demandtide.sources.file_sets import FileSet, version_in
from demandtide.sources.tables import AppendPair
from demandtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MANIFEST_SCHEMA = "version bigint, path string, size bigint, of_orders boolean, low_id bigint, high_id bigint"
SUM_COLUMNS = ("quantity", "n_lines")


class ManifestEntry(NamedTuple):
    """The manifest row for one file. The min and max order IDs are None if the file has no rows."""

    version: int
    path: str
    size: int
    of_orders: bool
    low_id: int | None = None
    high_id: int | None = None


class LineLedger:
    """Tracks order line sums per ``order_date`` and ``by`` in the tables ``<name>_ledger`` and ``<name>_manifest``.

    The driver holds one row per file, as Spark itself does when planning a scan. A file that is rewritten with the
    same size and modification time is not detected as changed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        orders: FileSet,
        lines: FileSet,
        by: Sequence[Column | str] = (),
    ) -> None:
        self._spark = warehouse.spark
        self._files = warehouse.files
        self._orders = orders
        self._lines = lines
        self._by = by
        self._posted_file = warehouse.path(f"{name}_posted.json")
        self._manifests = warehouse.append_table(f"{name}_manifest", MANIFEST_SCHEMA)
        state = F.when(F.isnull("awaited"), "dated").otherwise("waiting")
        self._entries = AppendPair(
            self._spark, self._files, warehouse.path(f"{name}_ledger"), partition=state
        )

    def sync(self, apply_batch: Callable[[DataFrame, int], None]) -> None:
        """Record any file changes and call ``apply_batch`` with the dated entries and their batch ID.

        After an interruption, the next run first replays the same batch, so ``apply_batch`` must be idempotent.
        """
        self._post_last(apply_batch)
        self._record_changes()
        self._post_last(apply_batch)

    def _post_last(self, apply_batch: Callable[[DataFrame, int], None]) -> None:
        batch_id = self._manifests.next_batch() - 1
        if batch_id > self._files.read_record(self._posted_file).get("batch", -1):
            apply_batch(
                self._entries.read_batch(batch_id, ["dated"]).drop(
                    "version", "awaited"
                ),
                batch_id,
            )
            self._files.write_text(self._posted_file, f'{{"batch": {batch_id}}}')

    def _record_changes(self) -> None:
        """Append a batch, committing it by writing the manifest last. Uncommitted entries are overwritten on retry."""
        batch_id = self._manifests.next_batch()
        previous, current = run_concurrently(
            self._spark, lambda: self._manifest(batch_id - 1), self._listing
        )
        new = self._with_id_ranges(
            [file for version, file in current.items() if version not in previous]
        )
        removed = [file for version, file in previous.items() if version not in current]
        unchanged = [file for version, file in previous.items() if version in current]
        if batch_id and not new and not removed:
            return
        removed_ids = _get_id_range([file for file in removed if file.of_orders])
        stale = [
            f
            for f in unchanged
            if not f.of_orders and _ranges_overlap(_get_id_range([f]), removed_ids)
        ]
        logger.info(
            "%d files are new, %d have changed or gone, and %d are read again",
            *map(len, (new, removed, stale)),
        )

        delta_df = self._added(
            [f for f in new + stale if not f.of_orders],
            _get_versions(unchanged + new, True),
        )
        if batch_id:
            is_invalidated = version_in(_get_versions(removed + stale, False))
            pending_df = _compute_net_changes(
                self._entries.read(["waiting"], before=batch_id).filter(~is_invalidated)
            )
            new_orders_df = self._orders.read(_get_versions(new, True)).selectExpr(
                "order_id as awaited", "order_date as day"
            )
            matched_df = pending_df.join(new_orders_df, "awaited")
            dated_df = matched_df.withColumns(
                {"order_date": F.col("day"), "awaited": F.lit(None)}
            ).drop("day")
            retracted_df = (
                self._entries.read(before=batch_id)
                .filter(is_invalidated)
                .unionByName(matched_df.drop("day"))
            )
            delta_df = delta_df.unionByName(dated_df).unionByName(
                retracted_df.withColumns({c: -F.col(c) for c in SUM_COLUMNS})
            )
        self._entries.append(
            _compute_net_changes(
                delta_df.filter("order_date is not null or awaited is not null")
            ),
            batch_id,
        )
        self._manifests.append(
            create_small_df(self._spark, unchanged + new, MANIFEST_SCHEMA).coalesce(1),
            batch_id,
        )

    def _added(
        self, files: Collection[ManifestEntry], order_versions: Collection[int]
    ) -> DataFrame:
        """Build a ledger entry per line in ``files``. The ID range filter lets the scan skip most unrelated orders."""
        ids = _get_id_range(files)
        orders_df = self._orders.read(order_versions).filter(
            F.col("order_id").between(ids.start, ids.stop - 1)
        )
        lines_df = self._lines.read(_get_versions(files, False)).filter(
            "quantity is not null"
        )
        joined_df = join_dimension(
            lines_df,
            orders_df.selectExpr("order_id", "order_date", "true as is_known"),
            "order_id",
            "left",
        )
        pending_id = F.expr("if(is_known, null, order_id) as awaited")
        return joined_df.select(
            "version",
            *self._by,
            "order_date",
            pending_id,
            "quantity",
            F.expr("1L as n_lines"),
        )

    def _manifest(self, batch_id: int) -> dict[int, ManifestEntry]:
        return (
            _index_by_version(self._manifests.read_batch(batch_id))
            if batch_id >= 0
            else {}
        )

    def _listing(self) -> dict[int, ManifestEntry]:
        order_files_df = self._orders.listing()
        line_files_df = self._lines.listing()
        return _index_by_version(
            order_files_df.select("*", F.lit(True)).union(
                line_files_df.select("*", F.lit(False))
            )
        )

    def _with_id_ranges(self, files: Collection[ManifestEntry]) -> list[ManifestEntry]:
        orders_df = self._orders.read(_get_versions(files, True))
        lines_df = self._lines.read(_get_versions(files, False))
        by_version = orders_df.unionByName(lines_df, allowMissingColumns=True).groupBy(
            "version"
        )
        id_ranges = {
            row[0]: row[1:]
            for row in by_version.agg(F.min("order_id"), F.max("order_id")).collect()
        }
        return [
            ManifestEntry(*file[:4], *id_ranges.get(file.version, ())) for file in files
        ]


def _compute_net_changes(df: DataFrame) -> DataFrame:
    net_df = df.groupBy(df.drop(*SUM_COLUMNS).columns).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    return net_df.filter("quantity != 0 or n_lines != 0")


def _index_by_version(files_df: DataFrame) -> dict[int, ManifestEntry]:
    return {row.version: ManifestEntry(*row) for row in files_df.collect()}


def _get_versions(files: Collection[ManifestEntry], is_order_file: bool) -> list[int]:
    return [file.version for file in files if file.of_orders == is_order_file]


def _get_id_range(files: Collection[ManifestEntry]) -> range:
    non_empty = [file for file in files if file.low_id is not None]
    return (
        range(min(f.low_id for f in non_empty), max(f.high_id for f in non_empty) + 1)
        if non_empty
        else range(0)
    )


def _ranges_overlap(left: range, right: range) -> bool:
    return max(left.start, right.start) < min(left.stop, right.stop)
