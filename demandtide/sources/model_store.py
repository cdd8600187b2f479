"""Persist models by name so that later jobs can score without retraining."""

from __future__ import annotations

import json
import logging
from itertools import dropwhile
from typing import Any, Protocol, TypeVar

from pyspark.sql import SparkSession

from demandtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Storable(Protocol):
    """A model that can be saved to and loaded from a directory."""

    def write(self, path: str) -> dict[str, Any]:
        """Write large artifacts to ``path`` and return the remaining state as JSON-serializable metadata."""

    @classmethod
    def read(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Storable:
        """Load a model saved by :meth:`write`."""


Model = TypeVar("Model", bound=Storable)


class ModelStore:
    """Versioned model storage in a warehouse.

    Each save writes to a new version directory and commits by writing its metadata file last.
    A failed save therefore leaves the previous version active, and jobs that are scoring with
    the previous version can still read its files.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._files = warehouse.files

    def save(self, name: str, model: Storable) -> None:
        """Save ``model`` as the current version of ``name``, superseding any earlier version."""
        version_dir = self._next_folder(name)
        self._write_record(
            version_dir,
            {"kind": type(model).__name__, "details": model.write(version_dir)},
        )

    def load(self, name: str, model_class: type[Model]) -> Model:
        """Load the model saved as ``name``. Raises ``LookupError`` if it is missing or not a ``model_class``."""
        version_dir, metadata = self._current(name)
        if metadata.get("kind") != model_class.__name__:
            raise LookupError(
                f"no {model_class.__name__} is saved as {name!r} in {self._warehouse.root}"
            )
        return model_class.read(self._warehouse.spark, version_dir, metadata["details"])

    def exists(self, name: str) -> bool:
        return "kind" in self._current(name)[1]

    def drop(self, name: str) -> list[str]:
        """Drop the model ``name`` if it exists, and delete its stored versions.

        Only directories created by the current process are deleted. Version directories saved by earlier
        processes are logged and returned for their owner to delete.
        """
        version_dirs = self._version_folders(name)
        # Write the tombstone first and delete it last, so an interrupted drop can't reactivate an older version.
        tombstone_dir = self._next_folder(name) if self.exists(name) else None
        if tombstone_dir:
            self._write_record(tombstone_dir, {"dropped": True})
        remaining_dirs = list(dropwhile(self._files.release, version_dirs))
        remaining_dirs = [
            path
            for path in remaining_dirs
            if self._is_tombstone(path) or not self._files.release(path)
        ]
        if remaining_dirs:
            logger.warning(
                "%r is dropped, but an earlier run's folders stay: %s",
                name,
                ", ".join(remaining_dirs),
            )
        elif tombstone_dir:
            self._files.release(tombstone_dir)
        return remaining_dirs

    def _version_folders(self, name: str) -> list[str]:
        """Return the model's version directories, oldest first."""
        model_dir = self._warehouse.path("models", name)
        versions = sorted(
            int(entry) for entry in self._files.names_in(model_dir) if entry.isdecimal()
        )
        return [f"{model_dir}/{version}" for version in versions]

    def _next_folder(self, name: str) -> str:
        latest_version = max(
            (int(path.rpartition("/")[2]) for path in self._version_folders(name)),
            default=0,
        )
        return self._files.new_folder(
            self._warehouse.path("models", name, str(latest_version + 1))
        )

    def _is_tombstone(self, version_dir: str) -> bool:
        return "dropped" in self._files.read_record(f"{version_dir}/model.json")

    def _write_record(self, version_dir: str, metadata: dict[str, Any]) -> None:
        self._files.write_text(f"{version_dir}/model.json", json.dumps(metadata))

    def _current(self, name: str) -> tuple[str, dict[str, Any]]:
        for version_dir in reversed(self._version_folders(name)):
            if metadata := self._files.read_record(f"{version_dir}/model.json"):
                return version_dir, metadata
        return "", {}
