"""Versioned output folders that make a job's writes atomic and idempotent.

Each write goes to a new folder (``v000001``, ``v000002``, ...) and becomes visible only once its
commit file is in ``_commits``. Readers see either the old or the new output, never a mix or an
incomplete write. No files are overwritten or deleted. Assumes a single writer at a time.
"""

import json
import re
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from offerpath.checks import InputError
from offerpath.storage import Storage

_DATA_FOLDER_PATTERN = re.compile(r"v(\d+)")
_COMMIT_FILE_PATTERN = re.compile(r"(\d+)-(whole|part)-(.*)\.json")


class Version(NamedTuple):
    """A committed write: a full snapshot (``whole``) superseding earlier versions, or a delta."""

    number: int
    whole: bool
    load: str
    folder: str
    note: str


class VersionedFolder:
    """Manage the versions and commit log under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._commits = f"{self.path}/_commits"
        self._storage = Storage(spark)

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        versions = []
        for commit_file in self._storage.names(self._commits):
            if match := _COMMIT_FILE_PATTERN.fullmatch(commit_file):
                number = int(match[1])
                is_snapshot = match[2] == "whole"
                load_id = unquote(match[3])
                versions.append(
                    Version(
                        number, is_snapshot, load_id, self._folder(number), commit_file
                    )
                )
        return sorted(versions)

    def live(self) -> list[Version]:
        """Return the live versions: the latest full snapshot and all subsequent deltas."""
        history = self.history()
        snapshot_number = max(
            (version.number for version in history if version.whole), default=0
        )
        return [version for version in history if version.number >= snapshot_number]

    def newest(self) -> Version:
        """Return the latest committed version. Raises `InputError` if there is none."""
        history = self.history()
        if not history:
            raise InputError(f"Nothing has been published at {self.path}")
        return history[-1]

    def superseded_folders(self) -> list[str]:
        """List data folders that new readers don't need, for the owner's retention cleanup."""
        live_versions = self.live()
        min_live_number = live_versions[0].number if live_versions else 0
        return [
            self._folder(number)
            for number in self._numbers_on_disk()
            if number < min_live_number
        ]

    def schema_of(self, version: Version) -> StructType:
        schema_json = self._storage.read_note(f"{self._commits}/{version.note}")
        return StructType.fromJson(json.loads(schema_json))

    def commit(
        self,
        write_fn: Callable[[str], None],
        schema: StructType | None = None,
        *,
        whole: bool,
        load: str = "",
    ) -> None:
        """Write a new version with ``write_fn`` and commit it, skipping already committed loads."""
        history = self.history()
        if load and any(version.load == load for version in history):
            return
        used_numbers = [version.number for version in history] + self._numbers_on_disk()
        number = max(used_numbers, default=0) + 1
        write_fn(self._folder(number))
        commit_file = (
            f"{number:06d}-{'whole' if whole else 'part'}-{quote(load, safe='')}.json"
        )
        self._storage.write_note(
            f"{self._commits}/{commit_file}", (schema or StructType()).json()
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"

    def _numbers_on_disk(self) -> list[int]:
        matches = map(_DATA_FOLDER_PATTERN.fullmatch, self._storage.names(self.path))
        return sorted(int(match[1]) for match in matches if match)
