"""Atomic, versioned output on a plain file system.

A job writes its data to a new directory and then commits a small numbered JSON manifest that points to it.
Readers use the highest-numbered manifest. An interrupted job commits nothing, so the previous output
stays intact, and nothing is ever overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from wattloom.sources import files


class VersionedOutput:
    """The commit log of the output at ``path``, with versions numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _is_absent(self, version: int) -> bool:
        return not files.exists(self.spark, self._file(version))

    def latest_number(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so exponential search avoids a directory listing."""
        if not files.is_directory(self.spark, self.path):
            return 0
        upper_bound = 1
        while not self._is_absent(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_absent
            )
            - 1
        )

    def read(self, version: int) -> dict:
        return json.loads(files.read_bytes(self.spark, self._file(version)))

    def latest(self) -> dict:
        version = self.latest_number()
        if not version:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self.read(version)

    @staticmethod
    def new_folder() -> str:
        """Generate a data directory name for the next version. It is relative so that the output can be relocated."""
        return f"data-{uuid.uuid4().hex}"

    def folders(self) -> list[str]:
        """List all data directories of this output, including uncommitted ones."""
        return sorted(files.names(self.spark, self.path, "data-*"))

    @staticmethod
    def owns(folder: str) -> bool:
        """Return whether a directory listed in a manifest belongs to this output rather than an external dataset."""
        return folder.startswith("data-")

    def resolve(self, folder: str) -> str:
        """Return the full path of a directory listed in a manifest."""
        return f"{self.path}/{folder}" if self.owns(folder) else folder

    def publish(self, manifest: dict, follows: int | None = None) -> None:
        """Commit ``manifest`` as the next version. Fail if another writer has committed since version ``follows``."""
        version = (self.latest_number() if follows is None else follows) + 1
        files.create_text_file(
            self.spark, self._file(version), json.dumps(manifest, indent=2)
        )
