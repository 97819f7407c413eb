"""A log of immutable, versioned records, where creating the next record acts as a commit."""

import json
from collections.abc import Callable
from typing import Any

from forgepulse.sources.folders import Folder


def find_last_consecutive(is_present: Callable[[int], bool], start: int = 0) -> int:
    """Find the last consecutive number after `start` by exponential search, avoiding a listing."""
    step = 1
    while is_present(start + step):
        start, step = start + step, step * 2
    while step := step // 2:
        start += step * is_present(start + step)
    return start


class VersionLog:
    """JSON records versioned from 1, stored in the `name` folder under `root`."""

    def __init__(self, root: Folder, name: str):
        self.root, self.name = root, name

    def newest(self) -> int:
        """Return the latest version, or 0 if the log is empty."""
        return find_last_consecutive(
            lambda version: self.root.exists(self._file(version))
        )

    def read(self, version: int) -> dict[str, Any]:
        """Return the record for `version`, or an empty dict for version 0."""
        return json.loads(self.root.read_text(self._file(version))) if version else {}

    def create(self, version: int, record: dict[str, Any]) -> None:
        """Commit a record. Raises `FileExistsError` if another job already committed `version`."""
        self.root.create_text(self._file(version), json.dumps(record))

    def _file(self, version: int) -> str:
        return f"{self.name}/{version:010d}.json"
