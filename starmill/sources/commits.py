"""A commit log for publishing data atomically.

Data is always written to a new directory, and a small versioned JSON file then records the current directories. A job
that fails midway leaves only unreferenced files, so readers see either the old state or the new one and retries
need no cleanup. Only one writer at a time is supported.
"""

import json
from bisect import bisect_left

from starmill.sources.files import Location, unique_name


class CommitLog:
    """The versioned commit files in the ``_commits`` directory of a table or zone."""

    def __init__(self, root: Location) -> None:
        self._folder = root / "_commits"

    def latest_version(self) -> int:
        """Return the latest commit version, or 0 if there is none. Uses binary search because the log may be long."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda version: not self._file(version).exists(),
        )

    def read(self, version: int | None = None) -> dict:
        """Read a commit, by default the latest. Version 0 (no commits yet) returns an empty dict."""
        version = self.latest_version() if version is None else version
        return json.loads(self._file(version).read_text()) if version else {}

    def commit(self, version: int, content: dict) -> None:
        """Write a commit. Fails if another writer has already committed this version."""
        temp_file = self._folder / unique_name("draft")
        temp_file.write_text(json.dumps(content, indent=1))
        temp_file.move_to(self._file(version))

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"
