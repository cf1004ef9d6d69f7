"""Outputs that are complete or absent: attempt folders plus commit markers.

A job writes each output into a fresh attempt folder and, only after Spark
has committed that write, records a small marker naming the folder.  Readers
follow the newest marker, so a run that stops part-way leaves no visible
partial output, a restart writes a new attempt instead of appending to an old
one, and a rerun that finds a marker for the same input skips the write.
Nothing is ever deleted: abandoned attempt folders are simply not referenced.

Files are reached through Hadoop, so outputs may lie in any store Spark writes.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from avitrend.sources.files import Files

MARKER_DIR = "_commits"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def input_fingerprint(spark: SparkSession, paths: Iterable[str], params: dict) -> str:
    """Short hash of input file names, sizes, change times and parameters.

    Each folder of input files is listed once.
    """
    h = hashlib.sha256()
    folders: dict[str, dict[str, str]] = {}
    for path in sorted(set(paths)):
        folder, _, name = path.rpartition("/")
        if folder not in folders:
            folders[folder] = Files(spark, folder).list(unquote(folder))
        h.update(f"{path} {folders[folder][unquote(name)]}\n".encode())
    h.update(json.dumps(params, sort_keys=True, default=str).encode())
    return h.hexdigest()[:16]


class CommittedOutput:
    """One named output below ``root`` with committed attempts."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.base = _join(root, name)
        self.files = Files(spark, root)

    def _markers(self) -> list[dict]:
        folder = _join(self.base, MARKER_DIR)
        markers = [json.loads(self.files.read(_join(folder, name)))
                   for name in self.files.list(folder) if name.endswith(".json")]
        return sorted(markers, key=lambda m: m.get("sequence", -1))

    def committed(self, run_id: str) -> dict | None:
        """The newest commit made for ``run_id``, if any."""
        found = [m for m in self._markers() if m.get("run") == run_id]
        return found[-1] if found else None

    def commits(self) -> dict[str, dict]:
        """The first commit of every run, by run."""
        found: dict[str, dict] = {}
        for marker in self._markers():
            found.setdefault(marker["run"], marker)
        return found

    def latest(self) -> dict | None:
        """The newest commit of any run."""
        markers = self._markers()
        return markers[-1] if markers else None

    def write(self, run_id: str, writer: Callable[[str], int], info: dict | None = None) -> dict:
        """Run ``writer(path)`` into a new attempt unless ``run_id`` is committed.

        ``writer`` must write the whole output to ``path`` (a new folder) and
        return its row count.  Returns the commit marker.
        """
        done = self.committed(run_id)
        if done is not None:
            return done
        rel = f"run={run_id}/attempt={uuid.uuid4().hex[:12]}"
        rows = writer(_join(self.base, rel))
        previous = self.latest()
        marker = {"run": run_id, "path": _join(self.base, rel), "rows": int(rows),
                  "sequence": (previous or {}).get("sequence", 0) + 1, **(info or {})}
        name = f"{marker['sequence']:08d}-{run_id}.json"
        try:
            self.files.write(_join(self.base, MARKER_DIR, name), json.dumps(marker))
        except Py4JJavaError:
            # Another caller with the same run may have committed in the meantime.
            done = self.committed(run_id)
            if done is None:
                raise
            return done
        return marker
