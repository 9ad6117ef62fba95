"""A streaming source that tails text files as they are appended to.

Spark's file source reads each file only once and misses later appends. This source tracks a byte
offset per file instead. Executors read the new byte ranges in parallel.

Log rotation renames files, so offsets are matched by file identity (the inode, where available)
and by a checksum of the file's first bytes and the bytes just before the offset.
"""

import hashlib
import os
import sys
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_SPLIT_BYTES = 32 * 2**20

_CHECKED_BYTES = 2**16
_FILE_OPEN_THREADS = 16
_LOOK_BACK_BYTES = 2**16


def follow_log_lines(
    spark: SparkSession,
    path: str,
    from_end: bool = False,
    split_bytes: int = DEFAULT_SPLIT_BYTES,
) -> DataFrame:
    """Stream ``line_id``, ``log_file`` and ``line`` from a file or from all files in a directory.

    A line is emitted once its line feed has been written. ``from_end`` skips existing content when
    the stream first starts. A file rotated within its directory is resumed under its new name; a
    replaced or truncated file is read from the beginning.
    """
    location = str(path) if "://" in str(path) else os.path.abspath(path)
    filesystem, root = fs.FileSystem.from_uri(location)
    if filesystem.get_file_info(root).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"No such file: {path}")
    spark.dataSource.register(GrowingFilesDataSource)
    reader = spark.readStream.format(GrowingFilesDataSource.name())
    return reader.load(location, from_end=from_end, split_bytes=split_bytes).select(
        F.xxhash64("log_file", "version", "byte_offset").alias("line_id"),
        "log_file",
        F.rtrim(F.make_valid_utf8(F.col("line").cast("string")), F.lit("\r")).alias(
            "line"
        ),
    )


class GrowingFilesDataSource(DataSource):
    """Data source used by :func:`follow_log_lines`."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "log_file string, version string, byte_offset bigint, line binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        from_end = self.options["from_end"].lower() == "true"
        return _GrowingFilesStreamReader(
            self.options["path"], from_end, int(self.options["split_bytes"])
        )


class _FileSnapshot(NamedTuple):
    """A file's state at a point in time. A stream offset maps each path to a snapshot."""

    identity: str | None
    size: int
    modified: int | None
    checksum: str


@dataclass
class _ByteRange(InputPartition):
    """An input partition covering the lines of one file whose line feed is in ``[start, end)``."""

    path: str
    mark: _FileSnapshot
    start: int
    end: int


@dataclass
class _GrowingFilesStreamReader(DataSourceStreamReader):
    location: str
    from_end: bool
    split_bytes: int
    _last_seen: dict[str, _FileSnapshot] = field(default_factory=dict)

    def initialOffset(self) -> dict:
        return self.latestOffset() if self.from_end else {}

    def latestOffset(self) -> dict:
        file_infos = self._files_below(self._root)
        with ThreadPoolExecutor(_FILE_OPEN_THREADS) as pool:
            snapshots = zip(file_infos, pool.map(self._mark, file_infos))
        self._last_seen = {
            info.path: snapshot for info, snapshot in snapshots if snapshot
        }
        return self._last_seen

    def partitions(self, start: dict, end: dict) -> list[_ByteRange]:
        previous, current = (
            {path: _FileSnapshot(*snapshot) for path, snapshot in offset.items()}
            for offset in (start, end)
        )
        changed = {
            path: snapshot
            for path, snapshot in current.items()
            if previous.get(path) != snapshot
        }
        paths_by_identity = defaultdict(list)
        for path, snapshot in changed.items():
            paths_by_identity[snapshot.identity].append(path)

        resume_offsets: dict[str, int] = {}
        outdated = [
            (path, snapshot)
            for path, snapshot in previous.items()
            if current.get(path) != snapshot
        ]
        for path, snapshot in sorted(outdated, key=lambda entry: -entry[1].size):
            identity_matches = sorted(
                paths_by_identity[snapshot.identity], key=lambda p: p != path
            )
            # If the file still exists with different content, assume copytruncate rotation.
            possible_copies = (
                p for p in changed if identity_matches and snapshot.identity
            )
            candidates = (
                p
                for p in chain(identity_matches, possible_copies)
                if p not in resume_offsets
            )
            if resume_path := next(
                (p for p in candidates if self._grew_from(p, changed[p], snapshot)),
                None,
            ):
                resume_offsets[resume_path] = snapshot.size
            elif path == self._root and (rotated := self._find(snapshot)):
                changed[rotated.path], resume_offsets[rotated.path] = (
                    self._mark(rotated),
                    snapshot.size,
                )
        return [
            _ByteRange(
                path,
                snapshot,
                split_start,
                min(split_start + self.split_bytes, snapshot.size),
            )
            for path, snapshot in changed.items()
            for split_start in range(
                resume_offsets.get(path, 0), snapshot.size, self.split_bytes
            )
        ]

    def read(self, partition: _ByteRange | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with self._files.open_input_file(
            self._path_now(partition.path, partition.mark)
        ) as file:
            position = _find_line_start(file, partition.start)
            lines = file.read_at(partition.end - position, position).split(b"\n")[:-1]
        offsets = []
        for line in lines:
            offsets.append(position)
            position += len(line) + 1
        if lines:
            yield pa.record_batch(
                {
                    "log_file": pa.repeat(partition.path, len(lines)),
                    "version": pa.repeat(repr(tuple(partition.mark)), len(lines)),
                    "byte_offset": offsets,
                    "line": lines,
                }
            )

    @cached_property
    def _files(self) -> fs.FileSystem:
        return fs.FileSystem.from_uri(self.location)[0]

    @cached_property
    def _root(self) -> str:
        return fs.FileSystem.from_uri(self.location)[1]

    def _files_below(self, root: str) -> list[fs.FileInfo]:
        entries = [self._files.get_file_info(root)]
        if entries[0].type == fs.FileType.Directory:
            entries = self._files.get_file_info(
                fs.FileSelector(root, recursive=root == self._root)
            )
        data_files = [
            info
            for info in entries
            if info.size and not info.base_name.startswith((".", "_"))
        ]
        return sorted(data_files, key=lambda info: info.path)

    def _mark(self, info: fs.FileInfo) -> _FileSnapshot | None:
        """Return a file's snapshot, or None if it is missing. Only changed files are opened."""
        metadata = (self._identity(info.path), info.size, info.mtime_ns)
        if (cached := self._last_seen.get(info.path)) and cached[:-1] == metadata:
            return cached
        checksum = self._checksum(info.path, info.size)
        return _FileSnapshot(*metadata, checksum) if checksum else None

    def _identity(self, path: str) -> str | None:
        with suppress(FileNotFoundError):
            return (
                str(os.stat(path).st_ino) if self._files.type_name == "local" else None
            )
        return None

    def _checksum(self, path: str, size: int) -> str | None:
        """Hash the head and tail of a file's first ``size`` bytes.

        Return None if the file is missing or shorter than ``size``.
        """
        length = min(size, _CHECKED_BYTES)
        with suppress(FileNotFoundError), self._files.open_input_file(path) as file:
            if file.size() >= size:
                head_and_tail = file.read_at(length, 0) + file.read_at(
                    length, size - length
                )
                return hashlib.blake2b(head_and_tail, digest_size=8).hexdigest()
        return None

    def _grew_from(
        self, path: str, current: _FileSnapshot, previous: _FileSnapshot
    ) -> bool:
        if current.size <= previous.size:
            return (current.size, current.checksum) == (
                previous.size,
                previous.checksum,
            )
        return (
            self._checksum(self._path_now(path, current), previous.size)
            == previous.checksum
        )

    def _path_now(self, path: str, snapshot: _FileSnapshot) -> str:
        """Resolve a file's current path, as it may have been rotated since the snapshot."""
        if self._checksum(path, snapshot.size) == snapshot.checksum:
            return path
        if rotated := self._find(snapshot):
            return rotated.path
        raise FileNotFoundError(f"{path} disappeared before all its lines were read")

    def _find(self, snapshot: _FileSnapshot) -> fs.FileInfo | None:
        """Find a rotated file by checksum in the source directory or the source file's parent."""
        is_directory = (
            self._files.get_file_info(self._root).type == fs.FileType.Directory
        )
        file_infos = self._files_below(
            self._root if is_directory else self._root.rpartition("/")[0]
        )
        candidates = [
            info
            for info in file_infos
            if info.size >= snapshot.size and info.path != self._root
        ]
        candidates.sort(key=lambda info: self._identity(info.path) != snapshot.identity)
        for info in candidates:
            with suppress(PermissionError):
                if self._checksum(info.path, snapshot.size) == snapshot.checksum:
                    return info
        return None


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the starting byte offset of the line containing ``position``."""
    while position > 0:
        chunk_start = max(position - _LOOK_BACK_BYTES, 0)
        newline_index = file.read_at(position - chunk_start, chunk_start).rfind(b"\n")
        if newline_index >= 0:
            return chunk_start + newline_index + 1
        position = chunk_start
    return 0
