"""A streaming source for plain text logs that are still being written.

Spark's own file stream takes each file once, when it first sees it. This source keeps how far it has read every file
and goes on from there, so lines appended later arrive too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "source_file string, byte_offset long, value string"
BLOCK_BYTES = 4_000_000


class FileRange(NamedTuple):
    """Bytes of one file, from ``start`` up to ``end``. To it belong the lines whose line feed lies there."""

    file: str
    start: int
    end: int


@dataclass
class TaskRanges(InputPartition):
    """What one task reads: part of a long file, or the new ends of several."""

    ranges: list[FileRange]


def line_start(file: pa.NativeFile, at: int) -> int:
    """Where the line that goes on at byte ``at`` begins."""
    while at > 0:
        block = min(at, BLOCK_BYTES)
        found = file.read_at(block, at - block).rfind(b"\n")
        if found >= 0:
            return at - block + found + 1
        at -= block
    return 0


def read_lines(file: pa.NativeFile, part: FileRange) -> Iterator[pa.RecordBatch]:
    """The lines that end in a range, block by block."""
    at, line, begun = part.start, [], None
    while at < part.end:
        block = file.read_at(min(BLOCK_BYTES, part.end - at), at)
        *ended, rest = block.split(b"\n")
        if ended:
            if begun is None:  # only a range in which a line ends needs the beginning of its first line
                begun = line_start(file, part.start)
                line.insert(0, file.read_at(part.start - begun, begun))
            ended[0] = b"".join([*line, ended[0]])
            offsets = [begun]
            for value in ended:
                offsets.append(offsets[-1] + len(value) + 1)
            begun, line = offsets.pop(), []
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(part.file, len(ended)), pa.array(offsets, pa.int64()), pa.array([v.decode("utf-8", "replace") for v in ended])],
                ["source_file", "byte_offset", "value"])
        line.append(rest)
        at += len(block)


class GrowingLogReader(DataSourceStreamReader):
    """Reads a folder from one set of file lengths to the next."""

    def __init__(self, folder: str, range_bytes: int) -> None:
        self.folder, self.range_bytes = folder, range_bytes

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The length of each file by its path below the folder."""
        system, root = self._open()
        files = system.get_file_info(fs.FileSelector(root, recursive=True))
        return {f.path[len(root):].lstrip("/"): f.size for f in files if f.type == fs.FileType.File}

    def partitions(self, start: dict, end: dict) -> list[TaskRanges]:
        tasks, room = [], 0
        for file, size in sorted(end.items()):
            at = start.get(file, 0)
            at = at if at <= size else 0  # the file has been emptied and begun anew
            while at < size:
                if not room:
                    tasks.append(TaskRanges([]))
                    room = self.range_bytes
                until = min(at + room, size)
                tasks[-1].ranges.append(FileRange(file, at, until))
                room, at = room - (until - at), until
        return tasks

    def read(self, partition: TaskRanges) -> Iterator[pa.RecordBatch]:
        system, root = self._open()
        for part in partition.ranges:
            with system.open_input_file(f"{root}/{part.file}") as file:
                yield from read_lines(file, part)


class GrowingLogs(DataSource):
    """The format ``growing_logs``; its path is a folder."""

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> GrowingLogReader:
        return GrowingLogReader(self.options["path"], int(self.options["rangeBytes"]))


def read_growing_logs(spark: SparkSession, folder: str, range_bytes: int = 64_000_000) -> DataFrame:
    """Lines of all text files below ``folder`` as a stream: source_file (the path below it), byte_offset and value.

    A line arrives once, after its line feed has been written; what follows the last one waits. ``byte_offset`` is where
    the line begins. Carriage returns stay in the value, and bytes that are no UTF-8 are replaced. A file may only
    grow, or be emptied and begun anew with less text. A task reads ``range_bytes``, so a long
    file is shared by several tasks, and one task reads many short ends.

    The folder is an absolute path or a URI that pyarrow can open, readable on every executor. The
    checkpoint notes one number per file present, so move files that are finished out of the folder after a while.
    """
    spark.dataSource.register(GrowingLogs)
    return spark.readStream.format(GrowingLogs.name()).option("rangeBytes", range_bytes).load(folder)
