"""A replayable stream over a folder of Parquet files, read by offset ranges.

``parquet_replay`` is a Python data source whose offset is a number of rows. Which
rows these are is settled for good by a log of files in the order in which the
source first saw them: a file that appears later comes later, whatever its name
or date, and what has an offset keeps it. The log also holds the files' row groups, so
only the footers of new files are opened.

Each micro-batch is split into row ranges of about ``rowsPerSplit`` rows that end
where row groups end; executors read them with pyarrow and return Arrow batches.
A restarted query resumes at the row where it stopped, and a lost task is read
again from the same unchanging range.

By default a trigger takes every row present when it plans the batch. With
``maxRowsPerTrigger`` a batch takes at most that many; the reader then notes the end
of each batch it plans beside the log, so a restarted query plans its next
batch from where the last one ended. A batch that was planned but not committed
runs again with the checkpoint's own offsets and notes the same end.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

SOURCE_NAME = "parquet_replay"


def _filesystem(path: str):
    import pyarrow.fs as pafs

    from tidemark.session import to_uri
    return pafs.FileSystem.from_uri(to_uri(path))


def _data_files(path: str) -> list[str]:
    """Data files under ``path`` in (modification time, name) order."""
    import pyarrow.fs as pafs
    fs, root = _filesystem(path)
    info = fs.get_file_info(root)
    infos = [info] if info.type == pafs.FileType.File else fs.get_file_info(pafs.FileSelector(root, recursive=True))
    data = [i for i in infos if i.type == pafs.FileType.File and not os.path.basename(i.path).startswith(("_", "."))]
    return [i.path for i in sorted(data, key=lambda i: (i.mtime_ns or 0, i.path))]


@dataclass(frozen=True)
class LoggedFile:
    path: str
    groups: list[int]  # rows of each row group


class FileLog:
    """The files of a source in the order in which it first saw them, one stored part per discovery.

    One running query writes to a log; data files do not change once they are seen.
    """

    def __init__(self, source: str, path: str):
        self.source, self.path = source, path
        self.files: list[LoggedFile] = []
        self.starts = [0]  # offset of each file's first row, then the end of the last one
        self._parts = 0
        fs, root = _filesystem(path)
        fs.create_dir(root, recursive=True)
        while (part := self._read(f"{self._parts:012}.json")) is not None:
            self._add([LoggedFile(**entry) for entry in json.loads(part)])

    def _read(self, name: str) -> str | None:
        fs, root = _filesystem(self.path)
        try:
            with fs.open_input_stream(f"{root}/{name}") as f:
                return f.read().decode()
        except FileNotFoundError:
            return None

    def _write(self, name: str, text: str) -> None:
        """In one step, so that a reader never sees half a file."""
        fs, root = _filesystem(self.path)
        with fs.open_output_stream(f"{root}/_{name}") as f:
            f.write(text.encode())
        fs.move(f"{root}/_{name}", f"{root}/{name}")

    def _add(self, files: list[LoggedFile]) -> None:
        for file in files:
            self.files.append(file)
            self.starts.append(self.starts[-1] + sum(file.groups))
        self._parts += 1

    def refresh(self) -> int:
        """Log the files that are new; returns the offset behind the last row."""
        import pyarrow.parquet as pq
        known = {file.path for file in self.files}
        fs, _ = _filesystem(self.source)

        def footer(path: str) -> LoggedFile:
            with fs.open_input_file(path) as f:
                meta = pq.ParquetFile(f).metadata
                return LoggedFile(path, [meta.row_group(g).num_rows for g in range(meta.num_row_groups)])

        if new := [path for path in _data_files(self.source) if path not in known]:
            with ThreadPoolExecutor(16) as pool:
                files = list(pool.map(footer, new))
            self._write(f"{self._parts:012}.json", json.dumps([asdict(file) for file in files]))
            self._add(files)
        return self.starts[-1]

    def ranges(self, start: int, end: int, rows: int) -> list[tuple[str, int, int]]:
        """Offsets [start, end) as (file, first row, end row), each about ``rows`` long and cut between row groups."""
        out = []
        for k in range(bisect_right(self.starts, start) - 1, len(self.files)):
            base = self.starts[k]
            if base >= end:
                break
            first, last, at = max(0, start - base), min(end - base, self.starts[k + 1] - base), 0
            for group in self.files[k].groups:
                at += group
                if first < at and (at - first >= rows or at >= last):
                    out.append((self.files[k].path, first, min(at, last)))
                    first = at
                if at >= last:
                    break
        return out

    def planned(self) -> int:
        """The end of the last batch that was planned."""
        return int(self._read("planned") or 0)

    def plan(self, end: int) -> None:
        self._write("planned", str(end))


class RowRange(InputPartition):
    """Rows ``[start, end)`` of one file, by position in the file."""

    def __init__(self, uri: str, file: str, start: int, end: int):
        self.uri, self.file, self.start, self.end = uri, file, start, end


class ParquetReplayReader(DataSourceStreamReader):
    def __init__(self, path: str, log_path: str, schema: StructType, rows_per_split: int, max_rows: int | None = None):
        self.path = path
        self.schema = schema
        self.rows_per_split = rows_per_split
        self.max_rows = max_rows
        self.log = FileLog(path, log_path)

    def __getstate__(self) -> dict:
        # Tasks get the reader too, but only the planning side needs the log.
        return {**self.__dict__, "log": None}

    def initialOffset(self) -> dict:
        return {"rows": 0}

    def latestOffset(self) -> dict:
        total = self.log.refresh()
        return {"rows": min(total, self.log.planned() + self.max_rows) if self.max_rows else total}

    def partitions(self, start: dict, end: dict):
        if self.max_rows:
            self.log.plan(end["rows"])
        return [RowRange(self.path, *part) for part in self.log.ranges(start["rows"], end["rows"], self.rows_per_split)]

    def read(self, partition: RowRange):
        import pyarrow.parquet as pq
        fs, _ = _filesystem(partition.uri)
        names = [f.name for f in self.schema.fields]
        with fs.open_input_file(partition.file) as f:
            pf = pq.ParquetFile(f)
            first = 0
            for g in range(pf.metadata.num_row_groups):
                rows = pf.metadata.row_group(g).num_rows
                lo, hi = max(partition.start, first), min(partition.end, first + rows)
                if lo < hi:
                    table = pf.read_row_group(g, columns=names)
                    yield from table.slice(lo - first, hi - lo).to_batches()
                first += rows
                if first >= partition.end:
                    break

    def commit(self, end: dict) -> None:
        pass


class ParquetReplaySource(DataSource):
    """Options: ``path`` (file or folder), ``logPath`` (folder for the log of files, kept between runs like a
    checkpoint), ``rowsPerSplit`` (rows per task, default 1,000,000) and ``maxRowsPerTrigger`` (optional)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import from_arrow_schema
        files = _data_files(self.options["path"])
        if not files:
            raise ValueError(f"no Parquet files under {self.options['path']}")
        fs, _ = _filesystem(self.options["path"])
        with fs.open_input_file(files[0]) as f:
            return from_arrow_schema(pq.ParquetFile(f).schema_arrow)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        max_rows = self.options.get("maxRowsPerTrigger")
        return ParquetReplayReader(self.options["path"], self.options["logPath"], schema,
                                   int(self.options.get("rowsPerSplit", 1_000_000)), int(max_rows) if max_rows else None)


def read_replay_stream(spark: SparkSession, path: str, log_path: str, rows_per_split: int = 1_000_000,
                       max_rows_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet rows under ``path``, in the order the files appeared, resumable by row."""
    spark.dataSource.register(ParquetReplaySource)
    reader = (spark.readStream.format(SOURCE_NAME).option("path", path).option("logPath", log_path)
              .option("rowsPerSplit", str(rows_per_split)))
    if max_rows_per_trigger:
        reader = reader.option("maxRowsPerTrigger", str(max_rows_per_trigger))
    return reader.load()
