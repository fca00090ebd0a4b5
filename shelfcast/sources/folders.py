"""Storage for Parquet tables and small JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SUCCESS_MARKER = "_SUCCESS"
_PURPOSE_FILE = "_built_for.json"


class Folder:
    """A location such as ``s3a://bucket/sales`` or ``/data/sales``. ``folder / "name"`` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the folder is only accessible through Hadoop."""
        uri = self._file_system().makeQualified(self._hadoop_path(".")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def next_version(self) -> Folder:
        """Return the ``version-<n>`` subfolder that follows the latest existing version."""
        versions = (
            int(name.removeprefix("version-")) for name in self.find("version-[0-9]*")
        )
        return self / f"version-{max(versions, default=0) + 1:06d}"

    def write_table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the Parquet table with ``df`` and read it back, with partition columns last."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path, mode="overwrite", partitionBy=list(partition_by))
        if not self.has_table():
            # Some clusters disable Spark's own success marker.
            self._file_system().createNewFile(self._hadoop_path(_SUCCESS_MARKER))
        return self.read_table(df.schema)

    def read_table(self, schema: StructType | None = None) -> DataFrame:
        """Read the Parquet table in this folder. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def table_once(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, computing and writing it first if it is missing or incomplete."""
        return self.read_table() if self.has_table() else self.write_table(compute())

    def has_table(self) -> bool:
        """Return whether a write to this folder completed. An interrupted write leaves no success marker."""
        return self.contains(_SUCCESS_MARKER)

    def table_names(self) -> list[str]:
        """Return the sorted names of the subfolders that contain a complete table."""
        return [marker.split("/")[0] for marker in self.find(f"*/{_SUCCESS_MARKER}")]

    def contains(self, name: str) -> bool:
        """Return whether the file or subfolder ``name`` exists."""
        return self._file_system().exists(self._hadoop_path(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching the glob ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._file_system().globStatus(self._hadoop_path(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def write_record(self, name: str, record: Any) -> None:
        """Write ``record`` to the new JSON file ``name``."""
        self.write_file(name, json.dumps(record, default=str).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically write ``content`` to the new file ``name``."""
        file_system = self._file_system()
        temp_path = self._hadoop_path(f"_draft-{uuid.uuid4().hex}")
        target = self._hadoop_path(name)
        stream = file_system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not file_system.rename(temp_path, target):
            raise OSError(f"could not store {self.path}/{name}")

    def read_record(self, name: str) -> Any:
        """Parse the JSON file ``name``, or return None if it does not exist."""
        if not self.contains(name):
            return None
        stream = self._file_system().open(self._hadoop_path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def claim(self, metadata: Mapping[str, Any]) -> Folder:
        """Record the folder's build ``metadata`` on first use, and raise ``ValueError`` on any later mismatch."""
        expected = json.loads(json.dumps(metadata, default=str))
        stored = self.read_record(_PURPOSE_FILE)
        if stored is None and self.find("[^_]*"):
            raise ValueError(
                f"{self.path} does not say what it was built for. Use another output folder."
            )
        if stored is None:
            self.write_record(_PURPOSE_FILE, expected)
        elif stored != expected:
            changes = (
                f"{key} {stored.get(key)}, not {new}"
                for key, new in expected.items()
                if stored.get(key) != new
            )
            raise ValueError(
                f"{self.path} was built for {'; '.join(changes)}. Use another output folder."
            )
        return self

    def move(self, name: str, target: Folder) -> None:
        """Move the file or subfolder ``name`` into ``target``, where it must not already exist."""
        file_system = self._file_system()
        file_system.mkdirs(target._hadoop_path("."))
        if target.contains(name) or not file_system.rename(
            self._hadoop_path(name), target._hadoop_path(name)
        ):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def child_until_exit(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = self._make_child(prefix)
        self._file_system().deleteOnExit(self._hadoop_path(name))
        return self / name

    @contextmanager
    def child_for_block(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        name = self._make_child(prefix)
        try:
            yield self / name
        finally:
            self._file_system().delete(self._hadoop_path(name), True)

    def _make_child(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system().mkdirs(self._hadoop_path(name))
        return name

    def _hadoop_path(self, name: str) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )

    def _file_system(self) -> JavaObject:
        return self._hadoop_path(".").getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
