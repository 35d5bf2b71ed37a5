"""Directory utilities for any Spark-supported file system, and shared working storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
COMPLETION_MARKER = ".complete"


class Folder:
    """A directory accessed through the Hadoop FileSystem API with Spark's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Join the paths in the JVM: one Py4J call per entry would slow down a long-running stream.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of the named file or subdirectory."""
        return self._files.getContentSummary(
            self._to_path(self._path, name)
        ).getLength()

    def publish(self, prefix: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a unique subdirectory path, then create a completion marker.

        An interrupted write leaves no marker and does not block a retry.
        """
        name = f"{prefix}-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{name}")
        self._files.createNewFile(self._to_path(self._path, name + COMPLETION_MARKER))

    def published(self) -> list[str]:
        """Return the sorted names of subdirectories that have a completion marker."""
        markers = [name for name in self.names() if name.endswith(COMPLETION_MARKER)]
        return [name.removesuffix(COMPLETION_MARKER) for name in markers]

    def new_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._to_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return child.toString()

    def write_joined(
        self, name: str, header: bytes, write_fn: Callable[[str], None]
    ) -> None:
        """Write part files with ``write_fn`` and concatenate them after ``header`` into one file.

        File systems that support ``concat``, such as HDFS, concatenate in place. Others fall back
        to a single sequential copy. The file is renamed to ``name`` only once it is complete.
        """
        temp_dir = self.new_temporary_child("_parts")
        write_fn(f"{temp_dir}/parts")
        parts_dir = self._to_path(temp_dir, "parts")
        non_empty = [
            file.getPath()
            for file in self._files.listStatus(parts_dir)
            if file.getLen()
        ]
        parts = [path for path in non_empty if path.getName().startswith("part-")]
        header_path = self._to_path(parts_dir, "head")
        merged_path = self._to_path(parts_dir, "joined")
        with closing(self._files.create(header_path)) as stream:
            stream.write(header)
        self._join(
            [header_path, *sorted(parts, key=lambda path: path.getName())], merged_path
        )
        if not self._files.rename(merged_path, self._to_path(self._path, name)):
            raise OSError(f"could not create {self.path}/{name}")
        self._files.delete(self._to_path(temp_dir), True)

    def _join(self, parts: list[JavaObject], target: JavaObject) -> None:
        sources = self._gateway.new_array(self._to_path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = part
        self._files.createNewFile(target)
        try:
            self._files.concat(target, sources)
        except UnsupportedOperationException:
            with closing(self._files.create(target)) as stream:
                for part in parts:
                    with closing(self._files.open(part)) as source:
                        self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                            source, stream, 2**20
                        )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared working directory, and make it the checkpoint directory if none is set.

    The path comes from ``spark.checkpoint.dir`` or the existing checkpoint directory. Only local
    mode can fall back to a temporary directory, because on a cluster it would not be shared
    between executors.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aisleseat-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Create a working directory in shared storage that is deleted when the application exits."""
    return Folder(spark, ensure_checkpoint_dir(spark)).new_temporary_child(prefix)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a path inside a new working directory."""
    return output_dir or f"{new_work_dir(spark, 'store')}/output"
