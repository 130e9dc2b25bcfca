"""Utilities for folders and scratch space on any file system that Spark supports."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A thin wrapper around the Hadoop FileSystem API for the library's metadata operations."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[str]:
        """Create a scratch folder, yield its path, and delete it when the `with` block exits."""
        path = create_scratch_folder(spark)
        folder = cls(spark, path)
        try:
            yield path
        finally:
            folder._fs.delete(folder._root, True)
            folder._fs.cancelDeleteOnExit(folder._root)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Check whether the folder contains a file or subfolder with this name."""
        return self._fs.exists(self._child(name))

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._root)
        return summary.getFileCount(), summary.getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._child(pattern))
        ]

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)))

    def create(self, *, remove_on_exit: bool = False) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._root)
        if remove_on_exit:
            self._fs.deleteOnExit(self._root)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small new file atomically, so readers never see partial content."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self._child(name)} was written by someone else")


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="ordertrail-")
        Folder(spark, root).create(remove_on_exit=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared root that is deleted when the application exits."""
    path = f"{shared_root(spark)}/ordertrail-{uuid4().hex}"
    Folder(spark, path).create(remove_on_exit=True)
    return path


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: `out_dir` if set, or a scratch folder for a trial run."""
    return out_dir.rstrip("/") if out_dir else create_scratch_folder(spark)
