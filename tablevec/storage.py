"""Shared storage utilities: temporary directories, reliable checkpoints and small JSON documents.

All I/O uses the Hadoop FileSystem API, so paths can be on any storage that Spark supports.
"""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# A local file system rename overwrites an existing file, so serialize renames within a process.
_RENAME_LOCK = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tablevec-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def resolve_output_folder(
    spark: SparkSession, output_path: str | None, purpose: str
) -> str:
    """Return the fully qualified `output_path`, defaulting to a new path under the shared root."""
    folder = (
        output_path or f"{get_shared_root(spark)}/tablevec/{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared root and delete it on exit."""
    folder = resolve_output_folder(spark, None, purpose)
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame and truncate its lineage with a checkpoint that survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of `column` from the partition directories under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = [
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    ]
    return sorted(value for name, _, value in entries if name == column)


def read_document(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON document at `path`, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_document(spark: SparkSession, path: str, document: dict) -> bool:
    """Write a JSON document atomically. Return False if `path` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    with _RENAME_LOCK:
        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return True
    fs.delete(temp_path, False)
    if not fs.exists(hadoop_path):
        raise OSError(f"could not create {path}")
    return False


class Journal:
    """An append-only log of versioned JSON documents. The highest version is the current one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._seen = 0

    def version(self) -> int:
        """Return the latest version, or 0 if there is none, without listing the directory."""
        stride = 1
        while stride:
            fs, hadoop_path = _resolve_hadoop_path(
                self.spark, self._path(self._seen + stride)
            )
            if fs.exists(hadoop_path):
                self._seen += stride
                stride *= 2
            else:
                stride //= 2
        return self._seen

    def read(self, version: int | None = None) -> dict:
        """Read the document at `version`, defaulting to the latest."""
        document = read_document(self.spark, self._path(version or self.version()))
        if document is None:
            raise FileNotFoundError(f"nothing is stored in {self.folder}")
        return document

    def append(self, document: dict, version: int | None = None) -> None:
        """Commit `document` as the next or the given `version`. Raise if that version exists."""
        if not create_document(
            self.spark, self._path(version or self.version() + 1), document
        ):
            raise RuntimeError(f"another writer has changed {self.folder}")

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
