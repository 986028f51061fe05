"""Folder operations on any file system Spark supports: HDFS, an object store or a local disk."""

from __future__ import annotations

import atexit
import os
import re
import shutil
import tempfile
import threading
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_rename_lock = threading.Lock()


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, for readers that treat paths as globs."""
        return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.isFile(path)

    def is_local(self) -> bool:
        fs, _ = self._locate()
        return fs.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden ones that Spark also skips."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        entry_names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def any_file(self) -> Folder | None:
        """Return one Spark part file, if any, without fetching the names of the others."""
        name = Folder(self.spark, self.as_pattern()).last_match("part-*")
        return self / name if name else None

    def matches(self, pattern: str) -> list[str]:
        """Return the paths under the folder that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the lexicographically last match, without fetching the others."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        fs, path = (self / name)._locate()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists.

        Creation is atomic across processes on a local disk and on HDFS. Object stores have no
        atomic rename, so they only support one writer process per table at a time.
        """
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_name, text.encode())
        (fs, temp_path), (_, path) = (self / temp_name)._locate(), (
            self / name
        )._locate()
        try:
            if not self.is_local():
                with _rename_lock:
                    return not fs.exists(path) and fs.rename(temp_path, path)
            # Use a hard link, since a local rename would overwrite a concurrent writer's file.
            os.link(*(fs.makeQualified(p).toUri().getPath() for p in (temp_path, path)))
            return True
        except FileExistsError:
            return False
        finally:
            fs.delete(temp_path, False)

    def _glob(self, pattern: str):
        fs, path = (self / pattern)._locate()
        return fs.globStatus(path) or []

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self.path))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching each file name from the JVM."""
    return len(df._jdf.inputFiles())


def input_bytes(df: DataFrame) -> int:
    return sum(
        Folder(df.sparkSession, unquote(path)).size() for path in df.inputFiles()
    )


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors share, which the cluster names in ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it then gets a temporary folder,
    which is removed when the application ends.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="touchpoint-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def generate_work_folder_path(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique path under the shared folder."""
    return get_shared_folder(spark) / f"touchpoint-{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> Folder:
    """Create a folder for intermediate results that is deleted when the application exits."""
    folder = generate_work_folder_path(spark, "temporary")
    fs, path = folder._locate()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder
