"""Hadoop file system paths, and checkpointing of intermediate results to survive executor loss."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lobbyflow.session import is_local, create_local_dataframe

_COPY_BUFFER_BYTES = 1 << 20
_POLL_SECONDS = 0.5


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder, which goes at exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lobbyflow-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, for jobs with no configured location."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class HadoopPath:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, hadoop: SimpleNamespace, path: str):
        self._hadoop = hadoop
        self._fs = hadoop.file_system
        self._text = path

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> HadoopPath:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = path_class(str(path))
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        # The default checksummed local file system does not support truncate.
        hadoop_conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        hadoop_conf.set("fs.file.impl.disable.cache", "true")
        file_system = jvm_path.getFileSystem(hadoop_conf)
        qualified_path = file_system.makeQualified(jvm_path).toString()
        io_utils = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
        return cls(
            SimpleNamespace(
                spark=spark, file_system=file_system, path=path_class, io=io_utils
            ),
            qualified_path,
        )

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._hadoop, f"{self._text}/{name}")

    def __str__(self) -> str:
        return self._text

    @cached_property
    def _path(self):
        return self._hadoop.path(self._text)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List this folder's entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename to ``target``. The target must not exist, and its parent must exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def workspace(self) -> Iterator[HadoopPath]:
        """Yield a new, uniquely named subfolder that is deleted on success and kept on failure."""
        folder = self / uuid.uuid4().hex
        folder.make_folder()
        yield folder
        folder.remove()

    def remove(self) -> None:
        """Recursively delete this file or folder. Only use this on paths created by the running job."""
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(self._hadoop.io.readFullyToByteArray(stream)).decode()

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(text.encode())

    def can_join_files(self) -> bool:
        """Return whether `join_files` is supported: true for shared mounts and HDFS, false for object stores."""
        required = ("fs.capability.paths.concat", "fs.capability.paths.truncate")
        return self._is_mounted() or all(
            self._fs.hasPathCapability(self._path, capability)
            for capability in required
        )

    def join_files(self, parts_dir: HadoopPath, at: int) -> None:
        """Truncate this file to ``at`` bytes, then append the files in ``parts_dir`` in name order.

        No file data passes through the driver. An interrupted call can be retried to finish the work.
        """
        if self._is_mounted():
            self._copy_in_parallel([parts_dir / name for name in parts_dir.names()], at)
        else:
            self._concatenate(parts_dir, at)

    def _is_mounted(self) -> bool:
        return self._text.startswith("file:")

    def _copy_in_parallel(self, parts: list[HadoopPath], at: int) -> None:
        """Copy each part to its byte offset in this file, using one task per part."""
        target = self._text.removeprefix("file:")

        def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in batch.to_pylist():
                    with open(part["path"], "rb") as source, open(
                        target, "r+b"
                    ) as file:
                        file.seek(part["start"])
                        shutil.copyfileobj(source, file, _COPY_BUFFER_BYTES)
                yield batch

        os.truncate(target, at)
        if parts:
            paths = [str(part).removeprefix("file:") for part in parts]
            part_offsets = zip(
                paths, accumulate(map(os.path.getsize, paths), initial=at)
            )
            parts_df = create_local_dataframe(
                self._hadoop.spark, part_offsets, "path STRING, start BIGINT"
            )
            parts_df.mapInArrow(copy_parts, parts_df.schema).write.format("noop").mode(
                "append"
            ).save()

    def _concatenate(self, parts_dir: HadoopPath, at: int) -> None:
        """Append the parts with the file system's block-level concat, which requires them to be in this file's folder."""
        parent_dir, _, file_name = self._text.rpartition("/")
        manifest = parts_dir / "_listing"
        if not manifest.exists():
            is_truncated = self._fs.truncate(self._path, at)
            while not (is_truncated or self._fs.isFileClosed(self._path)):
                time.sleep(_POLL_SECONDS)
            (parts_dir / "_draft").write_text(
                "\n".join(
                    name for name in parts_dir.names() if (parts_dir / name).size()
                )
            )
            (parts_dir / "_draft").move_to(manifest)
        staged_parts = {
            name: HadoopPath(self._hadoop, f"{parent_dir}/_{file_name}.{name}")
            for name in manifest.read_text().split()
        }
        for name in staged_parts.keys() & parts_dir.names():
            (parts_dir / name).move_to(staged_parts[name])
        if pending_paths := [
            part._path for part in staged_parts.values() if part.exists()
        ]:
            sources = self._hadoop.spark.sparkContext._gateway.new_array(
                self._hadoop.path, len(pending_paths)
            )
            for index, source in enumerate(pending_paths):
                sources[index] = source
            self._fs.concat(self._path, sources)
