"""File operations not covered by the DataFrame API, for any file system accessible to the cluster."""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import accumulate

from pyspark.sql import Row, SparkSession

_COPY_BUFFER_BYTES = 1 << 20
# Folders created by this run. Deletion is restricted to these folders and their contents.
_own_folders: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._new_array = spark.sparkContext._gateway.new_array
        self._path = self._hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path (absolute, with scheme), as it appears in file listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if this is not a mounted file system."""
        uri = self._fs.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def parent(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).getParent().toString()

    def names_in(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        if not self.exists(folder):
            return []
        matches = self._fs.listStatus(
            self._path(folder), self._hadoop.fs.GlobFilter(pattern)
        )
        return sorted(status.getPath().getName() for status in matches)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def create_marker(self, path: str) -> None:
        """Create an empty file. Fails if the file already exists."""
        self._fs.create(self._path(path), False).close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate files from one folder into a new file in the same folder.

        Uses native concat where supported, which moves no data (HDFS relinks blocks). On a shared mount,
        executors write each part at its offset in the target. Otherwise the bytes are streamed through the driver.
        """
        sources = [
            path
            for path in map(self._path, parts)
            if self._fs.getFileStatus(path).getLen() > 0
        ]
        if self._fs.hasPathCapability(self._path(target), "fs.capability.paths.concat"):
            java_paths = self._new_array(self._path, len(sources))
            for index, source in enumerate(sources):
                java_paths[index] = source
            self.create_marker(target)
            self._fs.concat(self._path(target), java_paths)
            return
        if self.mounted_path(target):
            self._copy_into_place(sources, target)
            return
        with closing(self._fs.create(self._path(target), False)) as output:
            for source in sources:
                with closing(self._fs.open(source)) as part:
                    self._hadoop.io.IOUtils.copyBytes(
                        part, output, _COPY_BUFFER_BYTES, False
                    )

    def _copy_into_place(self, sources: Sequence, target: str) -> None:
        part_paths = [self.mounted_path(source.toString()) for source in sources]
        target_path = self.mounted_path(target)
        offsets = list(
            accumulate(
                (self._fs.getFileStatus(source).getLen() for source in sources),
                initial=0,
            )
        )

        # Idempotent: a retried task writes the same bytes at the same offset.
        def copy_part(task: Row) -> None:
            with open(part_paths[task.id], "rb") as part, open(
                target_path, "r+b"
            ) as output:
                output.seek(offsets[task.id])
                shutil.copyfileobj(part, output, _COPY_BUFFER_BYTES)

        open(target_path, "xb").close()
        self._spark.range(
            len(part_paths), numPartitions=max(len(part_paths), 1)
        ).foreach(copy_part)

    def new_folder(self, parent: str, prefix: str, *, until_exit: bool = False) -> str:
        """Create a uniquely named folder. If ``until_exit``, it is deleted when the application exits."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        _own_folders.add(folder)
        if until_exit:
            self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a folder that is deleted when the ``with`` block exits."""
        folder = self.new_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.remove_own(folder)

    def remove_own(self, folder: str) -> None:
        """Delete a folder created by `new_folder` in this run, or a direct child of such a folder."""
        if _own_folders.isdisjoint([folder, folder.rpartition("/")[0]]):
            raise ValueError(f"{folder} was not made by this run")
        self._fs.delete(self._path(folder), True)
        _own_folders.discard(folder)
