"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so paths can be on any file system configured for the cluster.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match the path literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Location:
    """A file or directory on one of the cluster's file systems."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.path}/{name}")
        # Reuse the Hadoop configuration and file system, as looking them up is far slower than most file operations.
        vars(child).update(
            _hadoop=self._hadoop, _settings=self._settings, _system=self._system
        )
        return child

    @cached_property
    def _hadoop(self):
        class_names = ("Path", "FileUtil", "FileContext")
        return SimpleNamespace(
            **{
                name: getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")
                for name in class_names
            }
        )

    @cached_property
    def _settings(self):
        return self.spark._jsparkSession.sessionState().newHadoopConf()

    @cached_property
    def _path(self):
        return self._hadoop.Path(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Joining the paths in the JVM takes one Py4J call instead of several per path.
        paths = self._hadoop.FileUtil.stat2Paths(self._system.listStatus(self._path))
        joined_paths = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString(
            "\0"
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def size(self) -> int:
        """Return the total size in bytes of all files at this path, or 0 if there are none."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def url(self) -> str:
        """Return the fully qualified URL without a trailing slash, in the format of Spark's ``_metadata.file_path``."""
        qualified_path = self._system.makeQualified(self._path).toString()
        return self._hadoop.Path(qualified_path).toUri().toString().rstrip("/")

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def can_assemble(self) -> bool:
        """Return whether the file system can concatenate files without copying data, as HDFS can."""
        return self._system.hasPathCapability(self._path, "fs.capability.paths.concat")

    def assemble(self, parts: list["Location"]) -> None:
        """Concatenate ``parts`` into this file in order by relinking their blocks. They must be in the same directory."""
        sources = self.spark.sparkContext._gateway.new_array(
            self._hadoop.Path, len(parts)
        )
        for index, part in enumerate(parts):
            sources[index] = part._path
        self.write_text("")
        self._system.concat(self._path, sources)

    def publish_as(self, target: "Location") -> None:
        """Rename this completed file to ``target``, overwriting any existing file."""
        rename_enum = self.spark._jvm.org.apache.hadoop.fs.Options.Rename
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(self._path, target._path, options)

    @contextmanager
    def staging_folder(self) -> Iterator["Location"]:
        """Create a hidden staging subdirectory for in-progress files and delete it when the context exits."""
        staging_dir = self / f"_staging-{uuid4().hex}"
        self._system.mkdirs(staging_dir._path)
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._path, True)
