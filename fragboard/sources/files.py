"""File operations on any Hadoop file system that Spark is configured for."""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import cached_property, lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, identified by any path or URI that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    @cached_property
    def _hadoop_path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java_class(self, name: str):
        return _java_class(self.spark._jvm, name)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def is_on_local_disk(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def children(self) -> list["Location"]:
        """List the entries visible to Spark, sorted by name; empty if the folder does not exist."""
        if not self.exists():
            return []
        names = [
            path[-1]
            for path in self._paths(self._file_system.listStatus(self._hadoop_path))
        ]
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def filled_folders(self) -> list["Location"]:
        """List the subfolders that contain at least one entry visible to Spark, sorted by name."""
        escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path)
        pattern = Location(self.spark, f"{escaped_path}/[!_.]*/[!_.]*")
        paths = self._paths(self._file_system.globStatus(pattern._hadoop_path))
        return [self / name for name in sorted({path[-2] for path in paths})]

    def _paths(self, file_statuses) -> list[list[str]]:
        """Return the path components of each file status, fetched from the JVM in bulk."""
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_statuses
        )
        joined_paths = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.split("/") for path in joined_paths.split("\0") if path]

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether this file starts with ``prefix``, decompressing it if necessary."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            if codec := _get_codec_factory(self.spark).getCodec(self._hadoop_path):
                stream = codec.createInputStream(stream)
            return stream.readNBytes(len(prefix)) == prefix
        finally:
            stream.close()

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create this folder, which must not exist, and return a cleanup function that deletes it.

        If the function is never called, the folder is deleted when the application exits.
        """
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

        def cleanup() -> None:
            self._file_system.delete(self._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(self._hadoop_path)

        return cleanup

    @contextmanager
    def staging_folder(self) -> Iterator["Location"]:
        """Yield a new hidden subfolder for staging files, and delete it on exit."""
        staging = self / f".staging-{uuid4().hex}"
        cleanup = staging.make_temporary_folder()
        try:
            yield staging
        finally:
            cleanup()

    def publish_as(self, target: "Location") -> None:
        """Rename this fully written file to ``target``, so readers never see a partial write."""
        if self._file_system.rename(self._hadoop_path, target._hadoop_path):
            return
        # HDFS and object stores need the OVERWRITE option to rename onto an existing file.
        rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._java_class(
            "org.apache.hadoop.fs.FileContext"
        ).getFileContext(
            self._file_system.getUri(), self.spark._jsc.hadoopConfiguration()
        )
        file_context.rename(self._hadoop_path, target._hadoop_path, options)

    def without_checksum(self) -> "Location":
        """Rename this staged file to detach it from its local ``.crc`` sidecar file, if any."""
        checksum = Location(
            self.spark, f"{self.path.removesuffix(self.name)}.{self.name}.crc"
        )
        if not (self.is_on_local_disk() and checksum.exists()):
            return self
        renamed_file = Location(self.spark, f"{self.path}.plain")
        self._file_system.getRawFileSystem().rename(
            self._hadoop_path, renamed_file._hadoop_path
        )
        return renamed_file

    def write_note(self, name: str, text: str) -> None:
        """Atomically write a small text file to this folder."""
        with self.staging_folder() as staging:
            staged_file = staging / name
            staged_file.write_bytes(text.encode())
            staged_file.publish_as(self / name)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file. Intended for small files."""
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_note(self) -> str:
        """Return the content of this small text file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_days(self, name: str, days: Iterable[date]) -> None:
        """Write ``days`` to a text file in this folder, one date per line."""
        self.write_note(name, "".join(f"{day}\n" for day in sorted(days)))

    def read_days(self) -> list[date]:
        """Return the dates listed in this text file."""
        return [date.fromisoformat(line) for line in self.read_note().split()]


@lru_cache(maxsize=32)
def _java_class(jvm, name: str):
    return getattr(jvm, name)


@lru_cache(maxsize=1)
def _get_codec_factory(spark: SparkSession):
    factory_class = _java_class(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    return factory_class(spark._jsc.hadoopConfiguration())
