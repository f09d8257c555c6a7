"""File and folder operations on any file system that Spark can access."""

from __future__ import annotations

import copy
import os
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession


class Location:
    """A Hadoop path with operations Spark's readers and writers lack, such as list and rename."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._context = spark.sparkContext
        self._path_type = self._java_type("org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(str(path))
        file_system = hadoop_path.getFileSystem(
            self._context._jsc.hadoopConfiguration()
        )
        self.path: str = file_system.makeQualified(hadoop_path).toString().rstrip("/")
        # Use the raw local file system to avoid writing a hidden checksum file next to each file.
        self._system = (
            file_system.getRawFileSystem()
            if self.path.startswith("file:")
            else file_system
        )

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._java_path())

    def children(self, only_empty: bool = False) -> Iterator[Location]:
        """Yield this folder's entries, if it exists, skipping those that Spark treats as hidden.

        Args:
            only_empty: List only zero-byte files.
        """
        if not self.exists():
            return
        for status in self._system.listStatus(self._java_path()):
            if only_empty and (status.getLen() or status.isDirectory()):
                continue
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield self / name

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._system.mkdirs(self._java_path())

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._java_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, failing if it exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it exists."""
        stream = self._system.create(self._java_path(), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location, replace: bool = False) -> None:
        """Rename this file atomically, so a partial file is never visible at the target path."""
        if not replace and target.exists():
            raise FileExistsError(target.path)
        if self._system.rename(self._java_path(), target._java_path()):
            return
        if not replace:
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"could not rename {self.path} to {target.path}")
        # HDFS supports rename with overwrite only through the FileContext API.
        option_type = self._java_type("org.apache.hadoop.fs.Options$Rename")
        options = self._context._gateway.new_array(option_type, 1)
        options[0] = option_type.OVERWRITE
        file_context = self._java_type(
            "org.apache.hadoop.fs.FileContext"
        ).getFileContext(self._system.getUri(), self._system.getConf())
        file_context.rename(self._java_path(), target._java_path(), options)

    def _java_path(self):
        return self._path_type(self.path)

    def _java_type(self, name: str):
        return getattr(self._context._jvm, name)


class TaskLocation:
    """The subset of `Location` needed to publish from executors, where Python has no JVM gateway.

    The constructor raises `OSError` or `ValueError` if PyArrow cannot access the path.
    """

    def __init__(self, path: str) -> None:
        scheme, _, local_path = path.partition(":")
        if scheme == "file":
            self._system = fs.LocalFileSystem()
            self._path = local_path
        else:
            self._system, self._path = fs.FileSystem.from_uri(
                path.replace("s3a:", "s3:", 1)
            )
        if self._system.get_file_info(self._path).type == fs.FileType.NotFound:
            raise FileNotFoundError(path)

    def __truediv__(self, name: str) -> TaskLocation:
        child = copy.copy(self)
        child._path = f"{self._path}/{name}"
        return child

    def children(self) -> Iterator[TaskLocation]:
        """Yield this folder's entries, if it exists, skipping those that Spark treats as hidden."""
        for entry in self._system.get_file_info(
            fs.FileSelector(self._path, allow_not_found=True)
        ):
            if not entry.base_name.startswith(("_", ".")):
                yield self / entry.base_name

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, creating its parent folder if needed."""
        self._system.create_dir(self._path.rpartition("/")[0])
        with self._system.open_output_stream(self._path) as stream:
            stream.write(content)

    def move_to(self, target: TaskLocation, replace: bool = False) -> None:
        """Rename this file in a single move operation."""
        if (
            not replace
            and self._system.get_file_info(target._path).type != fs.FileType.NotFound
        ):
            raise FileExistsError(target._path)
        self._system.move(self._path, target._path)


class NewFile:
    """A small file created atomically at a path that must not already exist."""

    def __init__(self, folder: Location, name: str, text: str) -> None:
        temp_file = folder / f"_{uuid.uuid4().hex}"
        temp_file.write_text(text)
        self.location = folder / name
        try:
            if not _try_hard_link(temp_file, self.location):
                temp_file.move_to(self.location)
        finally:
            temp_file._system.delete(temp_file._java_path(), False)

    def remove(self) -> None:
        """Remove the file."""
        self.location._system.delete(self.location._java_path(), False)


class NewFolder:
    """A new, uniquely named folder. The library only ever removes these and `NewFile`s."""

    def __init__(self, parent: Location, label: str) -> None:
        self.location = parent / f"{label}-{uuid.uuid4().hex}"
        self.path = self.location.path
        self.location.make_folder()

    def remove(self) -> None:
        """Remove the folder recursively."""
        self.location._system.delete(self.location._java_path(), True)

    def remove_part(self, name: str) -> None:
        """Remove the named subfolder, or this entire folder if it has no other visible entries."""
        subfolders = {
            subfolder.name: subfolder for subfolder in self.location.children()
        }
        if subfolders.keys() <= {name}:
            self.remove()
        elif name in subfolders:
            self.location._system.delete(subfolders[name]._java_path(), True)

    def remove_at_exit(self) -> None:
        """Schedule the folder for removal when the application exits."""
        path = self.location._java_path()
        path.getFileSystem(self.location._system.getConf()).deleteOnExit(path)


def _try_hard_link(source: Location, name: Location) -> bool:
    """Try to hard-link a local file. Unlike a rename, this fails if another writer took `name`."""
    if not source.path.startswith("file:"):
        return False
    try:
        os.link(source.path.removeprefix("file:"), name.path.removeprefix("file:"))
    except FileExistsError:
        raise
    except OSError:
        # Not every mounted file system supports hard links.
        return False
    return True
