"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. No operation overwrites or deletes an existing entry."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path_class(str(path))
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def url(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._folder).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._system.makeQualified(self._folder).toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._folder)
        )

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._system.exists(self._entry(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._folder).getLength()

    def hidden_paths(self) -> list[str]:
        """Recursively list the relative paths that Spark skips because their names start with ``_`` or ``.``."""
        root = self.absolute_path().rstrip("/")
        pattern, matches = (
            self._path_class(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.url())),
            [],
        )
        while self._system.globStatus(pattern):
            matches += [
                status.getPath()
                for status in self._system.globStatus(
                    self._path_class(pattern, "[_.]*")
                )
            ]
            pattern = self._path_class(pattern, "[^_.]*")
        return sorted(
            path.toUri().getPath().removeprefix(f"{root}/") for path in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Fails if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Fails if the destination already exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self._entry(new_name)} exists already.")
        if not self._system.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"Could not rename {self._entry(name)} to {new_name}.")

    def _entry(self, name: str):
        return self._path_class(self._folder, name)
