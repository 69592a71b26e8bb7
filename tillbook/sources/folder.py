"""File listing and small-file I/O on any Hadoop-compatible file system (HDFS, object store, local disk)."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder that may not exist yet. All names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        qualified_path = self._fs.makeQualified(hadoop_path)
        self.path: str = qualified_path.toString().rstrip("/")
        self.depth: int = qualified_path.depth()

    def pattern(self, glob: str) -> str:
        """Expand a relative glob into a fully qualified pattern for a Spark reader."""
        return f"{escape_glob(self.path)}/{glob}"

    def first_match(self, glob: str) -> str | None:
        """Return the full path of the first match, if any, escaped for a Spark reader."""
        matches = self._matches(glob)
        return escape_glob(matches[0].getPath().toString()) if len(matches) else None

    def names(self, glob: str) -> list[str]:
        """Return the sorted relative paths that match a glob."""
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :]
            for status in self._matches(glob)
        )

    def size(self, name: str) -> tuple[int, int]:
        """Return a subfolder's size in bytes and its file count."""
        summary = self._fs.getContentSummary(self._child(name))
        return summary.getLength(), summary.getFileCount()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new file; fail if it exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or folder; fail if the target exists."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def make_folder(self, name: str = "") -> None:
        """Create a subfolder, or this folder if no name is given."""
        self._fs.mkdirs(self._child(name))

    def remove(self, name: str = "") -> None:
        """Recursively delete a path, by default this folder. Use only on paths the caller has just created."""
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _matches(self, glob: str):
        return self._fs.globStatus(self._path_class(self.pattern(glob))) or []
