"""File utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name

from tickloom.runtime import lookup_table

# Path separators, glob and partition syntax, control characters, and hidden-file prefixes.
_UNSAFE_IN_NAME = re.compile(r"[/\\:%*?\[\]{},=\x00-\x1f]|\A[._]")


def safe_name(name: str) -> str:
    """Percent-encode a name taken from data for use as a single, non-hidden path segment."""
    return _UNSAFE_IN_NAME.sub(lambda match: f"%{ord(match[0]):02X}", name)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def input_file_names(df: DataFrame) -> dict[str, str]:
    """Map each input file's :meth:`Location.absolute` path to the URI that ``input_file_name`` returns."""
    return {unquote(uri).replace(":///", ":/", 1): uri for uri in df.inputFiles()}


def with_folder_name(df: DataFrame, column: str) -> DataFrame:
    """Add each row's source ``file`` and parent directory name to a file scan, undoing :func:`safe_name` encoding."""
    dir_names = [(uri, unquote(unquote(uri.split("/")[-2]))) for uri in df.inputFiles()]
    dir_lookup = lookup_table(
        df.sparkSession, dir_names, f"file string, {column} string"
    )
    return df.withColumn("file", input_file_name()).join(dir_lookup, "file")


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a location is required")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, self.resolve(child))

    def resolve(self, child: str) -> str:
        """Resolve ``child`` against this path. Absolute paths are returned unchanged."""
        return (
            child
            if re.match(r"/|[A-Za-z][\w+.-]*:/", child)
            else f"{self.path}/{child}"
        )

    def absolute(self) -> str:
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def size(self) -> int:
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries."""
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> list["Location"]:
        """List non-hidden files recursively, or just this location if it is a file."""
        if self._system.getFileStatus(self._hadoop_path).isFile():
            return [self]
        return [file for name in self.names() for file in (self / name).files()]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, keeping the listing in the JVM."""
        matches = self._system.globStatus((self / pattern)._hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_end(self, length: int) -> bytes:
        return self.read_bytes(max(self.size() - length, 0))

    def read_bytes(self, offset: int = 0) -> bytes:
        stream = self._system.open(self._hadoop_path)
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def set_modified(self, epoch_ms: int) -> None:
        self._system.setTimes(self._hadoop_path, epoch_ms, -1)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, whose parent must exist. Raises ``FileExistsError`` if ``target`` exists.

        If two directory renames race, Hadoop nests the second inside the first, which is how the conflict is detected.
        """
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise (FileExistsError if target.exists() else OSError)(
                f"cannot move {self.path} to {target.path}"
            )
        if (target / self._hadoop_path.getName()).exists():
            raise FileExistsError(target.path)
