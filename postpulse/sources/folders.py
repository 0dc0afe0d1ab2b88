"""Folders on any Spark-accessible file system, with atomic, write-once publishing."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. Like Spark checkpointing, publishing requires atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here = False

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _resolve(self):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def is_mounted(self) -> bool:
        """Return whether the folder is on a local disk or network mount rather than in a storage service."""
        fs, _ = self._resolve()
        return fs.getUri().getScheme() == "file"

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        fs, hadoop_path = self._resolve()
        fs.mkdirs(hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        fs, hadoop_path = self._resolve()
        if not fs.exists(hadoop_path):
            return []
        # Fetch the listing from the JVM as a single string; one Py4J call per entry would be much slower.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def size_in_bytes(self) -> int:
        fs, hadoop_path = self._resolve()
        return fs.getContentSummary(hadoop_path).getLength()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, which must not already exist."""
        fs, hadoop_path = self._resolve()
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        """Read the small file at this path as text."""
        fs, hadoop_path = self._resolve()
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def move_if_free(self, target: "Folder") -> bool:
        """Rename the folder to ``target``. Return False if the target already exists."""
        fs, hadoop_path = self._resolve()
        if target.exists():
            return False
        if not fs.rename(hadoop_path, target._resolve()[1]):
            raise OSError(f"cannot move {self} to {target}")
        return True

    def move_to(self, target: "Folder") -> None:
        if not self.move_if_free(target):
            raise FileExistsError(f"cannot move {self} to {target}")

    def new_child(self, prefix: str) -> "Folder":
        """Return a uniquely named subfolder."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child._made_here = True
        return child

    def publish(self, write_fn: Callable[["Folder"], object]) -> bool:
        """Atomically populate this folder with ``write_fn``. If it exists, leave it unchanged and return False.

        Files are written to a hidden staging folder that is then renamed into place. Readers never see a
        partial write, and a step retried after a failure has nothing to overwrite.
        """
        if self.exists():
            return False
        staging = Folder(self.spark, self.path.rpartition("/")[0] or ".").new_child(
            "_draft"
        )
        is_published = False
        try:
            write_fn(staging)
            is_published = staging.move_if_free(self)
        finally:
            if not is_published:
                staging.discard()
        self._made_here |= is_published
        return is_published

    def discard(self) -> None:
        """Delete the folder. Only allowed if this instance came from ``new_child`` or published the folder."""
        if not self._made_here:
            raise PermissionError(f"{self} was not made by this run")
        fs, hadoop_path = self._resolve()
        fs.delete(hadoop_path, True)
