"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on the Hadoop file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._spark, self._jvm = spark, spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches_any(self) -> bool:
        """Return whether the path, treated as a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or ``None`` if the URI scheme is not ``file``."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def uri_path(self) -> str:
        """Return the percent-encoded absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getRawPath()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since fetching them individually takes three Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        return sorted(
            f",{listing}".split(f",{self._fs.makeQualified(self._path).toString()}/")[
                1:
            ]
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file. This is atomic, even on object stores."""
        self._fs.create(self._new_path(self._path, name), False).close()

    def move_to(self, location: str) -> None:
        """Rename the path to ``location``. Raise ``OSError`` rather than overwrite an existing path."""
        target = self._new_path(location)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"could not move {self.location} to {location}")

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Change the extension of matching files in this directory, since Spark's writers cannot set a custom one."""
        for name in (name for name in self.names() if name.endswith(old_suffix)):
            self.child(name).move_to(
                f"{self.location}/{name.removesuffix(old_suffix)}{new_suffix}"
            )


class TemporaryFolder(Folder):
    """A randomly named temporary directory under ``parent``. These are the only paths the library ever deletes.

    If ``hidden`` is set, Spark's readers skip the directory when listing ``parent``.
    """

    def __init__(self, spark: SparkSession, parent: str, hidden: bool = False):
        super().__init__(
            spark, f"{parent.rstrip('/')}/{'_' * hidden}txnflow-{uuid.uuid4().hex}"
        )
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now rather than on application exit."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
