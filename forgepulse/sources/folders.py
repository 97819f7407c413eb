"""A minimal Hadoop FileSystem wrapper that works on any file system Spark supports."""

from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A location given as a path or a Hadoop URI. Names passed to methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        apache = spark.sparkContext._jvm.org.apache
        self._hadoop = apache.hadoop.fs
        self._commons = apache.commons
        self._path_type = self._hadoop.Path
        root = self._path_type(str(location))
        self._files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._own: set[str] = set()
        self.location = self._files.makeQualified(root).toString()

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of `name`, or `name` itself if it is already a URI."""
        return name if urlparse(name).scheme else f"{self.location}/{name}".rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether a file or folder exists at `name`."""
        return self._files.exists(self._path(name))

    def is_folder(self) -> bool:
        """Return whether the location exists and is a folder."""
        return self.exists() and self._files.getFileStatus(self._path("")).isDirectory()

    def is_empty_folder(self, name: str) -> bool:
        """Return whether `name` is a folder with no entries, including hidden ones."""
        return self.exists(name) and not len(self._files.listStatus(self._path(name)))

    def children(self, name: str = "") -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        # Fetch all paths as `{a,b}` in one Py4J call; one call per path costs more than listing.
        paths = self._hadoop.FileUtil.stat2Paths(
            self._files.listStatus(self._path(name))
        )
        listing = self._commons.lang3.ArrayUtils.toString(paths)
        names = (
            entry[:-1] for entry in listing.split(f"{self._path(name).toString()}/")[1:]
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def make(self, name: str = "") -> str:
        """Create a folder and its parents if needed, and return its URI."""
        self._files.mkdirs(self._path(name))
        return self.uri(name)

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or folder to `new_name`, which must not already exist."""
        if self.exists(new_name):
            raise FileExistsError(
                f"{self.uri(new_name)} exists; is another job writing here?"
            )
        self._files.mkdirs(self._path(new_name).getParent())
        if not self._files.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not move {self.uri(name)} to {self.uri(new_name)}")
        if name in self._own:
            self._own.remove(name)
            self._own.add(new_name)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return self._commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file without overwriting an existing one."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def claim(self, prefix: str) -> str:
        """Return a unique name (`prefix` plus a UUID) and mark it as owned by this instance."""
        name = prefix + uuid4().hex
        self._own.add(name)
        return name

    def claimed(self) -> list[str]:
        """List the names this instance owns through `claim`, reflecting any later renames."""
        return sorted(self._own)

    def delete_file(self, name: str) -> None:
        """Delete a single file, which the caller must have written in this run."""
        self._files.delete(self._path(name), False)

    def discard_if_own(self, name: str) -> None:
        """Recursively delete `name` only if this instance owns it or its parent through `claim`."""
        if name in self._own or name.rpartition("/")[0] in self._own:
            self._files.delete(self._path(name), True)
            self._own.discard(name)

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary folder that is deleted on application exit, and return its URI."""
        location = self.make(self.claim(prefix))
        self._files.deleteOnExit(self._path(location))
        return location

    def _path(self, name: str):
        return self._path_type(self.uri(name))
