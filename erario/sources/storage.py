"""Path and file utilities built on the Hadoop file systems that Spark uses for I/O."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from erario.errors import MissingInputError

# Maximum path segment length in bytes, by URI scheme. Object stores have no such limit.
_NAME_LIMITS = {"file": 255, "hdfs": 255, "viewfs": 255}


def join_path(root: str, *segments: str) -> str:
    """Join path segments with ``/``. Works for both local paths and URIs."""
    return "/".join([str(root).rstrip("/"), *segments])


def _basename(path: str) -> str:
    return str(path).rstrip("/").rpartition("/")[2]


class ManagedFolder:
    """A folder created by the current run. Only these folders are ever deleted."""

    def __init__(self, path: str, filesystem: Any, location: Any) -> None:
        self.path = path
        self._system = filesystem
        self._location = location

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def rename(self, path: str) -> None:
        """Rename the folder within its parent. The destination must not already exist."""
        if not self._system.rename(
            self._location, self._location.getParent().suffix(f"/{_basename(path)}")
        ):
            raise OSError(f"{self.path} could not be renamed to {path}.")

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


class Storage:
    """Wrapper around the session's Hadoop file systems: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str) -> tuple[Any, Any]:
        location = self._hadoop.Path(str(path))
        return location.getFileSystem(self._configuration), location

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
        filesystem, location = self._resolve(path)
        return filesystem.makeQualified(location).toString()

    def exists(self, path: str) -> bool:
        """Check whether a file or folder exists at the path."""
        filesystem, location = self._resolve(path)
        return filesystem.exists(location)

    def is_file(self, path: str) -> bool:
        """Check whether the path is a file rather than a folder."""
        filesystem, location = self._resolve(path)
        return filesystem.getFileStatus(location).isFile()

    def require(self, path: str, hint: str) -> None:
        """Raise ``MissingInputError`` with a hint for the operator if the path does not exist."""
        if not self.exists(path):
            raise MissingInputError(f"{path} does not exist. {hint}")

    def children(self, folder: str) -> list[str]:
        """The sorted names directly in a folder; none if it does not exist."""
        filesystem, location = self._resolve(folder)
        if not filesystem.exists(location):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(location)
        )

    def size_bytes(self, path: str) -> int:
        """Return the size of a file, or the total size of a folder's contents, in bytes."""
        filesystem, location = self._resolve(path)
        return filesystem.getContentSummary(location).getLength()

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named folder under ``parent``."""
        path = join_path(parent, f"{prefix}{uuid.uuid4().hex}")
        filesystem, location = self._resolve(path)
        filesystem.mkdirs(location)
        return ManagedFolder(path, filesystem, location)

    def new_folder_beside(self, path: str) -> ManagedFolder:
        """Create a staging folder as a sibling of ``path``, on the same file system."""
        parent, _, name = self.absolute(path).rpartition("/")
        return self.new_folder(parent, f"{name}-draft-")

    def name_limit(self, path: str) -> int | None:
        """Return the file system's maximum path segment length in bytes, or ``None`` if it has no limit."""
        return _NAME_LIMITS.get(self.absolute(path).partition(":")[0])

    def read_json(self, path: str) -> Any:
        """Read a small JSON file."""
        filesystem, location = self._resolve(path)
        stream = filesystem.open(location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, value: Any) -> None:
        """Atomically create a small JSON file. It must not already exist."""
        filesystem, location = self._resolve(path)
        temp_path = self._hadoop.Path(
            location.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = filesystem.create(temp_path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if filesystem.exists(location) or not filesystem.rename(temp_path, location):
            raise FileExistsError(
                f"{path} was written by another job at the same time."
            )
