"""Directory operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """Lists a directory and manages marker files and other small files in it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children, or an empty list if it does not exist."""
        path = self._hadoop_path(self.path)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def mark(self, name: str) -> None:
        """Create the empty marker file `name`. Fails if it already exists."""
        self._files.create(self._hadoop_path(self.path, name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a temporary file, then rename it to `name` so that partial writes are never visible."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(
            self._files.create(self._hadoop_path(self.path, temp_name), False)
        ) as stream:
            stream.write(text.encode())
        self._rename(temp_name, name)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on a staging directory, then rename that directory to `name`.

        Any previous version is moved under `_superseded`, so a failed or interrupted write loses no data.
        """
        version = uuid.uuid4().hex
        write_fn(f"{self.path}/_draft-{version}")
        if name in self:
            self._rename(name, f"_superseded/{version}/{name}")
        self._rename(f"_draft-{version}", name)

    def read_text(self, name: str) -> str:
        """Return the contents of the small file `name`."""
        with closing(self._files.open(self._hadoop_path(self.path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _rename(self, old_name: str, new_name: str) -> None:
        target = self._hadoop_path(self.path, new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(self.path, old_name), target):
            raise OSError(f"could not create {self.path}/{new_name}")
