"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.location)

    def create(self) -> None:
        self.file_system.mkdirs(self.location)

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of entries matching the glob ``pattern``."""
        entries = self.file_system.globStatus((self / pattern).location) or []
        return [entry.getPath().getName() for entry in entries]

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        return sorted(
            int(name.removeprefix(prefix)) for name in self.names(f"{prefix}*")
        )

    def move_to(self, target: "Folder") -> None:
        if target.exists() or not self.file_system.rename(
            self.location, target.location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        """Write ``df`` to the subfolder ``name`` unless it already exists. Return whether it was written.

        Files are written to a hidden staging directory that is then renamed, so readers never see
        partial output and a failed job can be safely retried.
        """
        target = self / name
        if target.exists():
            return False
        staging = self / f"_pending-{uuid.uuid4().hex}"
        df.write.parquet(staging.path, partitionBy=list(partition_by) or None)
        staging.move_to(target)
        return True
