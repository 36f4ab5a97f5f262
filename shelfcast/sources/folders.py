"""Path and folder utilities for the cluster's shared file system."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or folder accessed through the same Hadoop FileSystem API that Spark uses."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports file paths."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def listing(self) -> dict[str, int]:
        """Map entry names to modification times in milliseconds, skipping those Spark ignores."""
        statuses = self._files.listStatus(self._path)
        mtimes = {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }
        return {
            name: mtime
            for name, mtime in mtimes.items()
            if not name.startswith(("_", "."))
        }

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this folder."""
        temp_path = self / f"_{name}.{uuid4().hex}"
        target_path = self / name
        stream = self._files.create(temp_path._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target_path.exists() or not self._files.rename(
            temp_path._path, target_path._path
        ):
            raise FileExistsError(f"{target_path.location} was written by another run")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which Spark's checkpoints are sent to as well.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


class ManagedFolder(SharedPath):
    """A folder this run creates, by default in the shared folder. Only these may be deleted."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent or get_shared_folder(spark)}/{self.name}")
        self._files.mkdirs(self._path)

    def fill(
        self, rows: DataFrame, *partition_by: str, **options: str | int
    ) -> DataFrame:
        """Append ``rows`` to this folder as Parquet and read the result back."""
        writer = rows.write.mode("append").options(**options)
        writer.partitionBy(*partition_by).parquet(self.location)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.location)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if set, otherwise create an output folder under the shared folder."""
    return str(output_dir) if output_dir else ManagedFolder(spark, prefix).location


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return an output subpath that can be overwritten without affecting the rest of the folder."""
    return f"{resolve_output_folder(spark, output_dir, name)}/{name}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder for intermediate results, deleted when the application exits."""
    folder = ManagedFolder(spark, prefix)
    folder.discard_on_exit()
    return folder.location


def stage(rows: DataFrame, prefix: str, **options: str | int) -> DataFrame:
    """Materialize ``rows``, using ``options``, in a scratch table that survives executor loss."""
    folder = ManagedFolder(rows.sparkSession, prefix)
    folder.discard_on_exit()
    return folder.fill(rows, **options)


def require_training_output(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if there is no training output at ``path``."""
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"{path} is missing; run the training job first")
