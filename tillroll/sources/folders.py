"""Helpers for the cluster's file system, shared scratch space and checkpoints."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Hadoop FileSystem wrapper for file operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(location)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._fs.isDirectory(self._path) and self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths under this folder that match a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._child(pattern)) or []
        )

    def last_name(self, pattern: str) -> str:
        """Return the last entry of ``names`` without fetching every name from the JVM."""
        entries = self._fs.globStatus(self._child(pattern))
        return entries[len(entries) - 1].getPath().getName()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._fs.exists(self._child(name)) or not self._fs.rename(
            temp_path, self._child(name)
        ):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._path_class(self._path, name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    # toDF assigns new expression ids. With the original ids, a join back to the source can fail to resolve.
    return df.toDF(*df.columns).checkpoint()
