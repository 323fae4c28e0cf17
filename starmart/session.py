"""Session-level helpers: the shared work folder and the tables that a run keeps there for itself."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets its own
    fresh temporary folder, which is then also registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    path = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="starmart-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_id() -> str:
    """A sortable, unique name for one run of a job."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{run_id()}"



def remove_written(spark: SparkSession, location: str) -> None:
    """Remove a table that the calling run wrote itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Workspace:
    """The tables that one run writes for itself, in a new folder under the shared work folder.

    Only what this object wrote is ever removed: a name it did not write is refused.
    """

    def __init__(self, spark: SparkSession, job: str, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or fresh_dir(spark, job)
        self._written: set[str] = set()

    def part(self, name: str) -> Workspace:
        """A workspace of its own inside this one, and removed with it."""
        return Workspace(self.spark, name, self.location(name))

    def location(self, name: str) -> str:
        """Where the table ``name`` is to be written by the caller; it then belongs to this workspace."""
        if name in self._written:
            raise ValueError(f"{name} is already written in {self.path}")
        self._written.add(name)
        return f"{self.path}/{name}"

    def keep(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        """``df`` written as Parquet, with the writer's ``options``, and read back, so that nothing before it runs again."""
        location = self.location(name)
        df.write.options(**options).parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def drop(self, *names: str) -> None:
        """Remove tables that no frame in use reads any more."""
        for name in names:
            self._written.remove(name)
            remove_written(self.spark, f"{self.path}/{name}")

    def close(self) -> None:
        """Remove all tables left, and the folder once it is empty."""
        self.drop(*sorted(self._written))
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if files.exists(path) and not files.listStatus(path):
            files.delete(path, False)
