"""Session helpers: the shared work folder and the tables that jobs write there to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Jobs that cut lineage or keep streaming state write below it. A local session without the setting gets a
    scratch folder of its own; on a cluster the setting is required, as machines share no local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.split("[")[0] == "local":
        d = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class Stages:
    """Intermediate tables of one job run, written as Parquet below the shared work folder and read back.

    Reading a written table cuts the lineage: after the loss of an executor, Spark rereads it instead of computing
    it again. `drop` removes tables that this object wrote, once nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_dir(spark, name)
        self._paths: dict[int, str] = {}
        self._count = 0

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self._count}"
        self._count += 1
        df.write.option("compression", "zstd").parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        out._stage_path = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for df in tables:
            path = self._paths.pop(id(df), None)
            if path:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)
