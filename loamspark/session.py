"""Session settings and shared-folder helpers.

Jobs that loop (pointer jumping on drainage graphs) cut lineage with
reliable checkpoints, and jobs that publish tables write them under a
shared folder.  Both live under the folder the cluster names in
``spark.checkpoint.dir``; a private folder is only created when that
setting is absent on a local-mode session (tests, notebooks).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

#: Settings every job relies on: adaptive execution for runtime re-planning
#: and skew splitting, and a fixed zone so nothing depends on the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_DIR_CONF = "spark.loamspark.outputDir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "loamspark", driver_memory: str = "16g"
) -> SparkSession:
    """A session with the settings the jobs expect (for scripts and tests)."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the session runs in local mode, a private folder is created; on a
    cluster an unset value is an error, because a machine-local folder is
    not visible to executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path is None:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="loamspark-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


class RoundFiles:
    """Parquet folders written by one iterative loop, deleted when no longer read.

    A loop writes each round under the shared checkpoint folder and reads it
    back, which cuts the lineage: a lost executor only recomputes the current
    round.  A reliable ``checkpoint()`` would cut it too, but it keeps the
    size estimate of the plan it replaced; Spark estimates a join as the
    product of its inputs, so after a few dozen rounds that estimate has
    thousands of digits and planning alone runs out of memory.  A re-read
    table is sized from its files, which keeps broadcast and partition
    coalescing decisions honest.

    Only folders this object wrote are ever deleted, so disk use stays at a
    few copies of the loop state instead of one per round.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.base = f"{checkpoint_dir(spark).rstrip('/')}/loamspark-rounds/{uuid.uuid4().hex}"
        self.paths: list[str] = []
        self._written = 0

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/{self._written}"
        self._written += 1
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def write_counting(self, df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Writes ``df`` like ``write`` and counts its rows meeting ``condition`` in the same pass.

        The count is an observed metric of the write, so a loop learns
        whether it is done without scanning the state again.
        """
        seen = Observation()
        out = self.write(df.observe(seen, F.count_if(condition).alias("n")))
        return out, int(seen.get["n"])

    def release(self, keep: int = 1) -> None:
        """Deletes every folder written here except the last ``keep``."""
        old, self.paths = (self.paths[:-keep], self.paths[-keep:]) if keep else (self.paths, [])
        if not old:
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in old:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            fs = hpath.getFileSystem(conf)
            fs.delete(hpath, True)
            # The loop's own folder goes too once nothing written here is left in it.
            parent = hpath.getParent()
            if fs.exists(parent) and len(fs.listStatus(parent)) == 0:
                fs.delete(parent, False)

    def hand_over(self, parent: "RoundFiles | None") -> None:
        """Leaves the remaining folders to ``parent`` to release (kept when there is none)."""
        if parent is not None:
            parent.paths.extend(self.paths)
        self.paths = []


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once under the shared checkpoint folder and reads it back (see ``RoundFiles``)."""
    return RoundFiles(df.sparkSession).write(df)


def output_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for one run of job ``name``.

    ``base`` wins; else the ``spark.loamspark.outputDir`` setting; else a
    folder beside the checkpoints.  Every run gets its own sub-folder, so a
    job never overwrites or deletes earlier results.
    """
    if base is None:
        base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if base is None:
        base = checkpoint_dir(spark).rstrip("/") + "/loamspark-output"
    return f"{base.rstrip('/')}/{name}/run-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")
