"""Session settings and the shared work folder.

Jobs that write intermediate tables or models use the folder the cluster names
in ``spark.checkpoint.dir``. A local session without that setting gets a fresh
temporary folder; a cluster session without it is an error, because a
machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution, Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "payrisk", **conf: str) -> SparkSession:
    """Create or get a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local session without the
    setting gets a folder of its own, made once per session.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share")
        path = _LOCAL_DIRS.get(id(sc))
        if path is None:
            path = tempfile.mkdtemp(prefix="payrisk-")
            _LOCAL_DIRS[id(sc)] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared folder and read back, so that later steps survive a lost executor and know its size."""
    path = os.path.join(run_dir(df.sparkSession, "steps"), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """JSON objects with a repeated key parse with the last value winning, as common JSON readers do.

    Spark's variant parser rejects such objects unless this setting is on; the
    request and message decoders turn it on for the session they run in.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
