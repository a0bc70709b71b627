"""Spark session setup and the shared checkpoint directory for intermediate results."""

import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Roughly 50 MB for the narrow rows that are broadcast.
MAX_BROADCAST_ROWS = 500_000


def build_session(
    master: str | None = None, spark_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Resource sizing is left to the cluster configuration."""
    builder = SparkSession.builder.appName("rxtrends").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Recording the Python call site of every expression makes plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(spark_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset. It then uses the folder that Spark keeps for the
    session's files, which Spark removes when the session stops.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = SparkFiles.getRootDirectory()
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/rxtrends-{label}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it has at most ``max_rows`` rows.

    Adaptive query execution would detect a small side itself, but only after shuffling the large
    one. Checkpointing also helps a side that is too large to broadcast: Spark only splits a skewed
    key if both sides come directly from a shuffle.
    """
    df = checkpointed(df)
    return broadcast(df) if df.count() <= max_rows else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as parameters or file metadata.

    Converting through Arrow gives a relation of known size that needs no Python worker to scan.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
