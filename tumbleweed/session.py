"""Session construction and the shared work folder.

Jobs that write tables, streaming checkpoints or intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir``; that folder must be shared storage visible to every
executor. tumbleweed reads the setting from the session; only a local-mode session (one machine)
without it gets a private temporary folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tumbleweed session wants: adaptive execution (runtime coalescing of shuffle
# partitions, skew-join splitting, broadcast conversion from measured sizes), Arrow for the few
# Python steps, and the RocksDB state store so streaming state can exceed executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Aim scan splits and post-shuffle partitions at 256 MB: large enough to amortise task
    # overhead, small enough that a partition's sort or hash buffer fits executor memory.
    "spark.sql.files.maxPartitionBytes": str(256 << 20),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Target bytes per shuffle partition before adaptive coalescing.
SHUFFLE_PARTITION_BYTES = 128 << 20


def shuffle_partitions_for(input_bytes: int, minimum: int = 200) -> int:
    """Initial shuffle partition count for jobs reading ``input_bytes`` of landed data.

    Adaptive execution coalesces partitions that turn out small, but never splits large ones
    (outside skewed joins), so the initial count must be sized for the biggest shuffle: about
    100 TB of messages needs some 800k partitions of 128 MB. Streaming queries keep the count of
    their first checkpoint, so size it for the expected peak before the first start.
    """
    return max(minimum, -(-input_bytes // SHUFFLE_PARTITION_BYTES))


def build_session(
    master: str | None = None,
    app_name: str = "tumbleweed",
    conf: dict[str, str] | None = None,
    input_bytes: int | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with tumbleweed's recommended settings.

    ``conf`` entries override the defaults; ``master`` is left to spark-submit when None.
    ``input_bytes`` (the landed data a job reads) sizes the shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if input_bytes is not None:
        builder = builder.config(
            "spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes))
        )
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A cluster session must name one. A local-mode session without one (a single machine, as in
    tests) gets a fresh private folder, which is then recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: tumbleweed needs a shared folder for its "
                "tables, streaming checkpoints and lineage checkpoints"
            )
        root = tempfile.mkdtemp(prefix="tumbleweed-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "tumbleweed", job, uuid.uuid4().hex)


def materialize(df):
    """Compute ``df`` once, write it as a parquet table under the shared checkpoint folder and
    return the table read back, which cuts the lineage.

    Used where a plan reads the same intermediate table more than once (an exact median ranks a
    slice of the value counts chosen from a histogram of the same counts): the expensive upstream
    work (decoding, shuffles) then runs once, and a lost executor re-reads the files from shared
    storage instead of recomputing upstream stages. Unlike ``Dataset.checkpoint``, which runs a
    second job to write the files, the table is written by the job that computes it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new streaming query: two per core of the cluster."""
    return 2 * spark.sparkContext.defaultParallelism


def start_with_state_partitions(spark: SparkSession, writer, state_partitions: int | None):
    """``writer.start()`` with ``state_partitions`` shuffle (and state store) partitions in RocksDB.

    A streaming query fixes its number of state partitions and its kind of state store at its first
    start and keeps them in the checkpoint, so they are chosen here rather than inherited from
    whatever the session holds; the session's settings are restored once the query has been created.
    """
    store = "spark.sql.streaming.stateStore.providerClass"
    partitions = state_partitions or default_state_partitions(spark)
    own = {"spark.sql.shuffle.partitions": str(partitions), store: RECOMMENDED_CONF[store]}
    previous = {key: spark.conf.get(key) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
