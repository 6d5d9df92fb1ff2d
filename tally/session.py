"""Session helpers: building a session and choosing shared output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tally", master: str | None = None,
                  shuffle_partitions: int | None = None, input_partitions: int | None = None,
                  shared_folder: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    - AQE stays on so shuffle partitions coalesce towards 128 MB, skewed
      joins split and small join sides are broadcast only after their
      runtime size is known; shuffles therefore start wide
      (``shuffle_partitions``, default 2000) and shrink to what the data
      needs.
    - Streaming state (seen message ids, each key's current version) lives in
      the RocksDB state store, which keeps it on local disk instead of the
      executor heap and checkpoints it incrementally.
    - ``shared_folder`` is where jobs keep intermediate tables; a cluster needs
      one on storage that all its machines share.
    - ``input_partitions`` spreads small tables over cores, see
      :func:`spread_input`.
    - Times are UTC wall-clock values, so the session time zone is UTC.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or 2000))
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if input_partitions:
        builder = builder.config("spark.tally.inputPartitions", str(input_partitions))
    if shared_folder:
        builder = builder.config("spark.checkpoint.dir", shared_folder)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate and output data.

    This is ``spark.checkpoint.dir`` when the cluster names one; otherwise the
    SQL warehouse folder. On a cluster, a warehouse folder on local disks is
    refused: every machine would write its own and readers would miss rows.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        require_shared(root, spark.sparkContext.master)
    return root.rstrip("/")


def require_shared(root: str, master: str) -> None:
    """Fail when ``root`` is a local path although ``master`` is a cluster."""
    if not master.startswith("local") and root.startswith(("file:", "/")):
        raise ValueError(f"{root} is local to each machine of {master}: set spark.checkpoint.dir to a folder on shared storage")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared root when it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{shared_root(spark)}/tally-checkpoints")
    return sc.getCheckpointDir()


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tally-runs/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder so later stages (and task
    retries after a lost executor) start from stored data, not from the
    whole lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_input(df: DataFrame) -> DataFrame:
    """Deal a scan's rows over ``spark.tally.inputPartitions`` tasks.

    Unset, the scan is left alone: large tables have many file splits. Set it
    for tables stored as a single row group, whose heavy per-row work
    (tokenizing long texts) would run in one task."""
    partitions = df.sparkSession.conf.get("spark.tally.inputPartitions", None)
    return df.repartition(int(partitions)) if partitions else df
