"""Session helpers: a tuned session builder and the shared work folder.

Jobs that must write (streams, landings, store rewrites) put their files under
the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
folder is shared storage; only a local-mode session without the setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ARROW_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_PER_BATCH = 2000
ARROW_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_PER_BATCH = 8 << 20
#: Parquet looks at its buffers after every hundredth row by default, which is too late for rows of megabytes.
_SMALL_ROW_GROUPS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app: str = "newsgauge", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs are written for.

    Time zone is pinned to UTC (all event times are instants) and adaptive
    execution is on so shuffle partitions coalesce and skewed joins split.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    The setting is fixed when the application starts.  When it is missing,
    a local-mode application gets one temporary folder of its own for its
    lifetime; any other application must name a shared folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; jobs write streams and tables there")
    app = spark.conf.get("spark.app.id", "local") or "local"
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="newsgauge-")
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared root, for one job run."""
    return f"{shared_root(spark)}/newsgauge/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    For a result that several branches of a plan read: without this each
    branch recomputes it (branches prune columns differently, so Spark does
    not share the shuffle), and anything nondeterministic in it is fixed at
    one computation, so re-run tasks see the same rows.

    The shuffle files behind the written rows are released as soon as the
    write ends, and the written folder is removed when the application exits.
    Python stages get batches of at most ROWS_PER_BATCH rows and about
    BYTES_PER_BATCH meanwhile, as rows that hold whole texts add up on both
    sides of the transfer.  Row groups are small for the same reason: a task
    holds one whole when it writes and when it reads.
    """
    spark = df.sparkSession
    run_dir = new_run_dir(spark, job)
    before = {name: spark.conf.get(name) for name in (SHUFFLE_CLEANUP_CONF, ARROW_ROWS_CONF, ARROW_BYTES_CONF)}
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    rows = int(before[ARROW_ROWS_CONF])  # 0 and less stand for any number
    spark.conf.set(ARROW_ROWS_CONF, str(min(rows, ROWS_PER_BATCH) if rows > 0 else ROWS_PER_BATCH))
    spark.conf.set(ARROW_BYTES_CONF, str(BYTES_PER_BATCH))
    try:
        df.write.options(**_SMALL_ROW_GROUPS).parquet(f"{run_dir}/data")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    _remove_on_exit(spark, run_dir)
    return spark.read.schema(df.schema).parquet(f"{run_dir}/data")


def _remove_on_exit(spark: SparkSession, run_dir: str) -> None:
    """Have the application's file system delete a folder made by this run when it closes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_dir)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
