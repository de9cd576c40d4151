"""Session settings and shared locations."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (payload times carry no zone),
# adaptive execution for runtime broadcast decisions, skew splitting and partition
# coalescing, and ANSI casts so malformed numbers fail loudly unless a try_ form is used.
# Capturing the Python call site of every expression (only used to decorate error
# messages) is switched off: it dominates the time to build the long warehouse plans.
SESSION_SETTINGS = {
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # checkpoint files of DataFrames that are no longer referenced are removed by Spark
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "larder",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_settings(spark)
    return spark


def apply_sql_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def plan_quickly(spark: SparkSession) -> None:
    """Skip call-site capture while building plans (a runtime setting of the session)."""
    spark.conf.set("spark.sql.dataFrameQueryContext.enabled", "false")


# Fallback folders of local sessions that run without spark.checkpoint.dir, per application.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present. Only a local session without it gets
    a folder of its own, and the checkpoint directory is pointed at it as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder shared by all executors")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[key] = tempfile.mkdtemp(prefix="larder-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FOLDERS[key] + "/checkpoints")
    return _LOCAL_FOLDERS[key]


def run_stamp() -> str:
    """A sortable, unique name for one run of a job."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"r{now}{uuid.uuid4().hex[:6]}"


def fresh_warehouse_root(spark: SparkSession, name: str) -> str:
    """A new, empty warehouse folder for one run, inside the shared folder."""
    return f"{shared_folder(spark)}/larder/{name}/{run_stamp()}"
