"""Session helpers: where jobs keep intermediate tables and how a run is named."""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"
JDBC_URL_CONF = "spark.cadenza.jdbc.url"
JDBC_DRIVER_CONF = "spark.cadenza.jdbc.driver"

# An embedded, in-memory Derby database lives inside the Spark JVM that opens it.  It serves
# single-JVM sessions; a cluster sets spark.cadenza.jdbc.url to a shared database instead.
DEFAULT_JDBC_URL = "jdbc:derby:memory:cadenza;create=true"
DEFAULT_JDBC_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; intermediate tables go below it.

    A session that runs on this machine alone gets a temporary folder if it names none.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(f"{WORK_DIR_CONF} is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="cadenza-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work root, e.g. work_path(spark, 'merge', run_id)."""
    return "/".join([work_root(spark), "cadenza", *parts])


def new_run_id() -> str:
    """A sortable, unique name for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def jdbc_settings(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """JDBC URL and connection properties from the session, defaulting to embedded Derby."""
    url = spark.conf.get(JDBC_URL_CONF, None) or DEFAULT_JDBC_URL
    driver = spark.conf.get(JDBC_DRIVER_CONF, None)
    if not driver and url.startswith("jdbc:derby:"):
        driver = DEFAULT_JDBC_DRIVER
    props = {"driver": driver} if driver else {}
    return url, props
