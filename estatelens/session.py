"""Session helpers: a local session for tests and tools, and the shared
checkpoint / scratch location read from the session."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension table we are willing to broadcast, in rows.
BROADCAST_ROW_LIMIT = 100_000


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like a small cluster (AQE on, UTC, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("estatelens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Small advisory partitions keep the Python parsing stage spread over
        # all local cores; on a cluster the data volume does that by itself.
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage and is used as is.
    Only where it is unset in a local session do we create a local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="estatelens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application.

    Page parsing and the corpus operators run in Python on executors, which need not
    have the package installed.
    """
    context = spark.sparkContext
    if getattr(context, "_estatelens_package", None):
        return
    folder = tempfile.TemporaryDirectory(prefix="estatelens-package-")
    archive = os.path.join(os.path.realpath(folder.name), "estatelens.zip")
    with zipfile.ZipFile(archive, "w") as package:
        root = Path(__file__).parent
        for source in sorted(root.rglob("*.py")):
            package.write(source, source.relative_to(root.parent))
    context.addPyFile(archive)
    context._estatelens_package = folder  # executors fetch the file whenever they start, so it stays as long as the context


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint location."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the join falls back to a
    shuffle join that AQE can still convert at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
