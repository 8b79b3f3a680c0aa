"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side table may have before it is broadcast.  Side
# tables here (blocklists, seed totals, fitted statistics) are a few thousand
# rows; anything bigger is left to the planner's shuffle joins.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and outputs below it, so
    every executor sees them and they survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = opt.get() if opt.isDefined() else None
    if not path:
        # One machine: any folder is shared.  A cluster has to name its own.
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="webtide-"))
        path = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/webtide/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(f"{shared_dir(spark)}/webtide/rdd-checkpoints")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger sides stay shuffled.

    The count runs a job, so use it for side tables only (blocklists, seeds,
    fitted parameters), never for the big fact side.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``webtide`` importable by the Python workers of this application.

    Jobs that run Python on executors (Arrow-batch kernels, the Avro codec,
    workbook parsing) refer to this package's functions.  The package is zipped
    into the shared folder once per application and added with ``addPyFile``;
    a cluster that already installs the package on its executors loses nothing.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".avsc")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("webtide", os.path.relpath(full, root)))
    target = f"{fresh_dir(spark, 'pyfiles')}/webtide.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
