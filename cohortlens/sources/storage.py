"""Where stage tables live, and small file-system helpers.

Stage outputs go below the shared folder the cluster names in ``spark.checkpoint.dir``
(the same folder Spark uses for ``checkpoint()``), so every executor and a restarted
driver see them. Writing a stage and reading it back also cuts the lineage, so a lost
executor never forces a recompute from the raw input.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceError(RuntimeError):
    pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stage tables.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the cluster names
    one; otherwise the session's warehouse folder, where Spark itself keeps tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise WorkspaceError(
            "no shared folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder of one job over one input folder: ``<root>/cohortlens/<input>/<job>``.

    It stays the same from run to run, for jobs that go on from what they stored before.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/cohortlens/{tag}/{job}"


def workspace(spark: SparkSession, source_dir: str, job: str) -> str:
    """A new folder below the job's, so a later run never replaces tables that are still read."""
    return f"{job_folder(spark, source_dir, job)}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as parquet (replacing what was there) and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly inside ``path`` (no hidden or marker files)."""
    fs, hpath = _fs(spark, path)
    out = []
    for s in fs.listStatus(hpath):
        name = s.getPath().getName()
        if s.isFile() and not name.startswith(("_", ".")):
            out.append(s.getPath().toString())
    return sorted(out)


def head_bytes(spark: SparkSession, path: str, n: int = 4) -> bytes:
    """First ``n`` bytes of a file, read on the driver (used to sniff a byte-order mark)."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        out = bytearray()
        for _ in range(n):
            b = stream.read()
            if b < 0:
                break
            out.append(b)
        return bytes(out)
    finally:
        stream.close()


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a parquet table with a known schema; a table with no rows (or no files yet) is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
