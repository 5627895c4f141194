"""Stream sources and result tables.

A report kept current by a streaming query is written as a complete new
version ``<table>/v<batch id>-<attempt>``. A batch repeated after a failure
writes another attempt from the same inputs; readers take the newest version
whose write committed (Spark's ``_SUCCESS`` marker), so they never see a
half-written table. A stream removes the older versions that it wrote since
it started; those of earlier starts stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridebuckets.sources.scratch import path_exists


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


# Input read per micro-batch when the caller sets no limit: a backlog is
# then worked off in bounded batches, so per-batch work and memory stay
# bounded however much has piled up.
DEFAULT_BYTES_PER_TRIGGER = 4 * 1024**3


# How long a stream remembers the files it has read: a hundred years.
KEEP_FILE_NAMES = "36500d"


def stream_source(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = DEFAULT_BYTES_PER_TRIGGER,
):
    """A streaming reader over a folder of files, or over one file.

    A single file is read through its folder with a glob filter on its
    name, since file streams watch folders. Micro-batches take at most
    ``max_files_per_trigger`` files if given, else files up to about
    ``max_bytes_per_trigger`` bytes (at least one file).
    """
    hpath, fs = _fs(spark, source)
    # By default Spark skips files a week older than the newest one, and forgets those it has read.
    reader = spark.readStream.format(fmt).option("maxFileAge", KEEP_FILE_NAMES)
    folder = source
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        folder = hpath.getParent().toString()
        reader = reader.option("pathGlobFilter", hpath.getName())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader, folder


def read_parquet_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``source`` as a stream; the schema comes from the files."""
    reader, folder = stream_source(spark, source, "parquet", max_files_per_trigger)
    schema = spark.read.parquet(source).schema
    return reader.schema(schema).load(folder)


# Versions of a result table written by this process that are kept; older
# ones it wrote are removed once a newer version has committed.
KEEP_VERSIONS = 2


def write_version(df: DataFrame, table: str, batch_id: int) -> str:
    """Write ``df`` as the version of ``table`` that micro-batch ``batch_id`` makes; return its path."""
    path = f"{table}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def prune_versions(spark: SparkSession, written: list[str], keep: int = KEEP_VERSIONS) -> None:
    """Remove the versions listed, which this process wrote, all but the newest ``keep``."""
    while len(written) > keep:
        hpath, fs = _fs(spark, written.pop(0))
        fs.delete(hpath, True)


# So many folders of an appended table are merged into one, and so many merged ones again.
MERGED_PARTS = 16


class AppendedTable:
    """A Parquet table to which every micro-batch adds a folder, merged as they add up.

    The number of folders grows with the logarithm of the number of batches. Merged folders stay until
    the next merge, for readers that have begun with them, and a repeated batch adds its rows again:
    readers must expect repeated rows. Only folders that this object wrote are merged and removed.
    """

    def __init__(self, path: str, order: str | None = None):
        self.path, self.order = path, order
        self._levels: list[list[str]] = [[]]
        self._merged: list[str] = []

    def _write(self, df: DataFrame, name: str) -> str:
        path = f"{self.path}/batch={name}-{uuid.uuid4().hex[:8]}"
        (df.sortWithinPartitions(self.order) if self.order else df).write.parquet(path)
        return path

    def append(self, df: DataFrame, batch_id: int) -> str:
        """Add the rows of a micro-batch; return the folder that holds just them until the next call."""
        self._merge(df.sparkSession)
        path = self._write(df, str(batch_id))
        self._levels[0].append(path)
        return path

    def _merge(self, spark: SparkSession) -> None:
        for level, parts in enumerate(self._levels):
            if len(parts) < MERGED_PARTS:
                return
            prune_versions(spark, self._merged, keep=0)
            if level + 1 == len(self._levels):
                self._levels.append([])
            # The folders are read by name, so their rows come without a column for it.
            self._levels[level + 1].append(self._write(spark.read.parquet(*parts), f"merged{level + 1}"))
            self._merged += parts
            parts.clear()


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> str | None:
    """Path of the newest committed version of ``table``, or None.

    With ``below``, only versions written by earlier micro-batches count.
    """
    if not path_exists(spark, table):
        return None
    hpath, fs = _fs(spark, table)
    versions = sorted(
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith("v")
    )
    if below is not None:
        versions = [v for v in versions if int(v[1:13]) < below]
    for name in reversed(versions):
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/{name}/_SUCCESS")):
            return f"{table}/{name}"
    return None


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """The current contents of a versioned result table (empty if none yet)."""
    path = latest_version(spark, table)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version of {table}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
