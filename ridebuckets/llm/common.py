"""Helpers shared by the operators: tables, checkpoints, size-checked broadcasts, Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridebuckets.sources.scratch import shared_dir

#: Largest table, in rows, that is broadcast; the tables concerned hold a few dozen bytes a row.
BROADCAST_ROWS = 200_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share; an error if ``spark.checkpoint.dir`` names none."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(spark))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, its lineage cut."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def written(df: DataFrame, large_rows: bool = False) -> Iterator[DataFrame]:
    """``df`` as a Parquet table in the shared folder, removed when the block ends.

    A reader unpacks up to a whole row group at once, so ``large_rows`` of megabytes get small ones.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex[:16]}"
    try:
        sizes = {"parquet.block.size": 1 << 24, "parquet.page.size.row.check.min": 1} if large_rows else {}
        df.write.options(**sizes).parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast only if it is counted to hold at most ``BROADCAST_ROWS`` rows.

    Meant for tables that are already written: counting reads them once.
    """
    small = df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(df) if small else df


def text_or_empty(docs: DataFrame, id_col: str, text_col: str, whole_rows: bool = False) -> DataFrame:
    """The id and the text of each row, as ``doc_id`` and ``text``; a null text is empty.

    ``whole_rows`` adds all columns of ``docs`` as one struct, ``row``, so that their names can't clash.
    """
    row = [F.struct(*[docs[f"`{name}`"].alias(name) for name in docs.columns]).alias("row")] if whole_rows else []
    return docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), *row)


#: Arrow types of the columns that tasks hand back, by their name in a Spark schema string.
ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def text_slices(
    batches: Iterable[pa.RecordBatch], chars: int = 2_000_000
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The rows of Arrow batches in order, with their texts, in slices of about ``chars`` characters.

    Results are then handed back in pieces of bounded size, whatever the batch size is.
    """
    for batch in batches:
        texts, start, size = batch.column("text").to_pylist(), 0, 0
        for at, text in enumerate(texts, 1):
            size += len(text)
            if size >= chars or at == len(texts):
                yield batch.slice(start, at - start), texts[start:at]
                start, size = at, 0


def arrow_array(values, kind: pa.DataType) -> pa.Array:
    """``values`` as an Arrow array; numpy arrays within a list column are copied as a whole."""
    if isinstance(values, pa.Array):
        return values
    if pa.types.is_list(kind) and len(values) and all(isinstance(v, np.ndarray) for v in values):
        places = np.cumsum([0, *map(len, values)], dtype=np.int32)
        inner = np.concatenate(values).astype(kind.value_type.to_pandas_dtype())
        return pa.ListArray.from_arrays(pa.array(places), pa.array(inner))
    return pa.array(values, kind)


def record_batch(schema: str, *columns) -> pa.RecordBatch:
    """An Arrow batch of ``columns``, in the order of a schema string such as ``doc_id long, n int``."""
    names, kinds = zip(*(field.split(" ") for field in schema.split(", ")))
    arrays = [arrow_array(column, ARROW_TYPES[kind]) for column, kind in zip(columns, kinds)]
    return pa.RecordBatch.from_arrays(arrays, names=list(names))


def words(text: Column) -> Column:
    """The runs of characters other than space, tab, newline, vertical tab, form feed and return."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
