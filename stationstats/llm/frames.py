"""Helpers the operators share: row-wise Arrow maps, dense row numbers, joins with hot keys."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import _parse_datatype_string

# Maps A-Z to a-z and leaves every other byte, so it is safe on UTF-8.
LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

# Rows gathered before a map hands a batch on.
BATCH_ROWS = 4096


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's executors once, so they need no installed copy."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = Path(__file__).resolve().parents[1]
        archive = os.path.join(tempfile.mkdtemp(prefix="package-"), root.name)
        context.addPyFile(shutil.make_archive(archive, "zip", root.parent, root.name))
        _shipped.add(context.applicationId)


def utf8(col: str | Column) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce((F.col(col) if isinstance(col, str) else col).cast("binary"), F.lit(b""))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str,
             batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Apply ``rows`` to each partition's rows as one stream of tuples.

    Input and output cross in Arrow batches, and only one batch is held at a time, so
    a partition of any size streams through in bounded memory.
    """
    ship_package(df.sparkSession)
    types = _parse_datatype_string(schema)
    names = types.fieldNames()

    def run(batches):
        target = to_arrow_schema(types)

        def pack(held):
            columns = zip(*held)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, target)], names=names)

        def stream():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        held: list[tuple] = []
        for row in rows(stream()):
            held.append(row)
            if len(held) >= batch_rows:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    return df.mapInArrow(run, types)


def text_udf(make: Callable[[], Callable[[bytes], object]], returns: str) -> Callable[[Column], Column]:
    """A column function of UTF-8 bytes; ``make`` runs once a task and returns the function of one value."""
    target = to_arrow_type(_parse_datatype_string(returns))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for batch in batches:
            yield pa.array([one(x) for x in batch.to_pylist()], type=target)

    return F.arrow_udf(run, returns)


def number_rows(df: DataFrame, order: list[str], store: Callable[[DataFrame], DataFrame],
                name: str = "row_number") -> DataFrame:
    """Number all rows 0, 1, 2, ... in the order of the columns ``order``, without one big sort.

    Rows are range-partitioned and numbered within their partition; ``store`` writes
    that table once, so that numbers cannot change when a task is run again.  One count
    per partition then shifts the numbers.  Equal rows are interchangeable and may be
    split over partitions by a random last key.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = store(
        df.withColumn("_tie", F.rand(7)).repartitionByRange(parts, *order, "_tie")
        .sortWithinPartitions(*order, "_tie").drop("_tie")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    return placed.join(F.broadcast(starts(placed, "_part", F.count("*"))), "_part") \
        .withColumn(name, F.col("_at") + F.col("_start")).drop("_part", "_at", "_start")


def starts(df: DataFrame, part: str, size: Column) -> DataFrame:
    """The running sum of ``size`` before each part, as (part, _start); one row a part reaches the driver."""
    total, rows = 0, []
    for key, n in sorted(tuple(r) for r in df.groupBy(part).agg(size).collect()):
        rows.append((key, total))
        total += n
    return df.sparkSession.createDataFrame(rows, f"{part} int, _start long")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, share: float = 0.001) -> DataFrame:
    """Join each row to its group's one row in ``groups``; ``size`` is the group's row count there.

    Groups holding more than ``share`` of all rows number fewer than 1/share, so they
    are broadcast and their rows stay where they are.  The others are joined by
    shuffle, where no key is then large.  Both tables are read twice, so pass stored ones.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = groups.filter(F.col(size) > total * share)
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups, key))
