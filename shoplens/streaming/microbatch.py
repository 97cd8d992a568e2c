"""Exactly-once result tables kept by ``foreachBatch``.

Each micro-batch writes its rows to ``<table>/batch_id=<n>/`` with overwrite,
so a batch replayed after a failure replaces its own output instead of adding
to it, and a restart from the checkpoint neither loses nor repeats rows. A
table is read back as the union of its batches:

* ``append`` tables are simply all rows;
* ``increment`` tables hold per-batch partial counts, summed per key on read;
* ``latest`` tables hold revised rows, of which the last batch's wins per key.

The event-time clock of a stream (its largest event time so far) is kept the
same way, one row per batch, so the lateness of each batch's rows is decided
from the batches before it exactly as a watermark would, and again identically
on replay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"
RANGE_COL = "seq_range"
# Seqs per range of the table of seen rows. They rise with arrival time by about
# 2**27 a second, so a range covers nine hours.
SEQ_RANGE = 1 << 42
# How far back a clock knows in which batches rows arrived: older rows are rare.
REMEMBERED_MS = 3 * 86_400_000


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows of ``table``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, table: str, first: int, last: int) -> DataFrame:
    """The batches ``first`` to ``last`` of ``table``, with ``batch_id``. No other files are
    looked at, so a batch that needs only recent ones costs the same however long the
    stream has run."""
    return spark.read.option("basePath", table).parquet(*[f"{table}/{BATCH_COL}={n}" for n in range(first, last + 1)])


def read_table(spark: SparkSession, table: str, schema: T.StructType | None = None,
               upto: int | None = None) -> DataFrame:
    """All batches of ``table`` (those up to ``upto`` when given), with ``batch_id``."""
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [
            T.StructField(BATCH_COL, T.LongType())]))
    try:
        df = reader.parquet(f"{table}/{BATCH_COL}=*")
    except AnalysisException as error:
        if schema is None or not missing(error):
            raise
        df = spark.createDataFrame([], T.StructType(schema.fields + [
            T.StructField(BATCH_COL, T.LongType())]))
    if upto is not None:
        df = df.where(F.col(BATCH_COL) <= upto)
    return df


def summed(df: DataFrame, keys: Sequence[str], value: str = "cnt") -> DataFrame:
    """Per-key totals of an increment table."""
    return df.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the last batch that wrote each key."""
    newest = F.max(BATCH_COL).over(Window.partitionBy(*keys))
    return df.withColumn("_newest", newest).where(F.col(BATCH_COL) == F.col("_newest")) \
        .drop("_newest", BATCH_COL)


@dataclass(frozen=True)
class Clock:
    """The largest event time of a stream's batches so far, in epoch milliseconds (a
    number means the same instant in every time zone), and how it rose: (batch, time)
    after each of the batches that may still matter."""

    max_ms: int | None = None
    rises: tuple[tuple[int, int], ...] = ()

    def first_batch(self, from_ms: int) -> int:
        """The first batch that can hold rows at or after ``from_ms``. All rows of the
        batches before it are older."""
        older = [batch for batch, ms in self.rises if ms < from_ms]
        return older[-1] + 1 if older else 0

    def after(self, batch_id: int, newest_ms: int | None) -> Clock:
        """The clock once ``batch_id``, with ``newest_ms``, is done."""
        now = max((t for t in (self.max_ms, newest_ms) if t is not None), default=None)
        if now is None:
            return self
        old = [rise for rise in self.rises if rise[1] < now - REMEMBERED_MS]
        return Clock(now, (*old[-1:], *self.rises[len(old):], (batch_id, now)))


class EventClock:
    """A stream's clock, kept per batch."""

    SCHEMA = "max_ms long, rises array<struct<batch:long,ms:long>>"

    def __init__(self, table: str):
        self.table = table

    def before(self, spark: SparkSession, batch_id: int) -> Clock:
        """The clock after the batch before ``batch_id``, whose one row is all that is read."""
        if batch_id == 0:
            return Clock()
        row = spark.read.schema(self.SCHEMA).parquet(f"{self.table}/{BATCH_COL}={batch_id - 1}").first()
        return Clock(row["max_ms"], tuple((r["batch"], r["ms"]) for r in row["rises"]))

    def advance(self, batch: DataFrame, batch_id: int, previous: Clock) -> None:
        """Record the clock after ``batch_id``."""
        clock = previous.after(batch_id, batch.agg(F.max(F.unix_millis("ts"))).first()[0])
        write_batch(batch.sparkSession.createDataFrame([(clock.max_ms, list(clock.rises))], self.SCHEMA).coalesce(1),
                    self.table, batch_id)


def missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def unseen(batch: DataFrame, table: str, batch_id: int) -> DataFrame:
    """The batch's rows whose ``seq`` no earlier batch had, one per seq, with their
    range of seqs.

    A replay carries its original's seq however late it arrives, so the seqs seen
    are kept by range, and a batch reads only the ranges that its own rows fall in.
    Seqs that an earlier attempt at the same batch wrote do not count as seen."""
    rows = batch.withColumn(RANGE_COL, F.floor(F.col("seq") / SEQ_RANGE))
    ranges = [number for (number,) in rows.select(RANGE_COL).distinct().collect()]
    rows = rows.dropDuplicates(["seq"])
    try:
        seen = batch.sparkSession.read.schema(f"seq long, {RANGE_COL} long, {BATCH_COL} long").parquet(table)
    except AnalysisException as error:
        if not missing(error):
            raise
        return rows
    seen = seen.where(F.col(RANGE_COL).isin(ranges) & (F.col(BATCH_COL) != batch_id))
    return rows.join(seen.select("seq"), "seq", "left_anti")


def trigger(every: str | None) -> dict[str, object]:
    """When a query looks for new rows: at an interval, or once for all that is there."""
    return {"processingTime": every} if every else {"availableNow": True}


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                every: str | None = None, seen: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handler`` called once per micro-batch.

    The query processes what is there and stops, or, with ``every`` (such as
    "10 seconds"), runs until it is stopped. With ``seen``, a table for the seqs
    seen so far, replayed rows are left out of every batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if seen is None:
            return handler(batch, batch_id)
        fresh = unseen(batch, seen, batch_id).persist()
        (fresh.select("seq", RANGE_COL, F.lit(batch_id).alias(BATCH_COL)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(RANGE_COL, BATCH_COL).parquet(seen))
        handler(fresh.select(batch.columns), batch_id)
        fresh.unpersist()

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**trigger(every)).start())
