"""Text sources: comma-separated feed lines, log lines from files or folders,
and message topics.

The comma-separated feeds have no header and no quoting: a line is split on
every comma and the fields are typed by position. A line with the wrong number
of fields or an untypable field is malformed. ``mode='fail'`` stops the job at
the first malformed line; ``mode='set_aside'`` keeps it in a ``_malformed``
column instead so it can be written to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas
from shoplens.operators.sequence import ordinal
from shoplens.operators.validate import MAX_EPOCH_S

MALFORMED = "_malformed"


# Feeds that arrive as comma-separated text, and the fields of their lines.
LAYOUTS = {
    "behavior_log": schemas.BEHAVIOR_CSV,
    "ad_clicks": schemas.AD_CLICK_CSV,
    "login_events": schemas.LOGIN_CSV,
    "order_events": schemas.ORDER_CSV,
    "receipt_events": schemas.RECEIPT_CSV,
}

# A message's seq is its offset with the partition in the lowest bits.
PARTITION_BITS = 16
# Lines that one micro-batch of a folder stream can number.
BATCH_LINES = 1 << 36


def _with_source(lines: DataFrame) -> DataFrame:
    """Lines with the file split they come from, splits sorting by arrival."""
    meta = F.col("_metadata")
    return lines.select("value", F.struct(
        meta["file_modification_time"].alias("modified"), meta["file_path"].alias("path"),
        meta["file_block_start"].alias("start")).alias("_split"))


def number_lines(lines: DataFrame, after: int = 0) -> DataFrame:
    """(seq, value): lines of ``_with_source`` numbered ``after + 1`` onwards by file
    time, file and position. Splits number their own lines, so none is held by one task."""
    placed = lines.withColumn("_position", F.monotonically_increasing_id())
    return ordinal(placed, [], "_split", "_position", "_n").select(
        (F.col("_n") + after).alias("seq"), "value")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(seq, value): lines of the text files under ``path`` in order of arrival."""
    return number_lines(_with_source(spark.read.text(path)))


def stream_lines(spark: SparkSession, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files appearing in ``folder``, as a stream that
    ``streaming.plans.start_line_landing`` numbers and turns into a feed."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_source(reader.text(folder))


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "latest") -> DataFrame:
    """Messages of a Kafka topic as a stream of (seq, value). Needs the Kafka
    connector on the classpath."""
    return message_lines(spark.readStream.format("kafka")
                         .option("kafka.bootstrap.servers", servers)
                         .option("subscribe", topic)
                         .option("startingOffsets", starting_offsets)
                         .load())


def message_lines(messages: DataFrame) -> DataFrame:
    """(seq, value) of messages with ``partition``, ``offset`` and ``value``. A message
    read again keeps its seq, and within a partition seq rises with the offset. More
    than 65,536 partitions are an error."""
    partition = F.col("partition").cast("long")
    seq = F.when(partition < (1 << PARTITION_BITS),
                 F.shiftleft(F.col("offset"), PARTITION_BITS) + partition)
    return messages.select(
        F.coalesce(seq, F.raise_error(F.lit("too many partitions")).cast("long")).alias("seq"),
        F.col("value").cast("string").alias("value"))


def feed_rows(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(rows of ``feed`` as its table holds them, malformed lines) from (seq, value)
    lines. Every job takes the rows in place of the table's. The lines of the web log
    are its rows; its jobs set malformed ones aside themselves."""
    if feed == "access_log":
        return lines.select("seq", F.col("value").alias("line")), lines.where("false")
    typed = parse_delimited(lines.withColumn("_line", F.col("value")), LAYOUTS[feed],
                            mode="set_aside")
    bad = F.col(MALFORMED).isNotNull()
    return (typed.where(~bad).select(*schemas.FEED_SCHEMAS[feed].names),
            typed.where(bad).select("seq", F.col("_line").alias("value")))


def parse_delimited(lines: DataFrame, layout: T.StructType, value_col: str = "value",
                    sep: str = ",", mode: str = "fail") -> DataFrame:
    """Type each line by position into the fields of ``layout``. Text fields are
    kept exactly as written, an empty one included; an empty numeric field is
    null. Columns of ``lines`` other than ``value_col`` are kept."""
    parts = F.split(F.col(value_col), sep, -1)
    typed: list[Column] = []
    bad = F.size(parts) != len(layout.fields)
    for i, field in enumerate(layout.fields):
        value = F.get(parts, i)
        if not isinstance(field.dataType, T.StringType):
            value = F.when(value != "", value)
            cast = value.try_cast(field.dataType)
            bad = bad | (value.isNotNull() & cast.isNull())
            value = cast
        typed.append(value.alias(field.name))
    keep = [c for c in lines.columns if c != value_col]
    out = lines.select(*keep, *typed, F.when(bad, F.col(value_col)).alias(MALFORMED))
    if mode == "fail":
        check = F.when(F.col(MALFORMED).isNotNull(),
                       F.raise_error(F.concat(F.lit("malformed line: "), F.col(MALFORMED))))
        return out.where(F.coalesce(check, F.lit(True))).drop(MALFORMED)
    if mode == "set_aside":
        return out
    raise ValueError("mode must be 'fail' or 'set_aside'")


def parse_records(lines: DataFrame, layout: T.StructType, mode: str = "fail") -> DataFrame:
    """``parse_delimited`` with the event time as ``ts`` instead of ``epoch_s``; null
    where the number is no time a timestamp can hold."""
    rows = parse_delimited(lines, layout, mode=mode)
    t = F.col("epoch_s")
    ts = F.when(t.between(0, MAX_EPOCH_S), F.timestamp_seconds(t))
    return rows.select(*[ts.alias("ts") if c == "epoch_s" else F.col(c) for c in rows.columns])


def parse_behaviors(lines: DataFrame, mode: str = "fail") -> DataFrame:
    """(user_id, item_id, category_id, behavior, ts) of behaviour lines."""
    return parse_records(lines, schemas.BEHAVIOR_CSV, mode)


def parse_ad_clicks(lines: DataFrame, mode: str = "fail") -> DataFrame:
    """(user_id, ad_id, province, city, ts) of ad click lines."""
    return parse_records(lines, schemas.AD_CLICK_CSV, mode)


def parse_logins(lines: DataFrame, mode: str = "fail") -> DataFrame:
    """(user_id, ip, login_state, ts) of login lines."""
    return parse_records(lines, schemas.LOGIN_CSV, mode)


def parse_orders(lines: DataFrame, mode: str = "fail") -> DataFrame:
    """(order_id, event_type, tx_id, ts) of order lines; the tx_id may be empty."""
    return parse_records(lines, schemas.ORDER_CSV, mode)


def parse_receipts(lines: DataFrame, mode: str = "fail") -> DataFrame:
    """(tx_id, pay_channel, ts) of receipt lines."""
    return parse_records(lines, schemas.RECEIPT_CSV, mode)


def to_delimited(df: DataFrame, columns: list[str], sep: str = ",") -> Column:
    """Fields joined by ``sep``, numbers in plain decimal, a null as the empty
    string, text copied unchanged; ``parse_delimited`` reads it back, except
    that a null text field returns as the empty string."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
