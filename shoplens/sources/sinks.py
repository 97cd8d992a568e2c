"""Result sinks: tables, labelled outputs, SQL views and message topics."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.text import to_delimited


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a batch result as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` whose ``seq`` the table at ``path`` does not hold yet,
    so that running an ingest job again adds nothing twice."""
    try:
        held = df.sparkSession.read.parquet(path).select("seq")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return write_table(df, path, "errorifexists")
    write_table(df.join(held, "seq", "left_anti").select(df.columns), path, "append")


def write_outputs(df: DataFrame, label_col: str, path: str, mode: str = "overwrite") -> None:
    """Main and side results in one table with one folder per label
    (``<path>/<label_col>=<label>/``), so each output can be read on its own."""
    write_table(df, path, mode, partition_by=[label_col])


def register(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame, batch or streaming, to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def topic_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows as unkeyed comma-separated ``value`` lines, as a topic carries them."""
    return df.select(to_delimited(df, columns).alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, columns: list[str]) -> None:
    """Publish each row of a batch as one unkeyed message. Needs the Kafka
    connector on the classpath."""
    (topic_lines(df, columns).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def stream_to_topic(df: DataFrame, servers: str, topic: str, columns: list[str],
                    checkpoint: str) -> StreamingQuery:
    """Publish a stream's rows as unkeyed messages, restartably."""
    return (topic_lines(df, columns).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
