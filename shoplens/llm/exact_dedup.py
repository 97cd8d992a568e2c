"""Exact duplicates by a tree merge of sorted digest runs.

Every partition of the input is one run of text digests. In each round, groups of
``FAN_IN`` neighbouring runs exchange their digests, spread over the cluster by
digest, and are merged into one sorted run that holds one entry per digest: the
count, the identifier that stays, and the least and greatest proof (length and a
second hash) seen for it. Copies fold inside their own run first, so a text that
fills a third of the corpus sends one entry per run. The last round leaves one run;
a digest whose proofs differ there would be two texts and stops the job.

Edge cases: null and empty texts are equal; nothing is normalised, so texts that
differ in one space are different. Of rows that repeat both id and text, or have no
id and the same text, ``drop_copies`` keeps one. Other columns are ignored, or returned as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import packed, unpacked
from shoplens.session import cut_lineage

FAN_IN = 8
ROUNDS = 3


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text's UTF-8 bytes, a null counting as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def merge_digest_runs(digests: DataFrame, keep: str = "largest") -> DataFrame:
    """One row (digest, keep_id, group_size) per digest of ``digests`` (doc_id,
    digest, proof); the largest or the smallest id stays."""
    best = F.max if keep == "largest" else F.min
    runs = digests.select(
        "digest", F.pmod(F.spark_partition_id(), F.lit(FAN_IN**ROUNDS)).alias("run"),
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.col("proof").alias("low"), F.col("proof").alias("high"))
    for _ in range(ROUNDS):
        # The proofs are strings, so Spark merges by sorting on (run, digest).
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
                .groupBy("run", "digest")
                .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                     F.min("low").alias("low"), F.max("high").alias("high")))
    collision = F.raise_error(F.concat(F.lit("different texts share the digest "), F.hex("digest")))
    return runs.select("digest", F.when(F.col("low") == F.col("high"), F.col("keep_id"))
                       .otherwise(collision.cast("long")).alias("keep_id"), "group_size")


def exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, digest, keep_id,
    group_size and whether this document is ``kept``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = cut_lineage(docs.select(
        F.col("doc_id").cast("long"), text_digest(text).alias("digest"),
        F.concat_ws(":", F.octet_length(text), F.xxhash64(text)).alias("proof")))
    # Only digests that occur twice travel further; written out, so that the join
    # below can split a digest that very many rows share.
    copies = cut_lineage(merge_digest_runs(digests, keep).where("group_size > 1"))
    joined = digests.drop("proof").join(copies, "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (joined.select("doc_id", "digest", keep_id.alias("keep_id"),
                          F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def drop_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` without its exact copies, all columns as they were."""
    found = cut_lineage(exact_copies(docs, keep).where("group_size > 1"))
    # A struct with a null inside equals another one, so rows without an id match too.
    copy = F.struct("doc_id", "digest").alias("copy")
    repeated = found.where("kept").groupBy(copy).count().where("count > 1").select("copy")
    leave = found.where("NOT kept").select(copy).distinct().unionByName(repeated)
    rows = packed(docs, copy=F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")))
    rest = rows.join(leave, "copy", "left_anti")
    # Rows that repeat the id and the text of the document that stays.
    again = rows.join(repeated, "copy", "left_semi").dropDuplicates(["copy"])
    return unpacked(rest.unionByName(again), docs.columns)
