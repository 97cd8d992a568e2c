"""Mix sources to target weights, counted in words.

Documents get hash-random keys. Within each source they are sorted into key
ranges; the word counts of the ranges, and then of the documents inside a range,
are summed up in key order, which gives every document its place in the source's
random order without any task seeing a whole source. The source's budget then
falls on one document: keys before it are taken once more than keys after it. Documents
are taken whole, so what that one leaves open is filled the same way with the next
documents that fit, and in the end with the one that comes nearest. A budget above the
source's size repeats the source in whole epochs first.

A budget is at most ``max_epochs`` times the source's size; what a source cannot
use is shared among the others by weight. Only DataFrame functions run here.

Edge cases: a null text has no words; a null source is a source of its own, the
last one; documents without words are never taken; rows that repeat an id share
its key and are taken alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.rows import packed, unpacked
from shoplens.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096
SMALL_SOURCES = 100_000
# How often documents that fit are looked for after the one at which the budget ends.
FILLS = 3


def word_count(text: Column) -> Column:
    """Words of a text, 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size; one row per source).

    Sources in code point order, null last, take ``weights`` in turn. Filling all
    sources in proportion to their weight, those with the least room per weight
    are full first, so the common level is found from running sums in that order."""
    names = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(names) - 1, F.lit(len(weights)))
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
                .withColumn("room", F.lit(max_epochs) * F.col("source_size")))
    fill = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    # The first source in this order that the level leaves room in sets it.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("room"), F.struct("place", "level"))
    levels = weighted.withColumn("place", F.row_number().over(fill)).withColumn("level", level)
    common = F.min(fits).over(everything).getField("level")
    return levels.select("source", "source_size", F.coalesce(
        F.least(F.col("room").cast("double"), common * F.col("weight")), F.col("room").cast("double")).alias("target"))


def cut_points(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
               seed: int = 1) -> DataFrame:
    """One row per source of ``docs`` (doc_id, source, text): source, source_size,
    target, whole ``epochs``, and ``fills``: documents with a key below the ``cut_key``
    of one of them, and no more words than its ``size``, are taken once more."""
    counted = cut_lineage(docs.select("source", word_count(F.col("text")).alias("size"),
                                      _key(F.col("doc_id"), seed).alias("key")))
    # A source name that is never null, for grouping and joining.
    counted = counted.withColumn("own", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    counted = counted.withColumn("range", F.shiftright("key", 63 - RANGES.bit_length() + 1))
    ranges = counted.groupBy("own", "range").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    goals = source_targets(sizes, weights, max_epochs)
    goal = F.round("target").cast("long")
    goals = (goals.withColumn("own", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
             .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0))
             .withColumn("rest", goal - F.col("epochs") * F.col("source_size")))
    goals = goals.select("own", "source", "source_size", "target", "epochs", F.col("rest").alias("open"),
                         F.array().cast("array<struct<cut_key:bigint,size:bigint>>").alias("fills"))
    for turn in range(FILLS):
        goals = cut_lineage(_filled(counted, goals, first=turn == 0, last=turn == FILLS - 1))
    return goals.select("source", "source_size", "target", "epochs", "fills")


def _in_a_fill() -> Column:
    return F.exists("fills", lambda f: (F.col("key") < f["cut_key"]) & (F.col("size") <= f["size"]))


def _filled(counted: DataFrame, goals: DataFrame, first: bool, last: bool) -> DataFrame:
    """Take documents that no fill has yet, in the order of their keys, of those that fit
    into their source's ``open`` words, until the next one does not. This adds a fill and
    lowers ``open``. The last time, a document may go beyond if that is nearer."""
    fits = F.lit(1 << 62) if first else F.col("open") * (2 if last else 1)
    goals = goals.withColumn("fits", fits)
    rows = (counted.join(goals.select("own", "open", "fits", "fills"), "own")
            .where("size > 0 AND size <= fits AND open > 0").where(~_in_a_fill()))
    earlier = Window.partitionBy("own").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("own", "range").agg(F.sum("size").alias("words"))
    starts = ranges.select("own", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("range_start"))
    # Rows that share a key are taken alike, so their words count together.
    inside = Window.partitionBy("own", "range").orderBy("key")
    upto = F.sum("size").over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    tied = F.sum("size").over(inside.rangeBetween(Window.currentRow, Window.currentRow))
    placed = (rows.withColumn("end", upto).withColumn("size", tied).join(starts, ["own", "range"])
              .select("own", "key", "size", "open", (F.col("range_start") + F.col("end")).alias("end")))
    before = F.col("end") - F.col("size")
    taken = (2 * (F.col("open") - before) >= F.col("size")) if last else F.col("end") == F.col("open")
    cut = F.struct((F.col("key") + F.when(taken, 1).otherwise(0)).alias("key"), F.when(taken, F.col("end")).otherwise(before).alias("used"))
    used = placed.groupBy("own").agg(F.min(F.when((F.col("end") >= F.col("open")) & (before < F.col("open")), cut)).alias("cut"),
                                     F.max("end").alias("all"))
    # Without a document at which the words are used up, all that fit are taken.
    end = F.when(F.col("all").isNotNull(), F.coalesce("cut.key", F.lit((1 << 63) - 1))).otherwise(0)
    return (goals.join(used, "own", "left")
            .withColumn("fills", F.array_append("fills", F.struct(end.alias("cut_key"), F.col("fits").alias("size"))))
            .withColumn("open", F.col("open") - F.coalesce("cut.used", "all", F.lit(0))).drop("cut", "all", "fits"))


def with_taken(docs: DataFrame, cuts: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` as a struct ``doc`` beside its ``size``, its source's
    ``source_size`` and ``target``, the ``copies`` taken of it, and ``taken``, the
    words in them."""
    if cuts.count() <= SMALL_SOURCES:
        cuts = F.broadcast(cuts)
    rows = packed(docs, key=_key(F.col("doc_id"), seed), size=word_count(F.col("text")))
    joined = rows.join(cuts, F.col("doc.source").eqNullSafe(F.col("source")))
    copies = F.col("epochs") + F.when(_in_a_fill(), 1).otherwise(0)
    return (joined.select("doc", "size", "source_size", "target", copies.cast("long").alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
        seed: int = 1) -> DataFrame:
    """The mixed corpus: a row for every copy taken, with the columns of ``docs``."""
    taken = with_taken(docs, cut_points(docs, weights, max_epochs, seed), seed).where("taken > 0")
    copies = taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return unpacked(copies, docs.columns)


def _key(doc_id: Column, seed: int) -> Column:
    """A hash-random key, 0 or more, the same on every run."""
    return F.xxhash64(doc_id, F.lit(seed)).bitwiseAND(F.lit((1 << 63) - 1))
