"""Collocations: the phrases of each language whose words occur together far more often
than their parts do alone.

Texts fall into pieces at punctuation and line ends, pieces into words. A phrase of two
or three words that occurs ``a`` times is cut into two parts that occur ``l`` and ``r``
times and scores ``a * a / (l * r)``, for the cut that scores lowest. Phrases that mostly
occur inside one longer phrase are left out.

Most phrases need never be counted. The search grows phrases word by word, the best
first. A pair of words bounds what can grow from it: no longer phrase scores above the
share of its first word's occurrences that the pair has, nor above the last word's share.
So each round opens every language down to some score, counts in one pass over the texts
only those phrases of three words that could reach it or could swallow a pair above it,
and is done with the languages in which enough phrases, ties included, survive at or
above that score: nothing unopened can outrank them. The others are opened further.

What a pass has to count is looked up by hash in a table of fixed size, the same for any
corpus. A full table lets more through and slows the pass; the results stay the same.
Pairs, of which most are rare, are first counted by hash alone, and only those that may
be frequent are then counted as text.

Edge cases: a null language is ``und``, a null text is empty; repeated rows count each
time; ties go to the more frequent phrase, then in byte order; a language with fewer
phrases than asked for returns them all. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.textbatch import LOWER, TextBlock, mix64, text_blocks
from shoplens.session import cut_lineage, ship_package

IS_BLANK = np.isin(np.arange(256), [0x20, 0x09])
IS_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
SLOTS = 1 << 23
UNKNOWN_LANGUAGE = "und"
SCALE = 1_000_000
# What the table of slots says about a word or pair.
FREQUENT, GROWS_RIGHT, GROWS_LEFT, CONTESTED = 1, 2, 4, 8


@dataclass(frozen=True)
class PhraseRules:
    """A phrase occurs at least ``min_count`` times; one that has ``swallowed_percent``
    of its occurrences inside one longer phrase is left out."""

    min_count: int = 10
    swallowed_percent: int = 50


class WordRuns:
    """The words of a block in lower case, each followed by one space in ``text``, so that
    neighbouring words in one piece are a slice of it."""

    def __init__(self, block: TextBlock, languages: np.ndarray):
        data = LOWER[block.data]
        breaks = IS_BREAK[data]
        outside = breaks | IS_BLANK[data]
        starts, ends = block.spans(outside)
        self.row = block.row_of(starts)
        self.piece = np.cumsum(breaks)[starts] + self.row if len(starts) else starts
        sizes = ends - starts
        self.text = np.insert(data[~outside], np.cumsum(sizes), 32)
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self.languages = languages
        self._hashed = TextBlock(self.text, np.array([0, len(self.text)]))

    def phrases(self, size: int) -> np.ndarray:
        """Where a phrase of ``size`` words starts, as word numbers."""
        return np.flatnonzero(self.piece[: len(self.piece) - size + 1] == self.piece[size - 1:])

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        """A hash of every phrase and its language."""
        return self._hashed.hashes(self.starts[at], self.ends[at + size - 1]) ^ self.languages[self.row[at]]

    def written(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases as strings."""
        starts, ends = self.starts[at], self.ends[at + size - 1]
        upto = np.cumsum(ends - starts)
        place = np.arange(upto[-1] if len(upto) else 0) + np.repeat(ends - upto, ends - starts)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.append(0, upto)), pa.py_buffer(self.text[place]))


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(SLOTS - 1)).astype(np.int32)


def _worth_counting(words: WordRuns, size: int, marks: np.ndarray) -> np.ndarray:
    """The phrases of ``size`` words that the table of their parts lets through."""
    at = words.phrases(size)
    left, right = (marks[_slot(words.keys(part, size - 1))] for part in (at, at + 1))
    both = left & right & FREQUENT > 0
    if size == 3:
        both &= (left & GROWS_RIGHT > 0) & (right & GROWS_LEFT > 0) | ((left | right) & CONTESTED > 0)
    return at[both]


def _each_block(docs: DataFrame, read: Callable[[WordRuns, pa.Array, np.ndarray], list], types: str) -> DataFrame:
    """The columns that ``read`` finds in every block of ``docs`` (text, lang), given its
    words, the names of the languages and the language number of every row."""
    ship_package(docs.sparkSession)
    names = [column.split()[0] for column in types.split(", ")]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column("lang").dictionary_encode()
            salts = mix64(np.array([zlib.crc32(name.encode()) for name in coded.dictionary.to_pylist()], np.uint64))
            for block in text_blocks(batch.column("text")):
                own = coded.indices.slice(block.first_row, block.rows).to_numpy()
                yield pa.RecordBatch.from_arrays(read(WordRuns(block, salts[own]), coded.dictionary, own), names)

    return docs.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")).mapInArrow(blocks, types)


def likely_pairs(docs: DataFrame, marks: np.ndarray, min_count: int) -> np.ndarray:
    """A table that marks the slots of all pairs of marked words that occur ``min_count``
    times. Other pairs get through only if they share a slot or a hash with one."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def count(words: WordRuns, _names: pa.Array, _own: np.ndarray) -> list:
        keys, counts = np.unique(words.keys(_worth_counting(words, 2, shared.value), 2), return_counts=True)
        return [pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())]

    counted = _each_block(docs, count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    slot = F.col("key").bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("slot")
    return mark_slots(counted.where(F.col("n") >= min_count).select(slot), F.lit(FREQUENT))


def count_phrases(docs: DataFrame, size: int, marks: np.ndarray | None = None, min_count: int = 1) -> DataFrame:
    """How often the phrases of ``size`` words occur in ``docs`` (text, lang), as (lang,
    phrase, slot, a). Pairs are counted where ``marks`` has their own slot, phrases of
    three words where it lets their pairs through. For single words, the empty phrase
    has the number of all words."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def count(words: WordRuns, names: pa.Array, own: np.ndarray) -> list:
        at = _worth_counting(words, size, shared.value) if size == 3 else words.phrases(size)
        keys = words.keys(at, size)
        if size == 2:
            marked = shared.value[_slot(keys)] > 0
            at, keys = at[marked], keys[marked]
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        language, phrases, slots = own[words.row[at[first]]], words.written(at[first], size), _slot(keys)
        if size == 1:
            language = np.append(language, np.arange(len(names)))
            phrases = pa.concat_arrays([phrases, pa.array([""] * len(names), pa.large_string())])
            slots = np.append(slots, np.zeros(len(names), np.int32))
            counts = np.append(counts, np.bincount(own[words.row], minlength=len(names)))
        return [names.take(pa.array(language)), phrases.cast(pa.string()), pa.array(slots, pa.int32()), pa.array(counts, pa.int64())]

    counted = _each_block(docs, count, "lang string, phrase string, slot int, a long")
    return (counted.groupBy("lang", "phrase").agg(F.min("slot").alias("slot"), F.sum("a").alias("a"))
            .where((F.col("a") >= min_count) | (F.col("phrase") == "")))


def mark_slots(rows: DataFrame, flags: Column) -> np.ndarray:
    """The table of all slots, each with the flags of the phrases that hash to it."""
    found = rows.select("slot", flags.cast("int").alias("flags")).groupBy("slot").agg(F.bit_or("flags").alias("flags")).toArrow()
    marks = np.zeros(SLOTS, np.uint8)
    marks[found["slot"].to_numpy()] = found["flags"].to_numpy()
    return marks


def _score(a: str, left: str, right: str) -> Column:
    """``SCALE * a * a / (left * right)`` rounded down, exact beyond 64 bits."""
    a, left, right = (f"cast({c} as decimal(14, 0))" for c in (a, left, right))
    return F.expr(f"({SCALE} * ({a} * {a})) div ({left} * {right})")


def _scored_pairs(docs: DataFrame, words: DataFrame, rules: PhraseRules) -> DataFrame:
    """All frequent pairs of words, with their scores and the best scores that can grow
    from them to either side."""
    likely = likely_pairs(docs, mark_slots(words, F.lit(FREQUENT)), rules.min_count)
    pairs = count_phrases(docs, 2, likely, rules.min_count)
    pairs = pairs.withColumn("first", F.substring_index("phrase", " ", 1)).withColumn("last", F.substring_index("phrase", " ", -1))
    left = words.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = words.select("lang", F.col("phrase").alias("last"), F.col("a").alias("r"))
    return (pairs.join(left.hint("merge"), ["lang", "first"]).join(right.hint("merge"), ["lang", "last"])
            .select("lang", "phrase", "slot", "a", "l", "r", _score("a", "l", "r").alias("score"),
                    _score("a", "a", "l").alias("right_bound"), _score("a", "a", "r").alias("left_bound")))


def _grown(docs: DataFrame, pairs: DataFrame, rules: PhraseRules) -> DataFrame:
    """The phrases of three words that can reach the ``level`` of their language or
    contain a pair that does, scored by the cut that scores lowest."""
    def flag(bound: str, value: int) -> Column:
        return F.when(F.col(bound) >= F.col("level"), value).otherwise(0)

    flags = F.lit(FREQUENT).bitwiseOR(flag("right_bound", GROWS_RIGHT)).bitwiseOR(flag("left_bound", GROWS_LEFT))
    marks = mark_slots(pairs, flags.bitwiseOR(flag("score", CONTESTED)))
    grown = count_phrases(docs, 3, marks, rules.min_count).select("lang", "phrase", "a")
    grown = (grown.withColumn("head", F.substring_index("phrase", " ", 2)).withColumn("tail", F.substring_index("phrase", " ", -2)))
    heads = pairs.select("lang", "level", F.col("phrase").alias("head"), F.col("a").alias("head_a"), F.col("l").alias("first_a"))
    tails = pairs.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("tail_a"), F.col("r").alias("last_a"))
    joined = grown.join(heads.hint("merge"), ["lang", "head"]).join(tails.hint("merge"), ["lang", "tail"])
    cuts = [F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, (left, right) in enumerate([("first_a", "tail_a"), ("head_a", "last_a")], 1)]
    return joined.withColumn("cut", F.least(*cuts)).select("lang", "level", "phrase", "head", "tail", "a", "cut.l", "cut.r", "cut.score")


def _survivors(docs: DataFrame, pairs: DataFrame, rules: PhraseRules) -> DataFrame:
    """All phrases at or above the ``level`` of their language that no longer one swallows."""
    grown = cut_lineage(_grown(docs, pairs, rules))
    longer = (grown.select("lang", F.explode(F.array("head", "tail")).alias("phrase"), F.col("a").alias("longer_a"))
              .groupBy("lang", "phrase").agg(F.max("longer_a").alias("longer_a")))
    own = pairs.where("score >= level").join(longer, ["lang", "phrase"], "left")
    own = own.where(f"longer_a IS NULL OR 100 * longer_a < {rules.swallowed_percent} * a")
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    return own.select(columns).unionByName(grown.where("score >= level").select(columns))


def collocations(docs: DataFrame, limit: int = 2000, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """The best ``limit`` phrases of every language of ``docs`` (text, lang): lang, rank,
    phrase, a, l, r, the number ``n`` of all words of the language, and the score in
    millionths, rounded down."""
    words = cut_lineage(count_phrases(docs, 1, min_count=rules.min_count))
    waiting = cut_lineage(_scored_pairs(docs, words.where("phrase <> ''"), rules))
    depth, done = 2 * limit, None
    while done is None or not waiting.isEmpty():
        best_first = Window.partitionBy("lang").orderBy(F.desc("score"))
        top = waiting.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= depth)
        levels = top.groupBy("lang").agg(F.when(F.count("*") == depth, F.min("score")).otherwise(0).alias("level"))
        opened = cut_lineage(waiting.join(levels, "lang"))
        found = cut_lineage(_survivors(docs, opened, rules))
        enough = found.groupBy("lang").count().where(F.col("count") >= limit).select("lang")
        settled = cut_lineage(enough.union(opened.where("level = 0").select("lang")).distinct())
        part = found.join(settled, "lang")
        done = part if done is None else done.unionByName(part)
        waiting = cut_lineage(waiting.join(settled, "lang", "left_anti"))
        depth *= 4
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return (done.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= limit)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
