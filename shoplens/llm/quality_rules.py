"""Quality rules: word statistics with fixed limits, and a log-likelihood ratio.

Two multinomials over hashed byte n-grams are estimated, one from trusted
documents and one from the whole corpus. A document's score is its mean
log-likelihood ratio per n-gram, so length does not matter; a document that the
corpus explains much better than the trusted texts do is rejected. The rule is a
plain threshold: equal texts always get equal verdicts.

Edge cases: a null text counts as empty; a text with fewer bytes than one n-gram
scores 0; without any trusted text all scores are 0 and only the limits decide.
Rows with the same id are judged one by one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textbatch import TextBlock, byte_grams, mix64, text_blocks
from shoplens.session import ship_package

GRAM = 4
BUCKETS = 1 << 16
# Buckets whose counts travel in one row.
PART = 1 << 12
# 64-bit words in the bit table of trusted ids.
ID_WORDS = 1 << 18
SCALE = 1 << 20
WINDOW = 5
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RatioModel:
    """Log-likelihood ratio (trusted against corpus) of every n-gram bucket."""

    weights: np.ndarray  # in units of 1 / SCALE, so that sums are exact
    threshold: float


def fit_ratio(docs: DataFrame, trusted_ids: DataFrame, threshold: float = -0.2) -> RatioModel:
    """Estimate both multinomials from ``docs`` (doc_id, text): the corpus side counts
    every document, the trusted side every document in ``trusted_ids`` (doc_id)."""
    ship_package(docs.sparkSession)
    ids = trusted_ids.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
    totals = np.array([_gram_totals(docs), _gram_totals(_with_ids(docs, ids))], float)
    weights = np.zeros(BUCKETS + 1, np.int64)
    if totals[0].any() and totals[1].any():
        # The trusted side is smoothed towards the corpus, so a bucket that is
        # merely rare says nothing and an absent common one says much.
        corpus = (totals[0] + 0.5) / (totals[0].sum() + 0.5 * BUCKETS)
        strength = 1e-4 * totals[1].sum()
        trusted = (totals[1] + strength * corpus) / (totals[1].sum() + strength)
        weights[:BUCKETS] = np.rint(SCALE * np.log(trusted / corpus))
    return RatioModel(weights, threshold)


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents in ``ids``. A bit table of fixed size drops most other
    documents before their texts travel; the join by id then decides. With very many ids
    the table fills up, and more texts travel."""
    def place(doc_id: Column) -> tuple[Column, Column]:
        key = F.xxhash64(doc_id)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(F.lit(63)).cast("int"))
        return F.pmod(F.shiftright(key, 6), F.lit(ID_WORDS)).cast("int"), bit

    word, bit = place(F.col("doc_id"))
    table = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    word, bit = place(F.col("doc_id"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("word", word).withColumn("bit", bit)
    likely = texts.join(F.broadcast(table), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("doc_id", "text")
    return likely.join(ids.hint("merge"), "doc_id").select("text")


@dataclass(frozen=True)
class Limits:
    """A text fails with fewer words, or with more words in repeated windows."""

    min_words: int = 10
    max_repeat_percent: int = 20


def judge(docs: DataFrame, model: RatioModel, limits: Limits = Limits()) -> DataFrame:
    """One row per document: its word statistics, whether it fails the fixed
    limits (``base_failed``), its ``ratio`` and whether it is ``kept``."""
    ship_package(docs.sparkSession)
    names = [*STATISTICS, "ratio", "base_failed", "kept"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ids = batch.column("doc_id").slice(block.first_row, block.rows)
                verdict = [pa.array(x) for x in _verdict(block, model, limits)]
                yield pa.RecordBatch.from_arrays([ids, *verdict], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS)
        + ", ratio double, base_failed boolean, kept boolean")


def drop_rejected(docs: DataFrame, model: RatioModel, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that are kept, all columns as they were."""
    ship_package(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                yield batch.slice(block.first_row, block.rows).filter(pa.array(_verdict(block, model, limits)[-1]))

    return docs.mapInArrow(keep, docs.schema)


def _verdict(block: TextBlock, model: RatioModel, limits: Limits) -> list[np.ndarray]:
    found = statistics(block)
    n_words, n_repeated, ratio = found[0], found[-1], ratios(block, model.weights)
    failed = (n_words < limits.min_words) | (100 * n_repeated > limits.max_repeat_percent * n_words)
    return [*found, ratio, failed, ~failed & (ratio >= model.threshold)]


def statistics(block: TextBlock) -> list[np.ndarray]:
    """The word statistics of every row, in the order of ``STATISTICS``:
    words, code points in words, symbols, lines with a word that equal an earlier
    line, and words inside a 5-word window that occurs at least twice."""
    starts, ends = block.words
    row = block.row_of(starts)
    n_words = np.bincount(row, minlength=block.rows)
    in_word = np.zeros(len(block.data) + 1, np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    first_bytes = (block.data & 0xC0) != 0x80
    word_chars = block.row_sums((np.cumsum(in_word[:-1], dtype=np.int8) > 0) & first_bytes)
    return [n_words, word_chars, block.row_sums(SYMBOLS[block.data]),
            _repeated_lines(block, starts), _repeated_words(block, starts, ends, row)]


def ratios(block: TextBlock, weights: np.ndarray) -> np.ndarray:
    """The mean weight of each row's n-grams, 0 for a row without any."""
    sums = block.row_sums(weights[byte_grams(block, GRAM, BUCKETS)])
    return sums / SCALE / np.maximum(np.diff(block.offsets) - GRAM + 1, 1)


def _gram_totals(docs: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in all of ``docs`` (text). Tasks hand on their
    counts as a few arrays, which are added up part by part."""
    parts = docs.select("text").mapInArrow(_gram_counts, "part int, counts array<long>")
    counts = parts.repartition(BUCKETS // PART, "part").mapInArrow(_added_up, parts.schema).toArrow()
    totals = np.zeros(BUCKETS, np.int64)
    for part, found in zip(counts["part"].to_pylist(), counts["counts"], strict=True):
        totals[part * PART: (part + 1) * PART] = found.values.to_numpy()
    return totals


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram counts of a task's rows, ``PART`` buckets to a row."""
    totals = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            totals += np.bincount(byte_grams(block, GRAM, BUCKETS), minlength=BUCKETS + 1)
    if totals[:BUCKETS].any():
        yield _as_parts(dict(enumerate(totals[:BUCKETS].reshape(-1, PART))))


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part, with the sums of its rows."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
            totals[part] = totals.get(part, 0) + counts.values.to_numpy()
    yield _as_parts(totals)


def _as_parts(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.list_(pa.int64()))], ["part", "counts"])


def _repeated_lines(block: TextBlock, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = block.spans(block.data == 10)
    with_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    row = block.row_of(starts)
    return np.bincount(row[_seen_before(block.hashes(starts, ends), row)], minlength=block.rows)


def _repeated_words(block: TextBlock, starts: np.ndarray, ends: np.ndarray, row: np.ndarray) -> np.ndarray:
    n = len(starts) - WINDOW + 1
    if n <= 0:
        return np.zeros(block.rows, np.int64)
    words = block.hashes(starts, ends)
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + words[k: k + n]
    whole = np.flatnonzero(row[:n] == row[WINDOW - 1:])
    again = whole[_in_a_group(window[whole], row[whole])]
    edge = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + WINDOW, -1)
    return np.bincount(row[np.cumsum(edge[:-1]) > 0], minlength=block.rows)


def _order(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by (key, row), and where a value equals the one before it."""
    own = mix64(keys ^ mix64(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = np.zeros(len(own) + 1, bool)
    same[1:-1] = own[order][1:] == own[order][:-1]
    return order, same


def _seen_before(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
    order, same = _order(keys, row)
    found = np.zeros(len(keys), bool)
    found[order] = same[:-1]
    return found


def _in_a_group(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
    order, same = _order(keys, row)
    found = np.zeros(len(keys), bool)
    found[order] = same[:-1] | same[1:]
    return found
