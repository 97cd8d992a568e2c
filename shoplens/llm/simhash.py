"""Near duplicates by SimHash and an index over byte positions.

A text's fingerprint has the majority bit of its shingles' hashes at each of 64
positions. Two fingerprints that differ in at most four bits differ in at most four
of their eight bytes, so at least four bytes agree in value and position. The
inverted index has a posting list for every value of three byte positions; the 20
position triples used are chosen so that any four agreeing positions contain one of
them. (A list per single byte would hold 1/256 of all fingerprints, and the pairs on
it would grow with their square.) For each pair that meets on a list the agreeing
bytes are tallied, pairs with fewer than four are dropped, and the rest are verified
by their differing bits.

Lists are processed inside tasks, which return links that span each group of close
fingerprints, not all its pairs. A list beyond ``LIST_SIZE`` is dealt into parts and
every two parts meet in a task of their own. Equal fingerprints travel once.

Edge cases: null texts and texts without words have fingerprint zero and link like
any other; texts shorter than a shingle are one shingle; rows that repeat an id are
fingerprinted row by row, and with ``drop_near_copies`` share their fate. Other
columns are ignored, or returned as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.rows import packed, unpacked
from shoplens.llm.textbatch import text_blocks
from shoplens.session import cut_lineage, ship_package

SEED = 42
MAX_BITS = 4
BYTES = 8
LIST_SIZE = 1024
_LOWER = bytes(x + 32 if 65 <= x <= 90 else x for x in range(256))


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of byte positions such that any four positions contain one: with the
    positions in three classes, three of one class, or two of one and one of the next."""
    def within(t: tuple[int, int, int]) -> bool:
        counts = [sum(p % 3 == c for p in t) for c in range(3)]
        return 3 in counts or any(counts[c] == 2 and counts[(c + 1) % 3] == 1 for c in range(3))
    return [t for t in combinations(range(BYTES), 3) if within(t)]


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One row (doc_id, fingerprint) per row of ``docs`` (doc_id, text)."""
    ship_package(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                data = block.data.tobytes()
                texts = (data[a:b] for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True))
                prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first_row, block.rows), pa.array(prints.view(np.int64))],
                    ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, fingerprint long")


def fingerprint(text: bytes, shingle_words: int, piece: int = 1 << 16) -> int:
    """The SimHash of one UTF-8 text; shingles count as often as they occur."""
    joined = b" ".join(text.translate(_LOWER).split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][shingle_words - 1:] or [len(joined)]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), piece):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at: at + piece], ends[at: at + piece])],
                          dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big")


def near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per row of ``docs``; component_id
    is the smallest doc_id reachable over links of at most ``max_bits`` bits (0 to 4)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the index finds pairs of at most {MAX_BITS} differing bits")
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = cut_lineage(connected_components(fingerprint_links(distinct, max_bits)))
    members = linked.join(distinct, linked["node"] == distinct["fingerprint"]).select("fingerprint", "root", "first_id")
    roots = cut_lineage(members.groupBy("root").agg(F.min("first_id").alias("component_id")))
    reached = members.join(roots, "root").select("fingerprint", "component_id")
    classes = cut_lineage(distinct.join(reached, "fingerprint", "left")
                          .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the smallest id of every group of near copies only; a row without
    an id stays only if no row of its group has one, and then as the only one."""
    # Such rows get a key from their text, above all usual ids; equal texts share it.
    own = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    key = F.coalesce(F.col("doc_id").cast("long"), own)
    leave = cut_lineage(near_copies(docs.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
                        .where("doc_id != component_id").select(F.col("doc_id").alias("id")).distinct())

    def left(some: DataFrame) -> DataFrame:
        return packed(some, id=key).join(leave, "id", "left_anti")

    nameless = left(docs.where("doc_id IS NULL")).dropDuplicates(["id"])
    return unpacked(left(docs.where("doc_id IS NOT NULL")).unionByName(nameless), docs.columns)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the fingerprints of ``distinct`` that join all those at
    most ``max_bits`` apart into the same components."""
    ship_package(distinct.sparkSession)

    def byte(p: int) -> Column:
        return F.shiftright("fingerprint", 8 * p).bitwiseAND(F.lit(255))

    keys = [F.lit(n << 24) + byte(i) * 65536 + byte(j) * 256 + byte(k) for n, (i, j, k) in enumerate(position_triples())]
    postings = distinct.select(F.explode(F.array(*keys)).alias("posting"), "fingerprint")
    large = (postings.groupBy("posting").count().where(F.col("count") > LIST_SIZE)
             .select("posting", F.ceil(F.col("count") / LIST_SIZE).cast("int").alias("parts")))
    dealt = postings.join(cut_lineage(large), "posting", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meeting = dealt.select("posting", "fingerprint", part.alias("part"),
                           F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    lists = meeting.select("posting", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                           "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, prints in _whole_lists(batches):
            a, b = spanning_links(group, prints, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (lists.repartition("posting", "low", "high").sortWithinPartitions("posting", "low", "high")
            .mapInArrow(link, "a long, b long"))


def spanning_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all fingerprints of equal ``group`` (sorted) and link every one to the
    smallest position it reaches."""
    reach = np.arange(len(prints))
    firsts, seconds = [], []
    for step in range(1, len(prints)):
        first = np.flatnonzero(group[:-step] == group[step:])
        if not len(first):
            break
        differ = prints[first] ^ prints[first + step]
        tally = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
        enough = tally >= BYTES - max_bits
        first = first[enough][np.bitwise_count(differ[enough].view(np.uint64)) <= max_bits]
        firsts.append(first)
        seconds.append(first + step)
    if firsts:
        first, second = np.concatenate(firsts), np.concatenate(seconds)
        while (reach[first] != reach[second]).any():
            least = np.minimum(reach[first], reach[second])
            np.minimum.at(reach, first, least)
            np.minimum.at(reach, second, least)
            reach = reach[reach]
    moved = np.flatnonzero(reach != np.arange(len(prints)))
    return prints[moved], prints[reach[moved]]


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of sorted postings, cut so that no list is split between two."""
    names = ("posting", "low", "high", "fingerprint")
    kept = [np.zeros(0, np.int64)] * 4
    for batch in batches:
        rows = [np.concatenate([k, batch.column(c).to_numpy()]) for k, c in zip(kept, names, strict=True)]
        change = np.flatnonzero(np.any([np.diff(x) != 0 for x in rows[:3]], axis=0)) + 1
        last = change[-1] if len(change) else 0
        if last:
            yield np.searchsorted(change[:-1], np.arange(last), side="right"), rows[3][:last]
        kept = [x[last:] for x in rows]
    if len(kept[3]):
        yield np.zeros(len(kept[3]), np.int64), kept[3]
