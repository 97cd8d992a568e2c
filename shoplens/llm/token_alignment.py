"""Alignment of two tokenizers' tokens, text by text and over the whole corpus.

Both tokenizers spell the same bytes, so their tokens are aligned where both end at the
same byte offset. These offsets cut a text into groups of tokens that cover the same
bytes, and the two tokens that end there are linked. How often two ids are linked in
the whole corpus tells which token of one vocabulary stands for which of the other.

Equal texts have equal tokens: documents are shuffled by their full text, every distinct
text is tokenised and aligned once, and its links count once per copy. The results then
go back to the documents.

Of two tokens that end together, one's bytes are the end of the other's. There are thus
fewer different links than bytes in both vocabularies, at any corpus size, which is why
the counts of all links fit on every worker.

Edge cases: null and empty texts, and texts that one of the tokenizers does not spell
byte by byte (as a literal U+2581, which SentencePiece reads as a space), have no tokens,
zero counts and an empty ``groups``. Repeated rows are each counted and returned. Other
columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import join_counted
from shoplens.llm.textbatch import text_blocks
from shoplens.session import cut_lineage, ship_package

# How byte-level BPE cuts a text into words before it merges bytes, and the special token
# that its vocabulary lists, whose name is plain text here.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = b"<|endoftext|>"
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_ALIGNED = "digest binary, copies long, n_a long, n_b long, groups string, links array<int>"
# What stands before an id in the text form of the groups: nothing at the start of a
# text, else by its place in the group.
FIRST, NEXT, NEW_GROUP, OTHER_SIDE = range(4)
_MARKS = ("", ",", ";", "|")


@dataclass
class Vocabulary:
    """The bytes of every token id."""

    spelled: list[bytes]

    def __post_init__(self) -> None:
        self.sizes = np.array([len(b) for b in self.spelled])

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join([self.spelled[i] for i in ids]) == text


class TokenizerPair:
    """A byte-level BPE vocabulary in the ``tokenizers`` library's file format (side A)
    and a SentencePiece model (side B).

    Ids of side A rise in the order of the merges, so they serve as merge ranks for the
    ``tiktoken`` library, which finds the same tokens several times faster."""

    def __init__(self, byte_bpe: str, pieces: str):
        import sentencepiece
        import tiktoken
        with open(byte_bpe, encoding="utf-8") as file:
            ranks = {_byte_level(token): i for token, i in json.load(file)["model"]["vocab"].items()}
        ranks.pop(END_OF_TEXT, None)
        self.bpe = tiktoken.Encoding("side A", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a = Vocabulary(sorted(ranks, key=ranks.get))
        self.b = Vocabulary([_piece_bytes(self.pieces, i) for i in range(self.pieces.get_piece_size())])
        ids = [str(i) for i in range(max(len(self.a.spelled), len(self.b.spelled)))]
        self.written = np.array([[mark + i for i in ids] for mark in _MARKS], object)

    def tokenise(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both sides' ids of every text; none where a side does not spell the text."""
        spaced = [" " + text if text else "" for text in texts]
        a = [self.bpe.encode_ordinary(text) for text in spaced]
        b = self.pieces.encode(texts, num_threads=1)
        for i, text in enumerate(spaced):
            data = text.encode()
            if not (self.a.spells(a[i], data) and self.b.spells(b[i], data)):
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str]) -> Alignment:
        return Alignment(self, *self.tokenise(texts))


class Alignment:
    """The links of some texts, in flat arrays. Link i joins token ``at_a[i]`` of side A
    with token ``at_b[i]`` of side B, counted over all texts; text t has the links from
    ``edges[t]`` to ``edges[t + 1]``."""

    def __init__(self, pair: TokenizerPair, a: list[list[int]], b: list[list[int]]):
        self.pair = pair
        self.n_a, self.n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
        self.a, self.b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        # Both sides of a text have the same bytes, so offsets may run on over all texts.
        _, self.at_a, self.at_b = np.intersect1d(np.cumsum(pair.a.sizes[self.a]), np.cumsum(pair.b.sizes[self.b]),
                                                 assume_unique=True, return_indices=True)
        self.edges = np.searchsorted(self.at_a, np.append(0, np.cumsum(self.n_a)))

    def links(self) -> np.ndarray:
        """Every link as one number, from which ``linked_ids`` gives the ids."""
        return (self.a[self.at_a] * len(self.pair.b.spelled) + self.b[self.at_b]).astype(np.int32)

    def groups(self) -> list[str]:
        """Each text's groups, as ``a1,a2|b1;a3|b2,b3``."""
        start_a, start_b = np.append(0, self.at_a + 1), np.append(0, self.at_b + 1)
        marks_a, marks_b = np.full(len(self.a), NEXT), np.full(len(self.b), NEXT)
        marks_a[start_a[:-1]], marks_b[start_b[:-1]] = NEW_GROUP, OTHER_SIDE
        ends = np.cumsum(self.n_a)
        marks_a[(ends - self.n_a)[self.n_a > 0]] = FIRST
        # A group's tokens of side A stand behind all earlier tokens of both sides.
        group_a, group_b = np.searchsorted(self.at_a, np.arange(len(self.a))), np.searchsorted(self.at_b, np.arange(len(self.b)))
        written = np.empty(len(self.a) + len(self.b), object)
        written[np.arange(len(self.a)) + start_b[group_a]] = self.pair.written[marks_a, self.a]
        written[np.arange(len(self.b)) + start_a[group_b + 1]] = self.pair.written[marks_b, self.b]
        items, upto = written.tolist(), np.append(0, np.cumsum(self.n_a + self.n_b)).tolist()
        return ["".join(items[s:e]) for s, e in zip(upto[:-1], upto[1:], strict=True)]


def _byte_level(token: str) -> bytes:
    """The bytes of a byte-level token, in which every byte is one printable character:
    bytes that are printable in Latin-1 stand for themselves, the others for the
    characters from U+0100 on."""
    return bytes(_byte_characters()[c] for c in token)


@lru_cache(maxsize=1)
def _byte_characters() -> dict[str, int]:
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _piece_bytes(pieces, i: int) -> bytes:
    piece = pieces.id_to_piece(i)
    return bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def _worker_pair(byte_bpe: str, pieces: str) -> TokenizerPair:
    """One pair of tokenizers per worker process."""
    return TokenizerPair(SparkFiles.get(byte_bpe), SparkFiles.get(pieces))


def align_texts(texts: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Tokenise and align every row of ``texts`` (digest, copies, text) once: its token
    counts, its ``groups`` in text form and its ``links``. The tokenizers are given by
    path, on the machine that runs this; they are sent to the executors."""
    spark = texts.sparkSession
    ship_package(spark)
    for path in (byte_bpe, pieces):
        spark.sparkContext.addFile(path)
    names = os.path.basename(byte_bpe), os.path.basename(pieces)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _worker_pair(*names)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                own = batch.slice(block.first_row, block.rows)
                found = pair.align(own.column("text").to_pylist())
                links = pa.ListArray.from_arrays(pa.array(found.edges, pa.int32()), pa.array(found.links()))
                yield pa.RecordBatch.from_arrays(
                    [own.column("digest"), own.column("copies"), pa.array(found.n_a), pa.array(found.n_b),
                     pa.array(found.groups()), links], ["digest", "copies", "n_a", "n_b", "groups", "links"])

    return texts.select("digest", "copies", "text").mapInArrow(read, _ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each link of ``aligned`` (copies, links) occurs: (link, count)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, sizes = _flat(batch.column("links"))
            found, which = np.unique(links, return_inverse=True)
            # Sums in whole numbers, as a float would round large counts.
            counts = np.zeros(len(found), np.int64)
            np.add.at(counts, which, np.repeat(batch.column("copies").to_numpy(), sizes))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts)], ["link", "count"])

    ship_package(aligned.sparkSession)
    return (aligned.select("copies", "links").mapInArrow(count, "link int, count long")
            .groupBy("link").agg(F.sum("count").alias("count")))


def with_link_measures(aligned: DataFrame, counts: DataFrame, ids_b: int) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` instead of its links.
    ``counts`` are those of ``link_counts``, ``ids_b`` the size of side B's vocabulary."""
    table = counts.toArrow().sort_by("link")
    links, count = table["link"].to_numpy(), table["count"].to_numpy()
    best = np.zeros(ids_b, np.int64)
    np.maximum.at(best, links % ids_b, count)
    shared = aligned.sparkSession.sparkContext.broadcast((links, count, count == best[links % ids_b]))
    kept = [c for c in aligned.columns if c != "links"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, count, is_best = shared.value
        for batch in batches:
            own, sizes = _flat(batch.column("links"))
            at, edges = np.searchsorted(links, own), np.append(0, np.cumsum(sizes))
            sums = [np.append(0, np.cumsum(x[at], dtype=np.int64)) for x in (is_best, count)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(sizes, pa.int64()), *[pa.array(s[edges[1:]] - s[edges[:-1]]) for s in sums]],
                [*kept, "n_links", "n_best", "count_sum"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(measure, types + ", n_links long, n_best long, count_sum long")


def align_documents(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the numbers of tokens, groups and
    links, how many links are the most frequent ones of their B id in the corpus
    (``n_best``), the sum of their corpus counts (``count_sum``), and the SHA-256 of the
    groups (``groups_sha256``), which is empty for a text without tokens."""
    import sentencepiece
    ids = cut_lineage(docs.select(F.col("doc_id").cast("long"), _digest()))
    distinct = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).withColumn("digest", _digest())
    aligned = align_texts(distinct, byte_bpe, pieces)
    aligned = cut_lineage(aligned.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))))
    ids_b = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    measured = with_link_measures(aligned, link_counts(aligned), ids_b).withColumn("n_groups", F.col("n_links"))
    joined = join_counted(ids, measured, "digest", "copies")
    return joined.select("doc_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS],
                         F.coalesce("groups", F.lit("")).alias("groups_sha256"))


def _digest():
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values in one array, and the size of each list."""
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
