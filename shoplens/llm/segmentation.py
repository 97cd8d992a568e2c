"""SentencePiece encoding with N-best segmentation, and exact decoding.

The pieces that fit a text form a lattice; a segmentation is a path and its score
the sum of its pieces' scores. Forward Viterbi scores say how well every position
can be reached, which is an exact heuristic for an A* search backwards from the end:
paths come out in order of their score.

Where two neighbouring characters stand together in no piece, as before a space or at
a line feed, every path has a node. Texts are cut there, and each distinct stretch is
searched once per worker (up to a fixed number kept), however often it occurs. The
paths of a whole text are then the best combinations of its stretches' paths.

Characters without a piece are spelled in byte pieces. A literal U+2581, which marks
spaces in pieces, is spelled in bytes too, so decoding returns every text exactly.

Edge cases: null and empty texts have no pieces and one segmentation of score 0;
repeated rows are encoded alike. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textbatch import TextBlock, text_blocks
from shoplens.session import ship_package

SPACE = "▁"
LITERAL = "\ud800"  # stands for U+2581 in a text; decoded texts hold no surrogates
UNKNOWN = -1
NO_PIECE = ()
# A worker keeps the paths of this many stretches, about 100 bytes each, and searches
# this many new ones at a time.
KEPT_STRETCHES = 500_000
SEARCHED_AT_ONCE = 20_000
Path = tuple[float, Sequence[int]]


@dataclass
class Pieces:
    """A SentencePiece vocabulary.

    ``fits`` has every start of a piece, with the id and score of the piece that it
    is, if any; ``joined`` tells which two bytes stand side by side in a piece."""

    fits: dict[str, tuple[int, float] | None]
    bytes: list[int]
    texts: list[bytes]
    joined: np.ndarray
    unknown_score: float
    # ``fits`` again for numpy: sorted hashes, and id (or UNKNOWN) and score of each.
    hashes: np.ndarray
    hashed: np.ndarray

    def __post_init__(self) -> None:
        """``texts`` again for numpy: all their bytes, and where each begins and its length."""
        self.letters = np.frombuffer(b"".join(self.texts), np.uint8)
        self.widths = np.array([len(text) for text in self.texts])
        self.places = np.cumsum(self.widths) - self.widths

    @classmethod
    def load(cls, model: str) -> Pieces:
        import sentencepiece
        reader = sentencepiece.SentencePieceProcessor(model_file=model)
        names = [reader.id_to_piece(i) for i in range(reader.get_piece_size())]
        spelled = {int(names[i][1:-1], 16): i for i in range(len(names)) if reader.is_byte(i)}
        texts, joined = [b""] * len(names), np.zeros((256, 256), bool)
        fits: dict[str, tuple[int, float] | None] = {}
        for i, piece in enumerate(names):
            if reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i):
                continue
            texts[i] = piece.replace(SPACE, " ").encode()
            joined[list(texts[i][:-1]), list(texts[i][1:])] = True
            fits[piece] = (i, reader.get_score(i))
            for n in range(1, len(piece)):
                fits.setdefault(piece[:n], None)
        for value, i in spelled.items():
            texts[i] = bytes([value])
        joined[:, 0x80:0xC0] = True  # never cut inside a character
        worst = min(found[1] for found in fits.values() if found and found[1] > -1e8)
        parts = [part.replace(SPACE, " ").encode() for part in fits]
        ends = np.cumsum([len(part) for part in parts])
        hashes = TextBlock(np.frombuffer(b"".join(parts), np.uint8), np.append(0, ends)).hashes(np.append(0, ends[:-1]), ends)
        order = np.argsort(hashes)
        hashed = np.array([found or (UNKNOWN, 0.0) for found in fits.values()]).T[:, order]
        return cls(fits, [spelled[b] for b in range(256)], texts, joined, worst - 10, hashes[order], hashed)

    def paths(self, stretch: bytes, n: int) -> list[Path]:
        """The ``n`` best segmentations of a stretch, best first."""
        text = stretch.decode().replace(SPACE, LITERAL).replace(" ", SPACE)
        size, fits, unknown = len(text), self.fits, (UNKNOWN, self.unknown_score)
        reach = [0.0] + [-np.inf] * size
        arcs: list[list[tuple[int, int, float]]] = [[] for _ in range(size + 1)]
        for a in range(size):
            here = reach[a]
            for b in range(a + 1, size + 1):
                found = fits.get(text[a:b], NO_PIECE)
                if b == a + 1 and not found:
                    piece, score = unknown
                elif found:
                    piece, score = found
                elif found is None:
                    continue
                else:
                    break
                arcs[b].append((a, piece, score))
                if here + score > reach[b]:
                    reach[b] = here + score
        if size == 1:
            return [(reach[1], self._spelled(text, [(arcs[1][0][1], 0)]))]
        out: list[Path] = []
        queue: list[tuple] = [(-reach[size], 0, size, 0.0, None)]
        pushed = 0
        while queue and len(out) < n:
            cost, _, b, behind, tail = heapq.heappop(queue)
            # Along the best way on from here the estimate stays the same, so it is
            # followed at once; the other ways wait in the queue.
            while b:
                ways = arcs[b]
                best = max(ways, key=lambda way: reach[way[0]] + way[2]) if len(ways) > 1 else ways[0]
                if n > 1:
                    for way in ways:
                        if way is not best:
                            pushed += 1
                            a, piece, score = way
                            heapq.heappush(queue, (-(reach[a] + score + behind), pushed, a, score + behind,
                                                   ((piece, a), tail)))
                b, piece, score = best
                behind += score
                tail = ((piece, b), tail)
            ids = []
            while tail:
                ids.append(tail[0])
                tail = tail[1]
            out.append((-cost, self._spelled(text, ids)))
        return out

    def spelled_back(self, ids: np.ndarray, sizes: np.ndarray, block: TextBlock) -> list[bool]:
        """Whether the ids of each row, ``sizes`` of them, decode to exactly its text."""
        width = self.widths[ids]
        upto = np.cumsum(width)
        place = np.arange(upto[-1] if len(ids) else 0) + np.repeat(self.places[ids] - upto + width, width)
        decoded, data = self.letters[place].tobytes(), block.data.tobytes()
        ends = np.append(0, upto)[np.cumsum(sizes)].tolist()
        offsets = block.offsets.tolist()
        # The space that encoding put before a text is not part of it.
        return [decoded[a + 1: b] == data[start:end]
                for a, b, start, end in zip([0, *ends[:-1]], ends, offsets[:-1], offsets[1:], strict=True)]

    def _spelled(self, text: str, ids: list[tuple[int, int]]) -> tuple[int, ...]:
        """Piece ids, with characters that have no piece spelled in byte pieces."""
        out: list[int] = []
        for piece, at in ids:
            if piece != UNKNOWN:
                out.append(piece)
            else:
                out.extend(self.bytes[b] for b in text[at].replace(LITERAL, SPACE).encode())
        return tuple(out)


class Lattice:
    """The pieces that fit each of many stretches, all in flat arrays.

    Every character is a node, and so is the end of every stretch; an arc is a piece
    from node ``tail`` to node ``head``. ``reach`` has the forward Viterbi scores."""

    def __init__(self, pieces: Pieces, block: TextBlock, starts: np.ndarray, ends: np.ndarray):
        sizes = ends - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        lead = (block.data[at] & 0xC0) != 0x80
        self.block, self.pieces = block, pieces
        self.place = at[lead]
        self.stretch = np.repeat(np.arange(len(starts)), sizes)[lead]
        chars = np.bincount(self.stretch, minlength=len(starts))
        self.first = np.cumsum(chars + 1) - chars - 1
        self.last = self.first + chars
        self.char_end = np.append(self.place[1:], 0)
        self.char_end[np.cumsum(chars) - 1] = ends
        self._find_arcs()
        self._reach()

    def _find_arcs(self) -> None:
        found = []
        active, size = np.arange(len(self.place)), 1
        while len(active):
            hashes = self.block.hashes(self.place[active], self.char_end[active + size - 1])
            at = np.minimum(np.searchsorted(self.pieces.hashes, hashes), len(self.pieces.hashes) - 1)
            fits = self.pieces.hashes[at] == hashes
            piece = np.where(fits, self.pieces.hashed[0, at], UNKNOWN).astype(np.int64)
            score = np.where(fits, self.pieces.hashed[1, at], 0)
            use = piece != UNKNOWN
            if size == 1:
                score[~use], use = self.pieces.unknown_score, np.ones(len(use), bool)
            found.append((active[use], np.full(use.sum(), size), piece[use], score[use]))
            active, size = active[fits], size + 1
            active = active[active + size <= len(self.place)]
            active = active[self.stretch[active] == self.stretch[active + size - 1]]
        self.char, length, self.piece, self.score = map(np.concatenate, zip(*found, strict=True))
        self.tail = self.char + self.stretch[self.char]
        self.head = self.tail + length

    def _steps(self, node: np.ndarray, depth: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Arcs by the depth of their ``node``: their numbers, grouped by node, and
        where each group begins."""
        order = np.lexsort((node, depth))
        edges = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            arcs = order[a:b]
            yield arcs, np.flatnonzero(np.diff(node[arcs], prepend=-1))

    def _reach(self) -> None:
        """Forward Viterbi over all stretches at once, and the arcs of the best paths."""
        nodes = len(self.place) + len(self.first)
        self.reach, via = np.zeros(nodes), np.zeros(nodes, np.int64)
        for arcs, groups in self._steps(self.head, self.head - self.first[self.stretch[self.char]]):
            ways = self.reach[self.tail[arcs]] + self.score[arcs]
            best = np.maximum.reduceat(ways, groups)
            self.reach[self.head[arcs[groups]]] = best
            top = np.flatnonzero(ways == np.repeat(best, np.diff(groups, append=len(arcs))))[::-1]
            via[self.head[arcs[top]]] = arcs[top]
        self.on_best = np.zeros(len(self.char), bool)
        node, first = self.last, self.first
        while len(node):
            self.on_best[via[node]] = True
            node = self.tail[via[node]]
            node, first = node[node > first], first[node > first]

    def best_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """The best paths' piece ids, stretch after stretch, and how many each has."""
        arcs = np.flatnonzero(self.on_best)
        arcs = arcs[np.argsort(self.tail[arcs])]
        char, unknown = self.char[arcs], self.piece[arcs] == UNKNOWN
        width = np.where(unknown, self.char_end[char] - self.place[char], 1)
        ids = np.repeat(self.piece[arcs], width)
        spelled = np.repeat(unknown, width)
        byte = np.arange(len(ids)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(self.place[char], width)
        ids[spelled] = np.array(self.pieces.bytes)[self.block.data[byte[spelled]]]
        return ids, np.bincount(self.stretch[char], width, len(self.first)).astype(np.int64)

    def margins(self) -> np.ndarray:
        """How much worse than the best path each stretch's next path is: the best
        path through any arc that the best one does not take."""
        onward = np.zeros(len(self.reach))
        for arcs, groups in self._steps(self.tail, self.last[self.stretch[self.char]] - self.tail):
            onward[self.tail[arcs[groups]]] = np.maximum.reduceat(onward[self.head[arcs]] + self.score[arcs], groups)
        other = ~self.on_best
        through = self.reach[self.tail[other]] + self.score[other] + onward[self.head[other]]
        second = np.full(len(self.first), -np.inf)
        np.maximum.at(second, self.stretch[self.char[other]], through)
        return np.maximum(self.reach[self.last] - second, 0)


class Encoder:
    """Segments whole texts, keeping what it found for the stretches it has seen."""

    def __init__(self, pieces: Pieces, n_best: int):
        self.pieces, self.n_best = pieces, n_best
        self._reset()

    def _reset(self) -> None:
        """Forget all stretches. Those known are found by their sorted hashes."""
        self.hashes = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0
        # Per stretch: start and length in ``ids``, score of the best path, and how
        # much worse the next one is.
        self.table = np.zeros((4, 1 << 14))

    def _learn(self, hashes: np.ndarray, block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> None:
        """Search new stretches, whose hashes are sorted, and keep their best paths."""
        slot = len(self.slots)
        if slot + len(hashes) > self.table.shape[1]:
            self.table = np.hstack([self.table, np.zeros((4, slot + 2 * len(hashes) - self.table.shape[1]))])
        for at in range(0, len(hashes), SEARCHED_AT_ONCE):
            part = slice(at, at + SEARCHED_AT_ONCE)
            lattice = Lattice(self.pieces, block, starts[part], ends[part])
            ids, counts = lattice.best_ids()
            if self.used + len(ids) > len(self.ids):
                self.ids = np.append(self.ids, np.zeros(self.used // 2 + len(ids), np.int32))
            self.ids[self.used: self.used + len(ids)] = ids
            margin = lattice.margins() if self.n_best > 1 else np.inf
            self.table[:, slot + at: slot + at + len(counts)] = np.broadcast_arrays(
                self.used + np.cumsum(counts) - counts, counts, lattice.reach[lattice.last], margin)
            self.used += len(ids)
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.slots = np.insert(self.slots, place, np.arange(slot, slot + len(hashes), dtype=np.int32))

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found = self.hashes[at] == hashes
        return found

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[Path]]]:
        """All rows' best ids in one array, the ids per row, the rows' best scores,
        and for every row its next best segmentations."""
        if len(self.slots) > KEPT_STRETCHES:
            self._reset()
        starts, ends, marked = stretches(block, self.pieces.joined)
        row = marked.row_of(starts)
        hashes, first, which = np.unique(marked.hashes(starts, ends), return_index=True, return_inverse=True)
        new = ~self._known(hashes)
        if new.any():
            self._learn(hashes[new], marked, starts[first[new]], ends[first[new]])
        slots = self.slots[np.searchsorted(self.hashes, hashes)][which]
        count = self.table[1, slots]
        scores = np.bincount(row, self.table[2, slots], block.rows)
        others: list[list[Path]] = [[] for _ in range(block.rows)]
        if self.n_best > 1:
            edges = np.searchsorted(row, np.arange(block.rows + 1))
            data = marked.data
            for r in range(block.rows):
                own = slice(edges[r], edges[r + 1])
                others[r] = self._next_best(data, starts[own], ends[own], slots[own], float(scores[r]))
        return self._best(slots), np.bincount(row, count, block.rows).astype(np.int64), scores, others

    def _next_best(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, slots: np.ndarray,
                   best: float) -> list[Path]:
        """The next best segmentations of a text. Only the ``n_best - 1`` stretches
        with the cheapest next path can differ from the best one in them."""
        n, margin = self.n_best - 1, self.table[3, slots]
        near = np.argpartition(margin, n - 1)[:n] if len(margin) > n else np.arange(len(margin))
        near = np.sort(near[np.isfinite(margin[near])])
        found: list[tuple[float, dict[int, tuple[int, ...]]]] = [(0.0, {})]
        for at in near.tolist():
            paths = self.pieces.paths(data[starts[at]: ends[at]].tobytes(), self.n_best)
            found = heapq.nsmallest(n + 1, found + [
                (cost + paths[0][0] - score, changed | {at: ids}) for cost, changed in found
                for score, ids in paths[1:]], key=lambda x: x[0])
        out = []
        for cost, changed in found[1:]:
            ids, at = [], 0
            for place, instead in changed.items():
                ids += [self._best(slots[at:place]), np.array(instead, np.int32)]
                at = place + 1
            out.append((best - cost, np.concatenate([*ids, self._best(slots[at:])])))
        return out

    def _best(self, slots: np.ndarray) -> np.ndarray:
        """The best ids of stretches, one after the other."""
        begin, count = self.table[:2, slots].astype(np.int64)
        upto = np.cumsum(count)
        return self.ids[np.arange(upto[-1] if len(upto) else 0) + np.repeat(begin - upto + count, count)]


def stretches(block: TextBlock, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, TextBlock]:
    """Starts and ends of the stretches of all rows, in the block with the space
    that SentencePiece puts before a text, which is the last result."""
    filled = np.diff(block.offsets) > 0
    data = np.insert(block.data, block.offsets[:-1][filled], 32)
    offsets = block.offsets + np.concatenate([[0], np.cumsum(filled)])
    cut = np.ones(len(data), bool)
    cut[1:] = ~joined[data[:-1], data[1:]]
    cut[offsets[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)), TextBlock(data, offsets)


@lru_cache(maxsize=2)
def _encoder(model: str, n_best: int) -> Encoder:
    """One encoder per worker process, shared by its tasks."""
    return Encoder(Pieces.load(model), n_best)


def encode(docs: DataFrame, model: str, n_best: int = 1) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the best segmentation's ``ids``
    and ``score``, the next ``n_best - 1`` in ``others``, and ``round_trip``, whether the
    ids decode to exactly the text. ``model`` is the path of a SentencePiece model on
    the machine that runs this; it is sent to the executors."""
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name), n_best)
        other = pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.list_(pa.int32()))]))
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ids, sizes, scores, others = encoder.encode(block)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids))
                same = encoder.pieces.spelled_back(ids, sizes, block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first_row, block.rows), lists, pa.array(scores),
                     pa.array([[{"score": s, "ids": i} for s, i in x] for x in others], other), pa.array(same, pa.bool_())],
                    ["doc_id", "ids", "score", "others", "round_trip"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, ids array<int>, score double, others array<struct<score:double,ids:array<int>>>, "
        "round_trip boolean")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """The texts (doc_id, text) of segmentations (doc_id, ids)."""
    spark = encoded.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _encoder(SparkFiles.get(name), 1).pieces.texts
        for batch in batches:
            rows = [decode_ids(ids or [], texts) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(read, "doc_id long, text string")


def decode_ids(ids: list[int], texts: list[bytes]) -> str:
    """The text of piece ids, without the space put before it."""
    return b"".join([texts[i] for i in ids])[1:].decode(errors="replace")
