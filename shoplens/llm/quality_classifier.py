"""Document quality by attention over passages.

A text is cut into passages of equal byte length. Every passage is encoded from
its hashed byte n-grams; a gated attention layer, learned from document labels
alone, weighs the passages, and a logistic layer scores the weighted sum. A bad
passage can so decide a long document's score without any passage labels.

Fitting uses a bounded hash sample of labelled documents; scoring reads every
passage of every text. Edge cases: a null or empty text is one empty passage and
gets the score the model gives to that; without labelled documents of both
classes every score is the share of label 1 (1.0 without any label). Repeated ids
are scored row by row, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.sampling import bounded_sample
from shoplens.llm.textbatch import TextBlock, byte_grams, text_blocks
from shoplens.session import ship_package

PASSAGE_BYTES = 512
GRAM = 3
BUCKETS = 512
INPUTS = BUCKETS + 2
HIDDEN = 24
GATE = 16

Weights = dict[str, np.ndarray]


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 6000,
                max_passages: int = 40_000, epochs: int = 12) -> Weights:
    """Learn from the ``docs`` (doc_id, text) that have one of ``labels`` (doc_id,
    label 0 or 1); an id labelled twice counts with its lower label.

    About ``max_documents`` labels are used at most, in the order of a hash of their id,
    as long as their documents have no more than ``max_passages`` passages together. A
    document is used with all its passages or not at all."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                grams, row = passage_grams(block)
                ends = np.cumsum(np.bincount(row, minlength=block.rows))
                rows = [x.tobytes() for x in np.split(grams.astype(np.uint16), ends[:-1])]
                own = [batch.column(c).slice(block.first_row, block.rows) for c in ("doc_id", "label")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(rows, pa.binary())], ["doc_id", "label", "passages"])

    usable = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"))
    chosen = F.broadcast(bounded_sample(usable, F.col("doc_id"), max_documents))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    passages = F.greatest(F.ceil(F.octet_length("text") / PASSAGE_BYTES), F.lit(1))
    upto = F.sum("passages").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    fitting = (texts.groupBy("doc_id").agg(F.sum(F.coalesce(passages, F.lit(1))).alias("passages"))
               .withColumn("upto", upto).where(F.col("upto") <= max_passages).select("doc_id"))
    sample = (texts.join(F.broadcast(fitting), "doc_id")
              .select(F.col("doc_id").cast("long"), "label", "text")
              .mapInArrow(encode, "doc_id long, label int, passages binary").toArrow().to_pandas()
              .sort_values(["doc_id", "passages"]))
    known = sample["label"].to_numpy(np.float32)
    share = float(known.mean()) if len(known) else 1.0
    if share in (0.0, 1.0):
        return {"share": np.array(share)}
    return _train([np.frombuffer(x, np.uint16).reshape(-1, BUCKETS) for x in sample["passages"]],
                  known, epochs)


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """One row (doc_id, score, n_passages, top_passage) per document: the chance
    of label 1, and the number of the passage with the largest attention."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                grams, row = passage_grams(block)
                first = np.flatnonzero(np.diff(row, prepend=-1))
                if "share" in weights:
                    scores, attention = np.full(block.rows, float(weights["share"])), np.ones(len(row))
                else:
                    state = _forward(weights, _encoded(grams), first, row)
                    scores, attention = state["p"].astype(np.float64), state["a"]
                best = np.lexsort((-attention, row))[first] - first
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first_row, block.rows), pa.array(scores),
                     pa.array(np.diff(first, append=len(row))), pa.array(best)],
                    ["doc_id", "score", "n_passages", "top_passage"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, n_passages long, top_passage long")


def passage_grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts of every passage, and the row that each passage belongs to."""
    sizes = np.diff(block.offsets)
    passages = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    row = np.repeat(np.arange(block.rows), passages)
    first = np.cumsum(passages) - passages
    at = np.arange(len(block.data)) - np.repeat(block.offsets[:-1], sizes)
    cell = (at // PASSAGE_BYTES + np.repeat(first, sizes)) * (BUCKETS + 1) + byte_grams(block, GRAM, BUCKETS)
    counts = np.bincount(cell, minlength=len(row) * (BUCKETS + 1)).reshape(len(row), BUCKETS + 1)
    return counts[:, :BUCKETS], row


def _encoded(grams: np.ndarray) -> np.ndarray:
    """A passage's input: the shares of its n-grams as square roots, how varied
    they are for a passage of its size (repetition lowers it), and its size."""
    total = grams.sum(1, dtype=np.float32)[:, None]
    possible = np.maximum(BUCKETS * (1 - np.exp(-total / BUCKETS)), 1)
    variety = (grams > 0).sum(1, dtype=np.float32)[:, None] / possible
    shares = np.sqrt(grams / np.maximum(total, 1), dtype=np.float32)
    return np.hstack([shares, 2 * variety, np.log1p(total) / 6], dtype=np.float32)


def _forward(w: Weights, x: np.ndarray, first: np.ndarray, row: np.ndarray) -> dict[str, np.ndarray]:
    """Passage encodings h, gates t and g, attention a, document vectors z, scores p."""
    h = np.tanh(x @ w["W"] + w["b"])
    t, g = np.tanh(h @ w["V"]), 1 / (1 + np.exp(-(h @ w["U"])))
    e = (t * g) @ w["w"]
    a = np.exp(e - np.maximum.reduceat(e, first)[row])
    a /= np.add.reduceat(a, first)[row]
    z = np.add.reduceat(a[:, None] * h, first)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ w["c"] + w["d"])))}


def _gradients(w: Weights, x: np.ndarray, y: np.ndarray, first: np.ndarray, row: np.ndarray) -> Weights:
    """Gradients of the mean logistic loss."""
    s = _forward(w, x, first, row)
    h, t, g, a = s["h"], s["t"], s["g"], s["a"]
    error = (s["p"] - y) / len(y)
    to_vector = (error[:, None] * w["c"])[row]
    to_weight = (h * to_vector).sum(1)
    to_score = a * (to_weight - np.add.reduceat(a * to_weight, first)[row])
    gated = to_score[:, None] * w["w"]
    to_t, to_g = gated * g * (1 - t * t), gated * t * g * (1 - g)
    to_h = (a[:, None] * to_vector + to_t @ w["V"].T + to_g @ w["U"].T) * (1 - h * h)
    return {"W": x.T @ to_h, "b": to_h.sum(0), "V": h.T @ to_t, "U": h.T @ to_g,
            "w": (t * g).T @ to_score, "c": s["z"].T @ error, "d": error.sum()}


def _train(bags: list[np.ndarray], labels: np.ndarray, epochs: int, batch: int = 64,
           rate: float = 0.005, decay: float = 0.02) -> Weights:
    """Adam over batches of whole documents; the order comes from a fixed seed."""
    random = np.random.default_rng(7)
    shapes = {"W": (INPUTS, HIDDEN), "V": (HIDDEN, GATE), "U": (HIDDEN, GATE), "w": (GATE,), "c": (HIDDEN,)}
    w: Weights = {k: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for k, shape in shapes.items()}
    w |= {"b": np.zeros(HIDDEN, np.float32), "d": np.zeros((), np.float32)}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen, step = order[at: at + batch], step + 1
            sizes = np.array([len(bags[i]) for i in chosen])
            x = _encoded(np.concatenate([bags[i] for i in chosen]))
            slopes = _gradients(w, x, labels[chosen], np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes))
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope * slope
                w[k] = (w[k] * (1 - rate * decay) - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return w
