"""Language identification with averaged subword embeddings.

Every text is the average of the embeddings of its hashed subwords (the byte
n-grams of its lower-cased words, word edges included); a linear softmax layer on
top gives the languages' chances. Both are trained together by stochastic
gradient descent in numpy on a bounded hash sample of every language's documents. On a
part of that sample set aside, a temperature is fitted so that a chance of 0.9
means right nine times in ten, and the least chance is chosen at which accepted
predictions reach the wanted precision; less certain texts are rejected.

Edge cases: a null text, or one without any letter, is ``und`` with score 0, and
so is every text when nothing could be learned. Repeated ids are predicted row by
row, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.sampling import sample_per_group
from shoplens.llm.textbatch import IS_SPACE, LOWER, TextBlock, byte_grams, text_blocks
from shoplens.session import ship_package

UNKNOWN = "und"
GRAMS = (3, 4)
BUCKETS = 1 << 12
WIDTH = 16
MIN_STEPS = 2500
SCALE = 1 << 20
_FOLDED = np.where(IS_SPACE, np.uint8(32), LOWER)


@dataclass(frozen=True)
class LanguageModel:
    """What each subword bucket adds to each language's score (embedding times
    output layer, in units of 1 / SCALE), and the rejection limit."""

    languages: list[str]
    votes: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0


def fit_languages(labelled: DataFrame, max_documents: int = 4000, min_per_language: int = 50,
                  epochs: int = 15, precision: float = 0.99) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without a language or a
    text are passed over. About ``max_documents`` are used, shared among the languages,
    or ``min_per_language`` of each if that is more."""
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                grams = subwords(block)
                rows = [_shares(sum(np.bincount(g[a:b], minlength=BUCKETS + 1)[:BUCKETS] for g in grams)).tobytes()
                        for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
                own = [batch.column(c).slice(block.first_row, block.rows) for c in ("doc_id", "lang")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(rows, pa.binary())], ["doc_id", "lang", "counts"])

    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "lang", "text")
    sample = (sample_per_group(usable, "lang", F.col("doc_id"), max_documents, min_per_language)
              .select("doc_id", "lang", "text")
              .mapInArrow(count, "doc_id long, lang string, counts binary").toArrow().to_pandas()
              .sort_values(["doc_id", "lang", "counts"]))
    languages = sorted(set(sample["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.int64), np.zeros(0))
    x = np.stack([np.frombuffer(c, np.float32) for c in sample["counts"]])
    y = np.searchsorted(languages, sample["lang"].to_numpy(object))
    aside = np.arange(len(y)) % 10 == 9
    table, output, bias = _train(x[~aside], y[~aside], len(languages), epochs)
    votes = np.zeros((BUCKETS + 1, len(languages)), np.int64)
    votes[:BUCKETS] = np.rint(SCALE * (table @ output))
    temperature, least = _calibrate((x[aside] @ table) @ output + bias, y[aside], precision)
    return LanguageModel(languages, votes, bias.astype(np.float64), temperature, least)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row (doc_id, best, score, lang) per document: the likeliest language,
    its chance, and the language accepted, ``und`` if the chance is too low."""
    ship_package(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                chances = _softmax(scores(block, model) / model.temperature)
                best = chances.argmax(1)
                names = pa.array(np.array(model.languages, object)[best], pa.string())
                own = [batch.column(c).slice(block.first_row, block.rows) for c in ("doc_id", "has_letter")]
                yield pa.RecordBatch.from_arrays([*own, names, pa.array(chances.max(1))],
                                                 ["doc_id", "has_letter", "best", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    texts = docs.select(F.col("doc_id").cast("long"), has_letter, "text")
    if not model.languages:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("best"), F.lit(0.0).alias("score"),
                            F.lit(UNKNOWN).alias("lang"))
    found = texts.mapInArrow(predict, "doc_id long, has_letter boolean, best string, score double")
    best = F.when(F.col("has_letter"), F.col("best")).otherwise(UNKNOWN)
    score = F.when(F.col("has_letter"), F.col("score")).otherwise(0.0)
    return found.select("doc_id", best.alias("best"), score.alias("score"),
                        F.when(score >= model.least_score, best).otherwise(UNKNOWN).alias("lang"))


def _shares(counts: np.ndarray) -> np.ndarray:
    return (counts / max(counts.sum(), 1)).astype(np.float32)


def subwords(block: TextBlock) -> list[np.ndarray]:
    """The subword buckets that start at each byte, one array per length."""
    lowered = TextBlock(_FOLDED[block.data], block.offsets)
    return [byte_grams(lowered, n, BUCKETS) for n in GRAMS]


def scores(block: TextBlock, model: LanguageModel) -> np.ndarray:
    """Each row's score per language: the average over its subwords."""
    grams = subwords(block)
    sizes = np.diff(block.offsets)
    total = np.maximum(sum(np.maximum(sizes - n + 1, 0) for n in GRAMS), 1)
    sums = [sum(block.row_sums(votes[g]) for g in grams) for votes in np.ascontiguousarray(model.votes.T)]
    return np.stack(sums, 1) / SCALE / total[:, None] + model.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _train(x: np.ndarray, y: np.ndarray, classes: int, epochs: int, batch: int = 16,
           rate: float = 20.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Plain SGD with a rate that falls to zero; fixed seed. Few rows are gone through
    more often, so that they get enough steps."""
    epochs = max(epochs, MIN_STEPS * batch // max(len(x), 1))
    random = np.random.default_rng(11)
    table = random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    output = random.normal(0, 0.1, (WIDTH, classes)).astype(np.float32)
    bias = np.zeros(classes, np.float32)
    steps = epochs * -(-len(x) // batch)
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(order), batch):
            chosen = order[at: at + batch]
            now, step = rate * (1 - step / steps), step + 1
            mean = x[chosen] @ table
            slope = _softmax(mean @ output + bias)
            slope[np.arange(len(chosen)), y[chosen]] -= 1
            slope /= len(chosen)
            back = slope @ output.T
            output -= now * 0.05 * (mean.T @ slope)
            bias -= now * 0.05 * slope.sum(0)
            table -= now * (x[chosen].T @ back)
    return table, output, bias


def _calibrate(logits: np.ndarray, y: np.ndarray, precision: float) -> tuple[float, float]:
    """The temperature with the least log loss, and the least chance from which
    on the share of right answers is at least ``precision``."""
    if not len(y):
        return 1.0, 0.0

    def loss(temperature: float) -> float:
        return float(-np.log(_softmax(logits / temperature)[np.arange(len(y)), y] + 1e-12).mean())

    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    chances = _softmax(logits / temperature)
    order = np.argsort(-chances.max(1), kind="stable")
    right = np.cumsum((chances.argmax(1) == y)[order]) / np.arange(1, len(y) + 1)
    good = np.flatnonzero(right >= precision)
    if not len(good):
        return float(temperature), 1.0
    last = good[-1]
    return float(temperature), 0.0 if last == len(y) - 1 else float(chances.max(1)[order[last]])
