"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form; they are the protected entities. How strongly another word reveals an entity
is estimated from the whole corpus: the pointwise mutual information between the
word and the entity, counted over whole documents, as a share of the entity's own
information. A word that hardly occurs elsewhere reveals as much as the entity itself,
also beside an entity that is mentioned only once. Words beyond the ``disclosure``
threshold are marked in the documents that mention the entity; ``sanitise``
generalises what is marked or removes it.

Edge cases: a null text counts as empty; rows that repeat an id, or have none, are
judged one by one, and whole copies of a row like documents with equal texts. Other
columns are ignored, or returned as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.rows import packed, unpacked
from shoplens.llm.textbatch import LOWER, TextBlock, text_blocks
from shoplens.session import cut_lineage, ship_package

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# What is in more than one document of this many is joined by broadcast.
COMMON = 1000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A match can begin inside a run of digits only after one that ended there, and all
# of them end with their run; looking behind keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IS_WORD = np.zeros(256, bool)
_IS_WORD[128:] = _IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = True

Span = tuple[str, int, int]


def entity_spans(text: str) -> list[Span]:
    """All protected entities of a text as (kind, start, end), by kind, then start."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_octet(x) for x in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _is_card(found: str) -> bool:
    """13 to 19 digits whose Luhn sum ends in 0."""
    digits = [int(x) for x in found if x not in " -"][::-1]
    if not 13 <= len(digits) <= 19:
        return False
    return (sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2])) % 10 == 0


def find_disclosures(docs: DataFrame, disclosure: float = 0.9) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and ``spans``, an array of
    (kind, start, end) in code points: entities first, by kind and start, then the
    words that reveal one of them (kind ``term``)."""
    return _row_spans(docs, disclosure).select("row.doc_id", "spans")


def _row_key() -> Column:
    """Tells rows apart that share an id or have none; only whole copies are equal."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text"))


def _row_spans(docs: DataFrame, disclosure: float) -> DataFrame:
    ship_package(docs.sparkSession)
    texts = docs.select(_row_key().alias("row"), "text")
    # Numbered once they are written, so that copies of a row stay apart.
    found = cut_lineage(texts.mapInArrow(_mentions, _MENTIONS)).withColumn("number", F.monotonically_increasing_id())
    places = F.array_sort(F.flatten(F.collect_set("places")))
    marked = _telling_words(texts, found, disclosure).groupBy("number").agg(places.alias("places"))
    terms = F.transform("places", lambda p: F.struct(
        F.lit(TERM).alias("kind"), F.shiftright(p, 32).cast("int").alias("start"),
        p.bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("end")))
    return (found.join(marked, "number", "left")
            .select("row", F.when(F.col("places").isNull(), F.col("entities"))
                    .otherwise(F.concat("entities", terms)).alias("spans")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(docs: DataFrame, disclosure: float = 0.9) -> DataFrame:
    """``docs`` with entities replaced by their kind, telling numbers by ``[number]``
    and other telling words removed; all other columns as they were."""
    spans = _row_spans(docs, disclosure).where(F.size("spans") > 0)
    spans = spans.groupBy("row").agg(F.first(spans_text(F.col("spans"))).alias("marks"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist(), strict=True)
            texts = pa.array([text if marks is None else _replaced(text, marks) for text, marks in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), texts], ["doc", "text"])

    rows = packed(docs, row=_row_key(), text=F.col("text")).join(spans, "row", "left")
    schema = rows.select("doc", "text").schema
    return unpacked(rows.select("doc", "text", "marks").mapInArrow(clean, schema), docs.columns, text=F.col("text"))


def _replaced(text: str, marks: str) -> str:
    spans = [(int(a), int(b), kind) for kind, a, b in (mark.split(":") for mark in marks.split(","))]
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            number = kind == TERM and text[start:end].isdigit()
            out += [text[at:start], "[number]" if number else "" if kind == TERM else f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPAN = "array<struct<kind:string,start:int,end:int>>"
_MENTIONS = (f"row struct<doc_id:long,text:long>, entities {_SPAN}, mentioned array<long>, "
             "words array<struct<term:long,places:array<long>>>")


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entities of every text; for texts that have any, also the hashes of the
    entities and all other words with their places (start * 2**32 + end)."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    word = pa.list_(pa.struct([("term", pa.int64()), ("places", pa.list_(pa.int64()))]))
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            entities, mentioned, words = [], [], []
            for text in batch.column("text").slice(block.first_row, block.rows).to_pylist():
                spans = entity_spans(text or "")
                entities.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
                mentioned.append(list({_hashed(f"{k}:{text[a:b].lower()}".encode()) for k, a, b in spans}))
                words.append(_other_words(text, spans) if spans else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(block.first_row, block.rows), pa.array(entities, span),
                 pa.array(mentioned, pa.list_(pa.int64())), pa.array(words, word)],
                ["row", "entities", "mentioned", "words"])


def _terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters and digits in lower case: starts, ends and hashes."""
    lowered = TextBlock(LOWER[block.data], block.offsets)
    starts, ends = lowered.spans(~_IS_WORD[lowered.data])
    return starts, ends, lowered.hashes(starts, ends).view(np.int64)


def _other_words(text: str, spans: list[Span]) -> list[dict]:
    """The distinct words outside the entities, each with all its places."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, terms = _terms(TextBlock(data, np.array([0, len(data)])))
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # code points before each byte
    starts, ends = points[starts], points[ends]
    edge = np.zeros(len(points) + 1, np.int64)
    for _, a, b in spans:
        edge[a] += 1
        edge[b] -= 1
    inside = np.append(0, np.cumsum(np.cumsum(edge) > 0))  # code points in entities before each
    free = inside[starts] == inside[ends]
    places, terms = (starts << 32 | ends)[free], terms[free]
    order = np.argsort(terms, kind="stable")
    distinct, first = np.unique(terms[order], return_index=True)
    groups = np.split(places[order], first[1:])
    return [{"term": t, "places": p.tolist()} for t, p in zip(distinct.tolist(), groups)]


def _hashed(value: bytes) -> int:
    data = np.frombuffer(value or b"\0", np.uint8)
    ends = np.array([len(data)])
    return int(TextBlock(data, np.append(0, ends)).hashes(np.zeros(1, np.int64), ends).view(np.int64)[0])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each word; the row with no term carries the number of texts."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            starts, _, terms = _terms(block)
            row = block.row_of(starts)
            order = np.lexsort((row, terms))
            row, terms = row[order], terms[order]
            new = np.ones(len(terms), bool)
            new[1:] = (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])
            chosen, counts = np.unique(terms[new], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*chosen.tolist(), None], pa.int64()), pa.array([*counts.tolist(), block.rows], pa.int64())],
                ["term", "n_term"])


def _with_counts(rows: DataFrame, counts: DataFrame, keys: list[str], count: str, total: int) -> DataFrame:
    """``rows`` joined with ``counts``. Common keys are few and are broadcast, so that
    no task gets all the rows of one."""
    common = F.broadcast(counts.where(F.col(count) > total / COMMON))
    others = rows.join(common.select(*keys), keys, "left_anti")
    return rows.join(common, keys).unionByName(others.join(counts.where(F.col(count) <= total / COMMON), keys))


def _telling_words(texts: DataFrame, found: DataFrame, disclosure: float) -> DataFrame:
    """The words (number, places) whose mutual information with an entity of their row
    passes the threshold; a word can be there more than once."""
    terms = cut_lineage(texts.select("text").mapInArrow(_document_counts, "term long, n_term long")
                        .groupBy("term").agg(F.sum("n_term").alias("n_term")))
    total = terms.where("term IS NULL").agg(F.coalesce(F.sum("n_term"), F.lit(0))).first()[0]
    mentions = found.select("number", F.explode("mentioned").alias("entity"))
    entities = cut_lineage(mentions.groupBy("entity").agg(F.count("*").alias("n_entity")))
    most = entities.agg(F.coalesce(F.max("n_entity"), F.lit(0))).first()[0]

    def tells(n_both: Column, n_entity: Column) -> Column:
        # log(total * n_both / (n_term * n_entity)) >= disclosure * log(total / n_entity)
        return n_both / F.col("n_term") >= F.pow(n_entity / F.lit(float(max(total, 1))), F.lit(1 - disclosure))

    # A word meets an entity once at least and n_entity times at most. Most words are
    # decided by that alone; only for the others is n_both counted.
    once, n_entity = F.lit(1), F.col("n_entity")
    words = found.select("number", F.explode("words").alias("word")).select("number", "word.*")
    words = cut_lineage(_with_counts(words, terms.where(tells(F.lit(most), F.lit(most))), ["term"], "n_term", total))
    mentions = cut_lineage(_with_counts(mentions, entities, ["entity"], "n_entity", total))
    rarest = mentions.groupBy("number").agg(F.min("n_entity").alias("n_entity"))
    sure = words.join(rarest, "number").where(tells(once, n_entity))
    pairs = cut_lineage(words.join(mentions.where("n_entity > 1"), "number")
                        .where(tells(n_entity, n_entity) & ~tells(once, n_entity))
                        .select("number", "places", "term", "entity", "n_term", "n_entity"))
    telling = cut_lineage(pairs.groupBy("entity", "term", "n_term", "n_entity").agg(F.count("*").alias("n_both"))
                          .where(tells(F.col("n_both"), n_entity)).select("entity", "term", "n_both"))
    counted = _with_counts(pairs.select("number", "places", "entity", "term"), telling, ["entity", "term"], "n_both", total)
    return sure.select("number", "places").unionByName(counted.select("number", "places"))
