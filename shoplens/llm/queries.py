"""The corpus operators applied to whole tables of a data folder.

Every function takes (spark, data_dir) and reads ``documents``, ``labels`` or
``pages`` there, one Parquet table each.
"""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (disclosure, exact_dedup, language, main_text, mixing, phrases, quality_classifier,
                          quality_rules, segmentation, simhash, token_alignment, url_filter, warc)
from shoplens.llm.sampling import held_out
from shoplens.session import checkpoint_root

# Which hosts and paths are decided by hand; the longest rule that fits wins.
URL_RULES = (
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> str:
    """The SentencePiece model that the corpus is encoded with."""
    return _tokenizer("piece_bpe_32k.model")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good, learned from the labels of documents
    that are not held out."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    weights = quality_classifier.fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality_classifier.score_quality(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_passages", "top_passage")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, at weights 5, 2, 1."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.with_taken(docs, mixing.cut_points(docs)).select(
        "doc.doc_id", "size", "source_size", "target", "taken")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_copies(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest language of each document, learned from those not held out;
    ``lang_accepted`` is ``und`` where the prediction is too uncertain to use."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("best").alias("lang_pred"), "score",
        F.col("lang").alias("lang_accepted"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    found = main_text.extract_main_text(_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_dedup.exact_copies(_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document, and the words that give it away."""
    found = disclosure.find_disclosures(_table(spark, data_dir, "documents"))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    entities = F.filter("spans", lambda s: s["kind"] != disclosure.TERM)
    return found.select("doc_id", *map(of_kind, disclosure.KINDS),
                        F.sha2(disclosure.spans_text(entities), 256).alias("base_sha256"),
                        disclosure.spans_text(F.col("spans")).alias("spans"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, with its second best segmentation and
    whether the ids decode to the text again."""
    found = segmentation.encode(_table(spark, data_dir, "documents"), piece_model(), n_best=2)
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "score", "others", "round_trip")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page by its URL."""
    model = url_filter.fit_urls(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES, model)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of each document and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents")
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return quality_rules.judge(docs, quality_rules.fit_ratio(docs, trusted))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's byte-level BPE tokens align with its SentencePiece tokens."""
    return token_alignment.align_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), piece_model())


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records found in new WARC archives of all pages, which stay in the shared folder."""
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, data_dir, "pages"), folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))

    def page_id(column: str) -> Column:
        return F.expr(f"try_cast(substr({column}, {len(warc.PAGE_ID) + 1}) as long)")

    found = warc.read_archives(spark, folder, payloads=False).where("error IS NULL")
    return found.select(page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page_id("refers_to").alias("refers_to"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
