"""From raw documents to a tokenised training corpus, in five stages.

Each stage takes (spark, docs, data_dir) and works on what the stage before kept;
``data_dir`` holds the ``labels`` table that names trusted documents. All but the last
return the columns of ``documents``; the last returns piece ids. Stages are written to
the cluster's shared folder, so a lost executor costs no finished stage.

Edge cases: null and empty texts have too few words and go with the quality rules; rows
without an id or a source are kept like others; of repeated rows one stays, until the
mix takes it more than once; without labels only the fixed limits reject; an empty table
gives an empty corpus; extra columns are carried along up to the last stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import exact_dedup, mixing, quality_rules, segmentation, simhash
from shoplens.llm.queries import piece_model
from shoplens.session import checkpoint_root


def drop_rejected(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return quality_rules.drop_rejected(docs, quality_rules.fit_ratio(docs, trusted))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources at their target weights; documents taken twice are there twice."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as piece ids (doc_id, n_pieces, ids, score), and its second best
    segmentation in ``others``."""
    encoded = segmentation.encode(docs, piece_model(), n_best=2)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "score", "others")


STAGES = [
    ("quality rules", drop_rejected),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
