"""From raw documents to the pieces of a training mixture, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, all columns
as in ``documents``; the last returns their pieces. Every stage's result is written to the shared
folder and read back, so a lost executor or a failed stage costs no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probity.llm import mixing, near_duplicates, pieces, pseudonyms, quality
from probity.llm.queries import DOMAINS, MIX_WEIGHTS, piece_model, pseudonym_key
from probity.session import scratch_path
from probity.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with pseudonyms for personal data."""
    return pseudonyms.with_pseudonyms(docs, pseudonym_key())


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of a mixture by target weights; scarce sources repeat."""
    return mixing.mixed_documents(docs, MIX_WEIGHTS, DOMAINS)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of each document of the mixture."""
    return pieces.encode(docs, piece_model())


STAGES = [
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mixture", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    target = scratch_path(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{step}")
        docs = spark.read.parquet(f"{target}/{step}")
    return docs
