"""Ready-to-run text queries: each takes a Spark session and a folder of tables.

The operators have more general interfaces; these apply them with production settings.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession

from probity.llm import (exact_duplicates, mixing, near_duplicates, neighbours, pieces, pseudonyms, quality, secrets, token_files,
                         toxicity, urls)
from probity.tables import read_table


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and keep-or-drop verdict of every document."""
    return quality.judge(read_table(spark, folder, "documents"))


def run_url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return urls.judge(read_table(spark, folder, "pages"))


# Where the sources come from, and how much of the mixture each branch should have among its siblings.
DOMAINS = {**{f"src{k}": "web" for k in range(12)}, **{f"src{k}": "books" for k in range(12, 17)},
           **{f"src{k}": "reference" for k in range(17, 20)}}
MIX_WEIGHTS = {"web": 0.6, "books": 0.25, "reference": 0.15, "web/en": 5.0, "web/de": 2.0, "web/fr": 2.0, "web/es": 2.0,
               "books/en": 3.0, "reference/en": 3.0}


def run_source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that make up a mixture as large as the corpus, with the epoch of each copy."""
    return mixing.sample(read_table(spark, folder, "documents"), MIX_WEIGHTS, DOMAINS)


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document."""
    return secrets.scan(read_table(spark, folder, "documents"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and which one of each group to keep."""
    return near_duplicates.find(read_table(spark, folder, "documents"))


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which one of each group to keep."""
    return exact_duplicates.find(read_table(spark, folder, "documents"))


def run_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for personal data."""
    return pseudonyms.report(read_table(spark, folder, "documents"), pseudonym_key())


def pseudonym_key() -> str:
    """The key in $PSEUDONYM_KEY. Without it each run draws its own: values stay linked within the run only."""
    return os.environ.get("PSEUDONYM_KEY") or token_hex(32)


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Position, number and checksum of every document's token ids, as read back from the files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.write_and_read(read_table(spark, folder, "documents"), tokenizer, end=1)


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return neighbours.search(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def run_piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces and scores of the two best segmentations of every document."""
    return pieces.encode(read_table(spark, folder, "documents"), piece_model())


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
