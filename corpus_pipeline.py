"""From raw documents to token files: the stages of a training corpus.

Each stage takes the documents that the one before kept, odd rows included: each
operator's module states what happens to missing texts, repeated rows and empty tables. ``run`` stores every
stage's result in shared files, so the next one starts from those.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm.decontamination import without_contaminated
from tickwise.llm.quality import good_documents
from tickwise.llm.simhash import first_of_each_group
from tickwise.llm.source_mixing import mixed
from tickwise.llm.tables import read_table, stored
from tickwise.llm.token_files import WORD_TOKENIZER, token_digests


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality and toxic ones, as learnt from ``labels``."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return first_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of ``benchmark`` items."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks, in shuffled shards."""
    return mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in the mixture's order and describe each document's ids.

    The files are in the folder token-files-.../orc under ``spark.checkpoint.dir``.
    """
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), by_id=False)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
