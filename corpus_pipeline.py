"""From raw documents to token files for language-model training.

Each stage takes the session, the documents that the stage before it left and
the data folder, and returns a DataFrame that is written before the next stage
reads it. All but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import remove_contamination
from holdfast.llm.mixing import mix_sources
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.quality import keep_good
from holdfast.llm.queries import END_ID, QUALITY_THRESHOLD, table
from holdfast.llm.steps import Steps
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.vocabularies import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, table(spark, data_dir, "labels"), QUALITY_THRESHOLD)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out."""
    return remove_contamination(docs, table(spark, data_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat small sources until the mixture has its target weights."""
    return mix_sources(docs).select("doc.*")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write coded token files and return what they hold of each document."""
    folder = f"{Steps(spark, 'corpus').root}/token-files"
    write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, folder).drop("ids")


STAGES = [
    ("quality classifier", quality),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mixture", mixture),
    ("token files", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    steps = Steps(spark, "corpus-pipeline")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = steps.keep(name.replace(" ", "-"), stage(spark, docs, data_dir))
    return docs
