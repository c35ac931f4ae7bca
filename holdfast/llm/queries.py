"""The operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import find_contamination
from holdfast.llm.fertility import fertility_verdicts
from holdfast.llm.license_notices import scan_licenses
from holdfast.llm.line_alignment import remove_shared_passages
from holdfast.llm.mixing import mix_sources
from holdfast.llm.near_duplicates import near_duplicates
from holdfast.llm.personal_data import RULES, find_personal_data, joined
from holdfast.llm.quality import fit_quality, held_out
from holdfast.llm.steps import Steps
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.toxicity import fit_toxicity
from holdfast.llm.url_rules import judge_urls
from holdfast.llm.vocabularies import tokenizer_file

#: Documents whose probability of good quality is lower are rejected.
QUALITY_THRESHOLD = 0.3
#: Documents whose probability of being toxic is as high are called toxic.
TOXICITY_THRESHOLD = 0.5
END_ID = 2
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules of every document, from the 32,000-piece vocabulary."""
    return fertility_verdicts(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as coded files and read them back."""
    folder = f"{Steps(spark, 'token-files').root}/files"
    write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, folder).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items."""
    return find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality of every document."""
    docs = table(spark, data_dir, "documents")
    score = fit_quality(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of being toxic of every document."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return judge_urls(table(spark, data_dir, "pages"), rules)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as often as the mixture of sources reads it, with its place."""
    mixed = mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "drawn.*")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    docs = remove_shared_passages(table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", F.size("shared.lines").alias("n_removed_lines"), "shared.lines", "shared.earlier")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return found.select(
        "doc.doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in RULES),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
