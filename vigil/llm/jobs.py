"""The corpus jobs over a folder of tables; each has the signature (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (decontaminate, exact_dedup, language_model, licenses, main_text, packing, ranked_search,
                       records, simhash, substring_dedup, toxicity, urls)
from vigil.llm.tokens import tokenizer_spec
from vigil.session import new_run_dir
from vigil.sources.tables import table_path

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
END_ID = 1
WINDOW = 2048
TOXIC_FROM = 0.3
SHINGLE_WORDS, MOST_BITS = 4, 4


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold(folds: int) -> Column:
    """The part of the data a document belongs to, from its id's CRC-32; rows without an id are in part 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.find_licenses(table(spark, tables_dir, "documents"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    judged = urls.judge(pages, spark.createDataFrame(urls.RULES, urls.RULE_FIELDS))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def encode_to_records(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into record files and report what the files hold."""
    folder = new_run_dir(spark, "records")
    manifest = records.write_records(table(spark, tables_dir, "documents"), folder,
                                     tokenizer_spec(tokenizer_dir, WORD_TOKENIZER), END_ID)
    return records.read_records(manifest, folder)


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the equal text that stays."""
    return exact_dedup.duplicate_groups(table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_spec(tokenizer_dir, BYTE_TOKENIZER),
                        WINDOW, END_ID, with_ids=False)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learns from three quarters of the labelled rows; the rest is held out."""
    return toxicity.train(docs, labels, fold(4) != 2)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic."""
    docs = table(spark, tables_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), SHINGLE_WORDS, MOST_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased."""
    return decontaminate.leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model learned from four fifths of them."""
    scored = language_model.score(table(spark, tables_dir, "documents"), fold(5) != 1)
    return scored.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without passages that earlier documents have."""
    return substring_dedup.remove_repeats(table(spark, tables_dir, "documents"), with_text=False)


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.top_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text.extract(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
