"""Raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; the stages
before the last keep the columns of ``docs``.  ``run`` writes every stage's
result to the shared folder before the next one reads it, so a lost executor
never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.llm import decontaminate, exact_dedup, jobs, packing, simhash, toxicity
from vigil.llm.tokens import tokenizer_spec
from vigil.session import new_run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = jobs.toxicity_model(docs, jobs.table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model, jobs.TOXIC_FROM)


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicate_texts(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MOST_BITS)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, jobs.table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack(docs, tokenizer_spec(None, jobs.BYTE_TOKENIZER), jobs.WINDOW, jobs.END_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_duplicates),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = new_run_dir(spark, "corpus")
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
