"""Exact duplicate texts by content-defined chunk recipes, in DataFrame functions only.

A text is cut where its own content says so, each chunk becomes an identifier,
and two texts are equal when their ordered identifier lists are.  Long texts are
read in place: only each distinct chunk travels once, to verify its identifier,
and after that the short lists travel instead of the texts.

Null texts count as empty, and all empty texts are equal.  Rows that repeat both
id and text are separate members of their group, and one of them stays.  Null
ids lose to any other id.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A chunk ends at the first sentence end after 1,024 characters, at the latest after 8,192.
CHUNK = r"(?s).{1024,8192}?[.!?\n]|.{1,8192}"


def chunks(text: Column) -> Column:
    """The text's chunks in order; they join up to the whole text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk.cast("binary"), 256))


def recipe(text: Column) -> Column:
    """The ordered identifiers of the text's chunks."""
    return F.transform(chunks(text), identifier)


def verify_identifiers(docs: DataFrame, text: str = "text") -> None:
    """Compare the content behind every identifier; raises ValueError if one stands for two chunks."""
    parts = docs.select(F.explode(chunks(F.col(text))).alias("chunk"))
    store = parts.select(identifier(F.col("chunk")).alias("id"), "chunk").distinct()
    if store.groupBy("id").count().filter("count > 1").limit(1).count():
        raise ValueError("one chunk identifier stands for two different chunks")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id (largest id of its equal texts), group_size, kept, text_sha256."""
    verify_identifiers(docs, text)
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), recipe(F.col(text)).alias("recipe"),
        F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256).alias("text_sha256"))
    rows = texts.groupBy("doc_id", "recipe", "text_sha256").agg(F.count("*").alias("copies"))
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (rows.join(groups, "recipe")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256"))


def drop_duplicate_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input's columns with one row for each different text, that of the largest id.

    Copies meet first inside each task, so a group of any size sends one row per task.
    """
    verify_identifiers(docs, text)
    rows = docs.select(recipe(F.col(text)).alias("recipe"), F.struct(*map(_quoted, docs.columns)).alias("row"),
                       F.struct(F.col(doc_id).alias("id")).alias("rank"))
    return rows.groupBy("recipe").agg(F.max_by("row", "rank").alias("row")).select("row.*")


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")
