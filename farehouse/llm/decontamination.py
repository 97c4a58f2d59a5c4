"""Find benchmark items inside documents.

A document contains an item when it holds at least 80 % of the item's distinct five-word
shingles.  Items are short and documents may be long, so the search compares item sketches
with document shingles: the sketch of an item is its ``k`` smallest shingle hashes
(bottom-k MinHash), where ``k`` follows from the size class of the item and exceeds the
number of shingles that a match may lack.  So every match shares a sketch hash, and the
candidates are verified by exact containment of the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.session import stored, work_dir
from farehouse.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def word_list(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingled(table: DataFrame, key: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """(key, w0 .. w<size-1>) for every run of ``size`` words; a shorter text is one run filled up with empty words."""
    listed = table.select(key, word_list(F.col("text")).alias("words")).where(F.size("words") > 0)
    runs = F.greatest(F.size("words") - (size - 1), F.lit(1))
    columns = [F.slice("words", i + 1, runs).alias(f"w{i}") for i in range(size)]
    return listed.select(key, F.explode(F.arrays_zip(*columns)).alias("run")).select(
        key, *[F.coalesce(F.col("run")[f"w{i}"], F.lit("")).alias(f"w{i}") for i in range(size)])


def sketches(shingles: DataFrame, missing: float) -> DataFrame:
    """(item_id, hash): the smallest hashes of each item, more than the ``missing`` share of its size class.

    Size classes are powers of two of the number of distinct shingles."""
    sized = shingles.groupBy("item_id").agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
    largest = F.pow(2, F.floor(F.log2(F.size("hashes"))) + 1) - 1
    return sized.select("item_id", F.explode(F.slice("hashes", F.lit(1), F.floor(largest * missing + 1e-9).cast("int") + 1)).alias("hash"))


def find_items(documents: DataFrame, items: DataFrame, least: float = CONTAINMENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, item_id, shared, containment): each benchmark item that a document contains.

    Texts are whole; NULL texts and those without a letter or digit never match.  A text of
    fewer than ``size`` words is one shingle.  Repeated items are reported under each item_id.
    """
    spark, names = documents.sparkSession, [f"w{i}" for i in range(size)]
    folder = work_dir(spark, "decontamination")
    wanted = stored(shingled(items, "item_id", size).distinct().withColumn("hash", F.xxhash64(*names)), folder, "items")
    found = shingled(documents, "doc_id", size).select("doc_id", F.xxhash64(*names).alias("hash"))
    pairs = stored(found.join(sketches(wanted, 1 - least), "hash").select("doc_id", "item_id").distinct(), folder, "candidates")
    suspects = documents.select("doc_id", "text").join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    held = shingled(suspects, "doc_id", size).join(wanted.drop("hash").withColumnRenamed("item_id", "held_item"), names).select("doc_id", F.col("held_item").alias("item_id"), *names).distinct()
    shared = held.groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("shared")).join(pairs, ["doc_id", "item_id"], "left_semi")
    sizes = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("size"))
    return (shared.join(sizes, "item_id").withColumn("containment", F.col("shared") / F.col("size"))
            .where(F.col("containment") >= least).select("doc_id", "item_id", "shared", "containment"))


def contaminated_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
