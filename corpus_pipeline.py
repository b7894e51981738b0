"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before
it kept.  All but the last return the columns of ``documents``; the result of
every stage is written as Parquet and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bag_minhash, bwt_merge, harmonic_packing, line_crf, winnowing
from eventlens.llm.common import read_table, written
from eventlens.llm.tokens import default_tokenizer_path, load_tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below 0.3.

    Null and empty texts are scored too; repeated rows share their fate.
    """
    scored = line_crf.score_quality(docs, read_table(spark, data_dir, "labels"))
    return scored.where("score >= 0.3").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near duplicates keep the row with the least id, or any one if none has an id.

    Repeated rows are near duplicates too: one of them stays; so does one of all
    null and empty texts.  Empty table: no rows.
    """
    # Written first, so that a task that runs again gives its rows the same numbers.
    numbered = written(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "numbered-documents")
    rows = numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))
    classes = written(bag_minhash.near_duplicates(rows).where("class_size > 1"), "near-duplicates")
    members = classes.withColumnRenamed("doc_id", "number").join(numbered.select("number", F.col("row.doc_id").alias("doc_id")), "number")
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number")).alias("first"))
    gone = classes.select(F.col("doc_id").alias("number")).join(first.select(F.col("first.number").alias("number")), "number", "left_anti")
    return numbered.join(gone, "number", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove 100-byte strings that start earlier in the corpus; documents without any text left go.

    A character of which a repeated string covers only some bytes goes with them.
    Null and empty texts have nothing to remove, but no text either: only those
    that were so before stay.
    """
    cut = bwt_merge.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.try_validate_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    cleaned = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    left = cut.withColumn("text", cleaned).where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row, or a whole short item, with a benchmark; texts without words stay."""
    found = winnowing.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of up to 4096; null and empty texts give their end id alone, repeated rows are packed each."""
    return harmonic_packing.pack_documents(docs, load_tokenizer(default_tokenizer_path()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
