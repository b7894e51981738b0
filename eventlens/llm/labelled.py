"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to: its id's crc32, modulo ``folds`` (null id: part -1)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, half of each label if there are enough.

    Which ones depends on a hash of the id alone.  Rows without id or label
    are left out.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["_id"])
    halves = [known.where(F.col("label") == value).orderBy(F.xxhash64("_id")).limit(rows // 2) for value in (0, 1)]
    chosen = F.broadcast(halves[0].unionByName(halves[1]))  # ``rows`` small rows at most
    return docs.join(chosen, F.col("doc_id") == F.col("_id")).select("doc_id", F.col("text").cast("string").alias("text"), "label")
