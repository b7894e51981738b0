"""The operators with production settings over whole tables, reduced to comparable digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    bag_minhash, bwt_merge, harmonic_packing, host_consensus, host_rules, line_crf, piece_codec, ranked_search, sequence_files, toxicity_gru, url_filter, winnowing,
)
from eventlens.llm.common import read_table
from eventlens.llm.tokens import default_tokenizer_path, load_tokenizer

#: Sites decided by hand, whatever their address says.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of up to 4096 tokens: which piece lies where."""
    docs = read_table(spark, data_dir, "documents")
    pieces = harmonic_packing.pack_documents(docs, load_tokenizer(default_tokenizer_path()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files, and what the files hold of each."""
    docs = read_table(spark, data_dir, "documents")
    files = sequence_files.write_sequences(docs, load_tokenizer(default_tokenizer_path()), end_id=1)
    return sequence_files.read_documents(files)


def judge_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules for all documents, with their hosts' records."""
    docs = read_table(spark, data_dir, "documents")
    return host_rules.judge_by_host(docs, host="source", columns=["doc_id"]).select("doc_id", *host_rules.COUNTS, "base_failed", "kept", "failures", "host_rate")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the address of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark, and in which items."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = winnowing.find_passages(docs, benchmark, columns=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return bag_minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier."""
    found = bwt_merge.remove_repeats(read_table(spark, data_dir, "documents"), columns=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = toxicity_gru.score_toxicity(docs, labels, columns=["doc_id"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = line_crf.score_quality(docs, labels, columns=["doc_id"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = host_consensus.extract_main_text(read_table(spark, data_dir, "pages"), columns=["page_id", "url"])
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "container")


def encode_with_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as vocabulary ids and back."""
    docs = read_table(spark, data_dir, "documents")
    encoded = piece_codec.encode_pieces(docs, piece_codec.load_model(default_tokenizer_path("piece_bpe_32k.model")), columns=["doc_id"])
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agreed",
    )


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come nearest to every benchmark item by their words."""
    return ranked_search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
