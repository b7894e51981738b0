"""Text quality rules judged together with the record of the host that a document comes from."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import written
from eventlens.session import ship_code

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], size: int = 8) -> int:
    """Words that lie in a run of ``size`` words which the text holds more than once."""
    runs = list(zip(*(words[i:] for i in range(size))))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    count = end = 0
    for start, run in enumerate(runs):
        if times[run] > 1:
            count += start + size - max(end, start)
            end = start + size
    return count


def text_counts(text: str | None) -> tuple[int, ...]:
    """The five counts; words are runs of anything but ASCII white space."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    # Every byte but a continuation byte begins a code point.
    chars = len((text or "")) - (len(raw) - len(raw.translate(None, b" \t\n\r\x0b\x0c")))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def count_text(text: Column) -> Column:
    ship_code()

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS))

    return counts(text.cast("string"))


def judge_by_host(docs: DataFrame, host: str = "source", columns: list[str] | None = None,
                  suspect_rate: float = 0.02, blocked_rate: float = 0.9) -> DataFrame:
    """Documents with their counts, ``base_failed``, ``failures``, ``host_rate`` and ``kept``.

    Base rules: at least 20 words, and at most 30 % of them in repeated runs of
    8 words.  Further rules, one failure each: more than one symbol per 10
    words, more than 3 repeated lines per 100 words, words than 2 or longer than 20 characters on average.

    ``host_rate`` is the share of a host's documents that fail any rule, drawn
    towards the share over all hosts by a beta prior whose strength comes from
    the spread between hosts (method of moments): a host with few documents is
    judged like the average one.  A document is kept if it passes the base
    rules, its host's rate is at most ``blocked_rate``, and it fails no further
    rule, or only one on a host whose rate is at most ``suspect_rate``.

    Null or empty text: no words, so the base rules fail.  Null hosts form one
    host.  Repeated rows: judged each.  ``columns`` (default: all) are carried
    along; those with a result's name are replaced.
    """
    results = {*COUNTS, "base_failed", "failures", "host_rate", "kept"}
    carried = [c for c in columns or docs.columns if c not in results]
    counted = docs.select(F.struct(*carried).alias("row"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                          count_text(F.col("text")).alias("counts")).select("row", "host", "counts.*")
    words = F.greatest("n_words", F.lit(1))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    mean = F.col("word_chars") / words
    rules = [10 * F.col("n_symbols") > F.col("n_words"), 100 * F.col("n_dup_lines") > 3 * F.col("n_words"), ~mean.between(2, 20)]
    judged = written(counted.withColumns({"base_failed": base, "failures": sum((r.cast("int") for r in rules), F.lit(0))}), "host-rules")

    failed = (F.col("base_failed") | (F.col("failures") > 0)).cast("long")
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(failed).alias("bad"))
    prior = beta_prior(hosts).first()
    rates = hosts.select("host", ((F.col("bad") + prior.strength * prior.mean) / (F.col("n") + prior.strength)).alias("host_rate"))
    forgiven = (F.col("failures") == 0) | ((F.col("failures") == 1) & (F.col("host_rate") <= suspect_rate))
    return judged.join(rates, "host").select(
        "row.*", *COUNTS, "base_failed", "failures", "host_rate",
        (~F.col("base_failed") & (F.col("host_rate") <= blocked_rate) & forgiven).alias("kept"),
    )


def beta_prior(hosts: DataFrame) -> DataFrame:
    """One row: mean failure rate over hosts, and how many documents the prior weighs.

    The variance between hosts is what remains of the rates' weighted variance
    after the share that chance alone gives hosts of their sizes.
    """
    totals = hosts.agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("hosts"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n_squares"),
    )
    mean = F.col("bad") / F.col("n")
    chance = mean * (1 - mean)
    spread = F.col("squares") - F.col("n") * mean * mean
    between = (spread - (F.col("hosts") - 1) * chance) / F.greatest(F.col("n") - F.col("n_squares") / F.col("n"), F.lit(1.0))
    strength = F.when(between > 0, F.least(F.greatest(chance / between - 1, F.lit(1.0)), F.lit(1e6))).otherwise(1e6)
    return totals.select(F.coalesce(mean, F.lit(0.0)).alias("mean"), F.coalesce(strength, F.lit(1.0)).alias("strength"))
