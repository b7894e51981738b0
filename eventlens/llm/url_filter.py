"""Judge web addresses by host rules and by a weighted vocabulary of unwanted terms."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_code

#: One hit of these rejects an address.
STRICT_TERMS = (
    "porn", "porno", "pornhub", "xxx", "xnxx", "xvideos", "hentai", "camgirl", "camgirls", "escorts",
    "milf", "bdsm", "warez", "keygen", "viagra", "cialis",
)
#: Innocent alone; several different ones together reject an address.
SOFT_TERMS = (
    "sex", "sexy", "adult", "nude", "naked", "erotic", "fetish", "dating", "casino", "poker", "betting",
    "slots", "jackpot", "torrent", "crack", "serial", "pills", "pharmacy", "loan", "loans", "replica",
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule ``host/path`` that covers the address, or null.

    A rule covers its host with all subdomains, and every path that starts
    with the rule's path.  ``rules`` is a short hand-kept list: it becomes part
    of the plan.
    """
    covering = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rule_path = rule.partition("/")
        same_site = (host == rule_host) | host.endswith("." + rule_host)
        covering.append(F.when(same_site & path.startswith(slash + rule_path), F.lit(rule)))
    return F.coalesce(*covering, F.lit(None).cast("string"))


def term_hits(automaton: ahocorasick.Automaton, url: str) -> tuple[set[str], set[str]]:
    """Distinct strict and soft terms that stand in ``url`` as whole words."""
    hits: tuple[set[str], set[str]] = (set(), set())
    for last, (term, soft) in automaton.iter(url):
        first = last - len(term) + 1
        if (first == 0 or not url[first - 1].isalnum()) and not url[last + 1:last + 2].isalnum():
            hits[soft].add(term)
    return hits


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url: str = "url",
               strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
               soft_limit: int = 2) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits`` and ``soft_hits``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest one that
    covers an address decides.  Any other address is blocked if its text holds
    one strict term or ``soft_limit`` different soft terms, each between
    characters that are neither letters nor digits.  An address that is null,
    empty or without ``://`` has an empty host and path, no rule, and is judged
    by its terms alone (null: allowed).  Repeated rows are judged alike.
    Columns of ``pages`` with one of the six names are replaced.
    """
    ship_code()
    vocabulary = {**dict.fromkeys(soft, True), **dict.fromkeys(strict, False)}

    @F.pandas_udf("strict_hits array<string>, soft_hits array<string>")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, is_soft in vocabulary.items():
            automaton.add_word(term, (term, is_soft))
        automaton.make_automaton()
        for urls in batches:
            found = [term_hits(automaton, u) if u and vocabulary else ((), ()) for u in urls]
            yield pd.DataFrame({"strict_hits": [sorted(a) for a, _ in found], "soft_hits": [sorted(b) for _, b in found]})

    address = F.coalesce(F.col(url), F.lit(""))
    host, path = split_url(F.col(url))
    lowered = F.translate(address, string.ascii_uppercase, string.ascii_lowercase)
    out = pages.withColumns({"_host": host, "_path": path, "_hits": hits(lowered)})
    out = out.withColumn("_rule", longest_rule(F.col("_host"), F.col("_path"), rules))
    verdict = F.when((F.size("_hits.strict_hits") > 0) | (F.size("_hits.soft_hits") >= soft_limit), "block").otherwise("allow")
    for rule, decision in rules.items():
        verdict = F.when(F.col("_rule") == rule, decision).otherwise(verdict)
    return out.withColumns({
        "host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule"), "verdict": verdict,
        "strict_hits": F.col("_hits.strict_hits"), "soft_hits": F.col("_hits.soft_hits"),
    }).drop("_host", "_path", "_hits", "_rule")
