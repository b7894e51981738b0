"""Find benchmark passages in documents with winnowed word fingerprints."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import written
from eventlens.session import ship_code

#: Letters a-z, digits and all non-ASCII characters make up words; A-Z count as a-z.
WORD_BYTES = bytes(
    c + 32 if chr(c) in string.ascii_uppercase and c < 128 else c if c >= 128 or chr(c) in string.digits + string.ascii_lowercase else 32
    for c in range(256)
)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CHUNK = 1 << 15


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WordHashes(dict):
    """64-bit hash of each word seen, computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def array(self, words: list[bytes]) -> np.ndarray:
        if len(self) > 500_000:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Mixed hash of every run of k words."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros_like(words[:n])
    for i in range(k):
        total = total * MULTIPLIER + words[i:i + n]
    total ^= total >> np.uint64(32)
    total *= MULTIPLIER
    return total ^ (total >> np.uint64(29))


def fingerprints(words: np.ndarray, window: int, k: int) -> np.ndarray:
    """For every run of ``window`` words the least hash of its k-grams: equal runs have equal ones."""
    grams = gram_hashes(words, k)
    n = len(words) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    least = grams[:n].copy()
    for i in range(1, window - k + 1):
        np.minimum(least, grams[i:i + n], out=least)
    return least


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each run of ``window`` words of each item (an item of fewer words is one run): item_id, size, words."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, text in zip(batch["item_id"], batch["text"]):
                words = words_of(text)
                size = min(window, len(words))
                runs = sorted({b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}) if size else []
                if runs:
                    yield pd.DataFrame({"item_id": [item_id] * len(runs), "size": size, "words": [r.decode() for r in runs]})

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return items.mapInPandas(cut, "item_id string, size int, words string")


def bitmap(windows: DataFrame, window: int, k: int, bits: int) -> np.ndarray:
    """A packed bit set of fixed size that holds the windows' fingerprints and whole hashes."""

    def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for size, run in zip(batch["size"], batch["words"]):
                words = hashes.array(run.encode().split())
                found += [gram_hashes(words, size), fingerprints(words, window, k)]
            if not found:
                continue
            at = np.unique(np.concatenate(found) % np.uint64(bits)).astype(np.int64)
            yield pd.DataFrame({"chunk": at // CHUNK, "bit": at % CHUNK})

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        chunk = np.zeros(CHUNK, np.uint8)
        chunk[group["bit"]] = 1
        return pd.DataFrame({"chunk": group["chunk"][:1], "packed": [np.packbits(chunk).tobytes()]})

    packed = windows.mapInPandas(positions, "chunk long, bit int").distinct().groupBy("chunk").applyInPandas(pack, "chunk long, packed binary")
    out = np.zeros((bits // CHUNK, CHUNK // 8), np.uint8)
    for row in packed.toLocalIterator():  # bits / 8 bytes at most, whatever the benchmark's size
        out[row.chunk] = np.frombuffer(row.packed, np.uint8)
    return out.ravel()


def covered(starts: list[np.ndarray], sizes: list[int], n: int) -> list[tuple[int, int]]:
    """Maximal runs of words that lie in any of the given windows."""
    edges = np.zeros(n + 1, np.int64)
    for at, size in zip(starts, sizes, strict=True):
        np.add.at(edges, at, 1)
        np.add.at(edges, at + size, -1)
    inside = np.concatenate([[0], (np.cumsum(edges[:-1]) > 0).astype(np.int8), [0]])
    turns = np.flatnonzero(np.diff(inside))
    return list(zip(turns[::2].tolist(), turns[1::2].tolist()))


def passage_hits(passages: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """For each distinct passage the number of its words in benchmark runs, and the items these belong to."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for passage in batch["passage"]:
                words = passage.split(" ")
                runs = [(i, size) for size in sizes for i in range(len(words) - size + 1)]
                yield pd.DataFrame({
                    "passage": [passage] * len(runs), "start": [i for i, _ in runs], "size": [size for _, size in runs],
                    "words": [" ".join(words[i:i + size]) for i, size in runs],
                })

    owners = windows.groupBy("words").agg(F.collect_set("item_id").alias("owners"))
    runs = passages.mapInPandas(cut, "passage string, start int, size int, words string").join(owners, "words")
    found = runs.groupBy("passage").agg(
        F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("runs"),
        F.array_distinct(F.flatten(F.collect_set("owners"))).alias("items"),
    )
    # Runs in order of their start: each adds the words beyond the furthest end so far.
    count = F.aggregate(
        "runs", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda done, run: F.struct(
            (done["hit"] + F.greatest(F.lit(0), run["end"] - F.greatest(done["end"], run["start"]))).alias("hit"),
            F.greatest(done["end"], run["end"]).alias("end"),
        ),
    )
    return found.select("passage", count["hit"].alias("hit"), "items")


def find_passages(docs: DataFrame, benchmark: DataFrame, columns: list[str] | None = None, window: int = 10,
                  k: int = 5, bits: int = 1 << 25) -> DataFrame:
    """Documents with ``n_words``, ``n_hit`` and ``item_ids`` (sorted), beside ``columns`` (default: all).

    A word is hit if it lies in a run of ``window`` words that also stands in a
    benchmark item; an item with fewer words counts as one run.  Documents are
    winnowed: of each run only the least k-gram hash is looked up, first in a
    bit set of fixed size.  Runs that pass are extended to whole shared
    passages, and each distinct passage is joined once with the items' own
    words, so neither a passage that many documents share nor a chance hit of
    the bit set costs or changes anything.

    Null or empty text: no words.  Null items and items without words: never
    found.  Repeated rows: judged each.  Columns with one of the three names
    are replaced.
    """
    ship_code()
    windows = written(item_windows(benchmark, window), "benchmark-windows")
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())  # at most ``window`` values
    known = docs.sparkSession.sparkContext.broadcast(bitmap(windows, window, k, bits))

    def has(hashes: np.ndarray) -> np.ndarray:
        at = hashes % np.uint64(bits)
        byte = known.value[(at >> np.uint64(3)).astype(np.int64)]
        return (byte >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1

    def starts(values: np.ndarray, size: int) -> np.ndarray:
        if size < window:
            return np.flatnonzero(has(gram_hashes(values, size)))
        at = np.flatnonzero(has(fingerprints(values, window, k)))
        runs = values[np.arange(size)[:, None] + at]
        return at[has(gram_hashes(runs, size)[0])]

    @F.pandas_udf("n_words long, passages array<string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            counts, passages = [], []
            for text in texts:
                words = words_of(text)
                values = hashes.array(words)
                found = [starts(values, size) for size in sizes]
                spans = covered(found, sizes, len(words)) if any(map(len, found)) else []
                counts.append(len(words))
                passages.append([b" ".join(words[a:b]).decode() for a, b in spans])
            yield pd.DataFrame({"n_words": counts, "passages": passages})

    carried = [c for c in columns or docs.columns if c not in ("n_words", "n_hit", "item_ids")]
    scanned = written(docs.select(
        F.monotonically_increasing_id().alias("key"), F.struct(*carried).alias("row"), scan(F.col("text").cast("string")).alias("scan"),
    ), "winnowed")
    spans = scanned.select("key", F.explode("scan.passages").alias("passage"))
    hits = written(passage_hits(spans.select("passage").distinct(), windows, sizes), "passage-hits")
    per_document = spans.join(hits, "passage").groupBy("key").agg(
        F.sum("hit").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"),
    )
    return scanned.join(per_document, "key", "left").select(
        "row.*", F.col("scan.n_words").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
