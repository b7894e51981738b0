"""Near duplicates by weighted Jaccard similarity of word shingles, found with BagMinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import in_blocks, text_or_empty, written
from eventlens.llm.components import components
from eventlens.llm.winnowing import WordHashes, gram_hashes
from eventlens.session import ship_code

#: Signature: bands of components that must all agree.  A pair at similarity 0.8 shares no band with probability 3e-5.
BANDS, ROWS = 26, 5
SIZE = BANDS * ROWS
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Offsets that give each draw of a process its own random value.
STEPS = np.arange(1 << 16, dtype=np.uint64) * GOLDEN


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, hashes: WordHashes, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``words`` words, and how often each occurs; fewer words are one run."""
    values = hashes.array((text or "").encode("utf-8", "replace").split())
    return np.unique(gram_hashes(values, min(words, max(1, len(values)))), return_counts=True)


def processes(documents: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """The Poisson processes of all shingles: document, seed, first level, number of levels, shingle's weight.

    A weight w covers the levels 0 to w - 1.  Levels are grouped as 0, 1, 2-3,
    4-7 and so on, and each group has one process for all its levels, so a
    heavy shingle takes about log2(w) of them.
    """
    owner = np.repeat(np.arange(len(documents)), [len(h) for h, _ in documents])
    seed = np.concatenate([h for h, _ in documents])
    weight = np.concatenate([w for _, w in documents])
    parts = [(owner, seed, np.zeros(len(seed), np.int64), np.ones(len(seed), np.int64), weight)]
    level = 1
    while (heavy := weight > level).any():
        owner, seed, weight = owner[heavy], seed[heavy], weight[heavy]
        parts.append((owner, mix(seed + np.uint64(level)), np.full(len(seed), level), np.full(len(seed), level), weight))
        level *= 2
    return tuple(np.concatenate(column) for column in zip(*parts))


def signatures(documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """BagMinHash signatures (documents, SIZE): components agree with probability equal to weighted Jaccard.

    Each process sends points over time to random levels and components; a
    component keeps the earliest point on a level below the weight.  Points
    after the time by which a document's components are almost surely filled
    are never made; if one is still empty, the document is done again to a
    later time.  Documents must not be empty.
    """
    owner, seed, first, levels, weight = processes(documents)
    totals = np.array([w.sum() for _, w in documents], float)
    earliest = np.full(len(documents) * SIZE, np.inf)
    horizon = (np.log(SIZE) + 6) / totals
    while True:
        missing = np.isinf(earliest.reshape(-1, SIZE)).any(1)
        if not missing.any():
            return earliest.reshape(-1, SIZE)
        live = np.flatnonzero(missing[owner])
        time, step = np.zeros(len(live)), 0
        while len(live):
            step += 1
            random = mix(seed[live] + STEPS[2 * step % len(STEPS)])
            time = time - np.log(1 - (random >> np.uint64(11)) * 2.0**-53) / (SIZE * levels[live])
            soon = time < horizon[owner[live]]
            live, time = live[soon], time[soon]
            random = mix(seed[live] + STEPS[(2 * step + 1) % len(STEPS)])
            component = (random % np.uint64(SIZE)).astype(np.int64)
            level = first[live] + ((random >> np.uint64(20)) % levels[live].astype(np.uint64)).astype(np.int64)
            counts = level < weight[live]
            np.minimum.at(earliest, (owner[live] * SIZE + component)[counts], time[counts])
        horizon = horizon * 3


def band_values(signature: np.ndarray) -> np.ndarray:
    """One 64-bit value per document and band."""
    bits = signature.view(np.uint64).reshape(-1, BANDS, ROWS)
    value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    for i in range(ROWS):
        value = mix(value * GOLDEN + bits[:, :, i])
    return value.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets of shingles."""
    _, at, bt = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at], b[1][bt]).sum()
    return shared / max(1, a[1].sum() + b[1].sum() - shared)


def digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def band_table(docs: DataFrame) -> DataFrame:
    """``id``, ``digest`` and ``bands`` of each document; a document without words has no bands."""

    @F.pandas_udf("array<long>")
    def bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            found: list = []
            for block in in_blocks(map(len, texts), 1_000_000):
                own = [shingles(t, hashes) for t in texts.iloc[block]]
                full = [s for s in own if len(s[0])]
                values = iter(band_values(signatures(full))) if full else iter(())
                found += [next(values) if len(s[0]) else np.zeros(0, np.int64) for s in own]
            yield pd.Series(found, dtype=object)

    text = text_or_empty()
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), digest(text).alias("digest"), bands(text).alias("bands"))


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Of pairs (a, b) of digests whose texts are at least ``threshold`` similar, the classes that these link."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, last, right = WordHashes(), None, None
        for batch in batches:
            keep = []
            for text, b, other in zip(batch["a_text"], batch["b"], batch["b_text"]):
                if b != last:
                    last, right = b, shingles(other, hashes)
                keep.append(similarity(shingles(text, hashes), right) >= threshold)
            yield batch.loc[keep, ["a_root", "b_root"]]

    left = texts.select(F.col("digest").alias("a"), F.col("text").alias("a_text"))
    right = texts.select(F.col("digest").alias("b"), F.col("text").alias("b_text"))
    return pairs.join(left, "a").join(right, "b").select("a_root", "b", "b_root", "a_text", "b_text").mapInPandas(check, "a_root binary, b_root binary").distinct()


def shingle_rows(texts: DataFrame) -> DataFrame:
    """``key``, ``shingle`` and ``weight`` for every distinct shingle of the ``texts`` (key, text)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for block in in_blocks(map(len, batch["text"]), 1_000_000):
                own = [shingles(t, hashes) for t in batch["text"].iloc[block]]
                yield pd.DataFrame({
                    "key": np.repeat(batch["key"].iloc[block].to_numpy(), [len(h) for h, _ in own]),
                    "shingle": np.concatenate([h for h, _ in own]).view(np.int64),
                    "weight": np.concatenate([w for _, w in own]),
                })

    return texts.mapInPandas(cut, "key long, shingle long, weight long")


def candidates(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, a_root, b, b_root) of different classes among which are all links of the ``texts`` (digest, root, text).

    Every text's shingles are put in one order, those of the fewest texts first.
    The first shingle that two linked texts share then stands near the front
    of both: what follows it, and itself, must hold their whole overlap.  So
    edited copies of one text, whose own edits come first, are not compared
    with each other unless enough of them is left.
    """
    named = texts.withColumn("key", F.xxhash64("digest"))
    rows = written(shingle_rows(named.select("key", "text")), "shingles")
    spread = rows.groupBy("shingle").agg(
        F.min("key").alias("key"), F.max("key").alias("other"), F.count("*").alias("texts"), F.sum("weight").alias("weight"))
    alone = spread.where("key = other").groupBy("key").agg(F.sum("weight").alias("alone"))
    sizes = rows.groupBy("key").agg(F.sum("weight").alias("total")).join(alone, "key", "left").select(
        "key", "total", F.coalesce("alone", F.lit(0)).alias("alone"))
    enough = threshold * F.col("total") - 1e-6
    shared = rows.join(sizes.where(F.col("total") - F.col("alone") >= enough), "key").join(
        spread.where("key != other").select("shingle", "texts"), "shingle")
    before = Window.partitionBy("key").orderBy("texts", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("total") - F.col("alone") - F.coalesce(F.sum("weight").over(before), F.lit(0))
    front = shared.select("key", "shingle", "total", rest.alias("rest")).where(F.col("rest") >= enough)
    front = written(front.join(named.select("key", "digest", "root"), "key"), "first-shingles")

    share = threshold / (1 + threshold)  # of both totals, which the overlap of linked texts reaches
    a, b = (front.select("shingle", *(F.col(c).alias(f"{side}_{c}") for c in ("key", "digest", "root", "total", "rest"))) for side in "ab")
    near = (F.col("a_root") != F.col("b_root")) & (F.least("a_rest", "b_rest") >= share * (F.col("a_total") + F.col("b_total")) - 1e-6)
    # For at least one of the two, the rest is that share of twice its own total.
    far = F.col("b_rest") < 2 * share * F.col("b_total") - 1e-6
    pairs = a.where(F.col("a_rest") >= 2 * share * F.col("a_total") - 1e-6).join(b, "shingle").where(near & (far | (F.col("a_key") < F.col("b_key"))))
    return pairs.select(F.col("a_digest").alias("a"), "a_root", F.col("b_digest").alias("b"), "b_root").distinct()


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``class_id`` (least id of its class) and ``class_size`` for every document.

    Two texts are linked if the multisets of their runs of five words have a
    weighted Jaccard similarity of at least ``threshold``; classes are the
    connected components.  Equal texts are one node from the start.  In every
    bucket of texts that share a band, all are compared with one leader, and
    again with other leaders while that links many texts of different classes.
    Texts that still share a bucket with another class are then compared if
    their rarest shingles allow a link (``candidates``).  So a large group of
    copies takes a few comparisons per text, and no link is lost for want of
    the right leader.

    Null text: as empty.  Texts without words: linked to equal ones only.  Null ``doc_id``: kept; a class of such rows alone has a null id.
    Repeated rows: equal texts.  Empty table: no rows.
    """
    ship_code()
    table = written(band_table(docs), "bag-minhash")
    distinct = table.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    nodes = written(distinct, "distinct-texts")
    buckets = nodes.select("digest", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("digest").alias("low"), F.max("digest").alias("high"), F.count("*").alias("size")).where("low != high").select("bucket", "size")
    members = written(buckets.join(shared, "bucket"), "buckets")
    wanted = members.select("digest").distinct().join(nodes.select("digest", "id"), "digest")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), text_or_empty().alias("text")).withColumn("digest", digest(F.col("text")))
    texts = written(keyed.join(wanted, ["digest", "id"]).dropDuplicates(["digest"]).select("digest", "text"), "texts")

    def joined(found: DataFrame) -> DataFrame:
        """The class of every text after the ``found`` links made some classes one."""
        moved = components(found.select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))).toDF("root", "new_root")
        return written(roots.join(moved, "root", "left").select("digest", F.coalesce("new_root", "root").alias("root")), "roots")

    company = F.sum("size").over(Window.partitionBy("digest"))  # greatest for the text that the others come from
    placed = written(members.select("bucket", "digest", F.col("digest").alias("root"), company.alias("company")), "placed")
    roots, turn = placed.select("digest", "root").distinct(), 0
    count = roots.count()
    while True:
        order = F.struct(F.xxhash64("digest", F.lit(turn)) if turn else -F.col("company"), "digest", "root")
        leaders = placed.groupBy("bucket").agg(F.min(order).alias("leader"), F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        pairs = placed.join(leaders, "bucket").where(F.col("root") != F.col("leader.root")).select(
            F.col("digest").alias("a"), F.col("root").alias("a_root"), F.col("leader.digest").alias("b"), F.col("leader.root").alias("b_root"))
        found = written(verified(pairs.distinct(), texts, threshold), "near-links")
        links = found.count()
        if links:
            roots, turn = joined(found), turn + 1
            # A bucket of one class stays so, and needs no further look.
            mixed = placed.join(leaders.select("bucket"), "bucket", "left_semi")
            placed = written(mixed.drop("root").join(roots, "digest").select("bucket", "digest", "root", "company"), "placed")
        if links * 50 <= count:  # leaders have little left to find
            break

    # Texts that still share buckets with other classes.
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bucket")
    pairs = candidates(texts.join(placed.join(mixed, "bucket").select("digest", "root").distinct(), "digest"), threshold)
    found = written(verified(pairs, texts, threshold), "near-links")
    if not found.isEmpty():
        roots = joined(found)

    classes = nodes.join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    sizes = classes.groupBy("root").agg(F.min(F.when(F.col("id") > -(1 << 63), F.col("id"))).alias("class_id"), F.sum("copies").alias("class_size"))
    named = classes.select("digest", "root").join(sizes, "root").select("digest", "class_id", "class_size")
    own = F.when(F.col("id") > -(1 << 63), F.col("id")).alias("doc_id")
    return table.select("id", "digest").join(named, "digest").select(own, "class_id", "class_size")
