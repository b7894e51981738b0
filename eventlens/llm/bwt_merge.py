"""Repeated byte strings across documents, found by merging Burrows-Wheeler transforms.

A string counts as repeated if it also starts earlier: in a document with a
smaller id, or before in the same document.  Texts are first cut into pieces at
places that depend on nearby bytes alone, so equal strings always fall into
pieces with the same key.  Pieces that are equal throughout need no comparison;
pieces with the same key but different bytes, such as the edges of a passage
that many documents share, meet in one task, where the transforms of their
shards are merged.  A key with more different pieces than a block holds gives way
to narrower ones, which take in more of the bytes that equal strings share, until
its pieces lie in blocks of many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import in_blocks, text_or_empty, written
from eventlens.session import ship_code

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Bytes per hash that decides where pieces are cut; bytes that one round of merging sorts by; bytes of pieces
#: merged at once (so few that a 16-bit number names each symbol, unless one key has more).
GRAM, STEP, BLOCK = 32, 10, 60_000
#: Different pieces of one key that fill a block; into how many parts a key that has more is narrowed at a time.
FULL, PARTS = 400, 4
PIECES, SPLIT = "id long, key long, content long, first int, count int", "key long, id long, first int, count int, repeated boolean, nth int"
#: The same for pieces that carry their bytes and the place of their gram.
OWN = ", piece binary, gram int"


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes at each place."""
    hashes, width = text.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        hashes = hashes[:-width] * MULTIPLIER + hashes[width:]
        hashes ^= hashes >> np.uint64(31)
        width *= 2
    hashes *= MULTIPLIER
    return hashes ^ hashes >> np.uint64(29)


def cut_pieces(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose ``length``-byte strings share the place of their least gram hash: key, first start, count."""
    count = len(text) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = gram_hashes(text)
    least, width, window = hashes, 1, length - GRAM + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
    # A piece ends where its gram is left behind, even if the same gram follows (texts that repeat themselves).
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (least[:-1] == hashes[:count - 1])]))
    return least[first].view(np.int64), first, np.diff(np.append(first, count))


def gram_places(pieces: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Where in each piece the gram that gave its key first stands."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    owner = np.repeat(np.arange(len(pieces)), sizes)
    hashes = gram_hashes(np.frombuffer(b"".join(pieces), np.uint8)).view(np.int64)
    hits = np.flatnonzero(hashes == keys[owner[:len(hashes)]])
    return hits[np.unique(owner[hits], return_index=True)[1]] - (np.cumsum(sizes) - sizes)


def narrower(piece: bytes, gram: int, length: int, width: int) -> Iterator[tuple[int, int, int, int]]:
    """Parts of a piece with keys of their own: key, content, first start and count.

    Strings with the gram at about the same place (``width`` places are one
    part) share all bytes but a few at their ends; these bytes are the key.
    """
    count = len(piece) - length + 1
    for part in range((gram - count + 1) // width, gram // width + 1):
        near, far = part * width, part * width + width - 1  # from a string's start to the gram
        first, last = max(gram - far, 0), min(gram - near, count - 1)
        shared = part.to_bytes(4, "little") + piece[gram - near:gram - far + length]
        key, content = (int.from_bytes(hashlib.blake2b(b, digest_size=8).digest(), "little", signed=True) for b in (shared, piece[first:last + length]))
        yield key, content, first, last - first + 1


def suffix_order(shard: np.ndarray, length: int) -> np.ndarray:
    """Starts of a shard's suffixes in order of their first ``length`` bytes; the text is a ring."""
    ring = np.concatenate([shard, np.resize(shard, length)])
    return np.argsort(np.ndarray(len(shard), f"S{length}", ring, strides=(1,)), kind="stable")


def symbols(shards: list[np.ndarray]) -> list[np.ndarray]:
    """For each start the rank of the STEP bytes before it, among those of all shards."""
    half = STEP // 2
    codes = np.zeros(sum(map(len, shards)), np.uint64)
    for i in range(half):
        codes = codes << np.uint64(8) | np.concatenate([np.roll(s, -i) for s in shards])
    cuts = np.cumsum([len(s) for s in shards])[:-1]
    ranks = np.split(np.unique(codes, return_inverse=True)[1].astype(np.uint64), cuts)
    codes = np.concatenate([np.roll(r, STEP) << np.uint64(32) | np.roll(r, half) for r in ranks])
    distinct, ranks = np.unique(codes, return_inverse=True)
    return np.split(ranks.astype(np.uint16 if len(distinct) <= 1 << 16 else np.uint32), cuts)


def merge(one: np.ndarray, two: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge two transforms by refining their interleave, STEP bytes a round.

    A transform holds, in order of the suffixes, the symbol before each.
    Returns for each place of the merged order its row (rows of ``two`` follow
    those of ``one``) and the number of its interval: suffixes in one interval
    have a common prefix of ``length`` bytes.  No suffix is compared: a round
    deals the places out by the symbols before them, which puts the suffixes
    that are one symbol longer in order.
    """
    before = np.concatenate([one, two])
    count = np.arange(len(before), dtype=np.int32)
    rows, interval = count, np.zeros(len(before), np.int32)
    for _ in range(length // STEP):
        symbol = before[rows]
        order = np.argsort(symbol, kind="stable")
        symbol, interval = symbol[order], interval[order]
        second = rows[order] >= len(one)
        passed = np.cumsum(second, dtype=np.int32)
        rows = np.where(second, len(one) - 1 + passed, count - passed)
        new = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        interval = np.concatenate([count[:1], np.cumsum(new, dtype=np.int32)])
    return rows, interval


def repeated_starts(pieces: list[bytes], doc_ids: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every ``length``-byte string of the pieces that also starts earlier in one of them."""
    shards, owners, offsets = [], [], []
    for half in (range(0, len(pieces), 2), range(1, len(pieces), 2)):
        sizes = np.array([len(pieces[i]) + 1 for i in half], np.int64)
        shards.append(np.frombuffer(b"".join(pieces[i] + b"\0" for i in half), np.uint8))
        owners.append(np.repeat(np.array(half, np.int64), sizes))
        offsets.append(np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes))
    orders = [suffix_order(s, length) for s in shards]
    rows, interval = merge(*(symbol[order] for symbol, order in zip(symbols(shards), orders)), length)
    place = np.concatenate([orders[0], orders[1] + len(shards[0])])[rows]
    owner, offset = np.concatenate(owners)[place], np.concatenate(offsets)[place]
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    whole = (offset + length <= sizes[owner]) & (np.bincount(interval)[interval] > 1)
    owner, offset, interval = owner[whole], offset[whole], interval[whole]
    doc_id, start = doc_ids[owner], firsts[owner] + offset
    order = np.lexsort((start, doc_id, interval))
    doc_id, start, interval = doc_id[order], start[order], interval[order]
    again = np.flatnonzero(interval[1:] == interval[:-1]) + 1
    return doc_id[again], start[again]


def runs(doc_id: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """Neighbouring starts of a document as one row: id, first, count."""
    if not len(start):
        return pd.DataFrame({"id": doc_id, "first": start, "count": start})
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    new = np.flatnonzero(np.concatenate([[True], (doc_id[1:] != doc_id[:-1]) | (start[1:] > start[:-1] + 1)]))
    last = np.append(new[1:], len(start)) - 1
    return pd.DataFrame({"id": doc_id[new], "first": start[new], "count": start[last] - start[new] + 1})


def split_equal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces sorted by key, content, document and start: mark all but the first of equal ones as repeated.

    The first of each content is kept for comparison if its key has other
    contents too; ``nth`` counts the contents of a key from 0.  Only one row is
    carried from batch to batch.  Further columns are kept.
    """
    pending = None
    for batch in batches:
        columns = [*batch.columns.drop("content"), "repeated", "nth"]
        if pending is not None:
            batch = pd.concat([pending, batch], ignore_index=True)
        key, content = batch["key"].to_numpy(), batch["content"].to_numpy()
        other_key = np.concatenate([[True], key[1:] != key[:-1]])
        fresh = other_key | np.concatenate([[True], content[1:] != content[:-1]])
        heads = np.flatnonzero(fresh)
        key_starts = np.flatnonzero(other_key[heads])
        key_number = np.cumsum(other_key[heads]) - 1
        nth = np.arange(len(heads)) - key_starts[key_number]
        if pending is not None:
            nth[key_number == 0] += pending["nth"].iloc[0]
        same = key[heads[1:]] == key[heads[:-1]]
        paired = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        if pending is not None and pending["paired"].iloc[0]:
            paired[0] = True
        # The head of the last content waits: the next batch may bring its copies or its key's other contents.
        out = batch.assign(repeated=~fresh, nth=nth[np.cumsum(fresh) - 1])
        chosen = ~fresh
        chosen[heads[:-1][paired[:-1]]] = True
        # Of copies with the very same place (a repeated row) none is later than the other.
        place = batch[["id", "first"]].to_numpy()
        twice = np.concatenate([[False], (place[1:] == place[:-1]).all(1)]) & ~fresh
        head_of = heads[np.cumsum(fresh) - 1]
        twice |= (place == place[head_of]).all(1) & ~fresh
        yield out.loc[chosen & ~twice, columns]
        pending = batch.iloc[heads[-1:]].assign(paired=paired[-1], nth=nth[-1])
    if pending is not None and pending["paired"].iloc[0]:
        yield pending.assign(repeated=False)[columns]


def order_id(text: Column) -> Column:
    """The document's id; rows without one come first and are told apart by their text."""
    return F.coalesce(F.col("doc_id").cast("long"), -1 - F.shiftrightunsigned(F.xxhash64(text), 1))


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``id`` and ``spans`` (first and end byte, in order, apart) of documents with repeated strings."""
    ship_code()
    if length % STEP or length <= GRAM:
        raise ValueError(f"length must be a multiple of {STEP} over {GRAM}")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting, size = [], 0
            for doc, text in zip(batch["id"], batch["text"]):
                raw = text.encode("utf-8", "replace")
                key, first, count = cut_pieces(np.frombuffer(raw, np.uint8), length)
                content = [hashlib.blake2b(raw[a:a + n + length - 1], digest_size=8).digest() for a, n in zip(first.tolist(), count.tolist())]
                waiting.append((np.full(len(key), doc), key, np.frombuffer(b"".join(content), np.int64), first, count))
                size += len(key)
                if size > 50_000:
                    yield pd.DataFrame(dict(zip(("id", "key", "content", "first", "count"), map(np.concatenate, zip(*waiting)))))
                    waiting, size = [], 0
            if size:
                yield pd.DataFrame(dict(zip(("id", "key", "content", "first", "count"), map(np.concatenate, zip(*waiting)))))

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, own in zip(batch["id"], batch["text"], batch["own"]):
                raw = text.encode("utf-8", "replace")
                rows += [(p["key"], doc, p["first"], raw[p["first"]:p["first"] + p["count"] + length - 1]) for p in own]
                if len(rows) > 10_000:
                    yield pd.DataFrame(rows, columns=["key", "id", "first", "piece"])
                    rows = []
            yield pd.DataFrame(rows, columns=["key", "id", "first", "piece"])

    def narrowed(width: int):
        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                grams = batch["gram"] if "gram" in batch else gram_places(batch["piece"].tolist(), batch["key"].to_numpy())
                rows = [
                    (doc, key, content, first + at, count, piece[at:at + count + length - 1], gram - at)
                    for doc, first, piece, gram in zip(batch["id"], batch["first"], batch["piece"], grams)
                    for key, content, at, count in narrower(piece, int(gram), length, width)
                ]
                yield pd.DataFrame(rows, columns=["id", "key", "content", "first", "count", "piece", "gram"])
        return cut

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            last = waiting["key"] == waiting["key"].iloc[-1]  # may go on in the next batch
            yield found(waiting[~last])
            waiting = waiting[last]
        if waiting is not None:
            yield found(waiting)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        """Compare blocks of whole keys."""
        sizes = rows["piece"].str.len().groupby(rows["key"], sort=False).agg(["sum", "size"])
        ends = np.cumsum(sizes["size"].to_numpy())
        results, begin = [runs(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
        for block in in_blocks(sizes["sum"], BLOCK):
            if len(ends[block]):
                own = rows.iloc[begin:ends[block][-1]]
                begin = ends[block][-1]
                results.append(runs(*repeated_starts(own["piece"].tolist(), own["id"].to_numpy(), own["first"].to_numpy(), length)))
        return pd.concat(results, ignore_index=True)

    texts = docs.select(order_id(text_or_empty()).alias("id"), text_or_empty().alias("text"))

    def settled(cut: DataFrame, own: str = "") -> tuple[DataFrame, DataFrame, DataFrame]:
        """Places of repeated pieces, pieces left to compare, and keys with more of these than a block holds."""
        split = cut.repartition("key").sortWithinPartitions("key", "content", "id", "first").mapInPandas(split_equal, SPLIT + own)
        split = written(split, "repeated-pieces")
        left = split.where("not repeated")
        return split.where("repeated").select("id", "first", "count"), left, written(left.where(F.col("nth") == FULL).select("key"), "full-keys")

    def sliced(some: DataFrame) -> DataFrame:
        own = some.groupBy("id").agg(F.collect_list(F.struct("key", "first", "count")).alias("own"))
        return texts.join(own, "id").dropDuplicates(["id"]).mapInPandas(slices, "key long, id long, first int, piece binary")

    starts, left, full = settled(texts.mapInPandas(pieces, PIECES))
    blocks, large = sliced(left.join(full, "key", "left_anti")), sliced(left.join(full, "key", "left_semi"))
    width = length - GRAM + 1
    while width > 1 and not full.isEmpty():  # at a width of 1 a key is a whole string
        width = -(-width // PARTS)
        more, left, full = settled(large.mapInPandas(narrowed(width), PIECES + OWN), OWN)
        starts = starts.unionByName(more)
        blocks = blocks.unionByName(left.join(full, "key", "left_anti").select("key", "id", "first", "piece"))
        large = left.join(full, "key", "left_semi")
    starts = starts.unionByName(blocks.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "id long, first int, count int"))
    return written(starts.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("first", (F.col("first") + F.col("count") + length - 1).alias("end")))).alias("spans"),
    ), "repeated-spans")


def joined_spans(spans: list | None) -> list[tuple[int, int]]:
    """Sorted spans with those that touch made one."""
    out: list[tuple[int, int]] = []
    for span in () if spans is None else spans:
        if out and span["first"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span["end"]))
        else:
            out.append((span["first"], span["end"]))
    return out


def remove_repeats(docs: DataFrame, columns: list[str] | None = None, length: int = 100) -> DataFrame:
    """Documents with ``kept`` (bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte that lies in a repeated string of ``length`` bytes is removed;
    the first place of a string stays.  Strings are judged on the given texts.

    Null or empty text: nothing to remove.  Null ``doc_id``: before all others.
    Repeated rows are one document: each gets its result, neither repeats the
    other.  Empty table: no rows.  ``columns`` (default: all) are carried along;
    those with a result's name are replaced.
    """
    spans = repeated_spans(docs, length)
    results = ("kept", "n_bytes", "n_removed", "n_spans")
    carried = [c for c in columns or docs.columns if c not in results]

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans_of in batches:
            rows = []
            for text, found in zip(texts, spans_of):
                raw, gone, end, parts = text.encode("utf-8", "replace"), joined_spans(found), 0, []
                for first, last in gone:
                    parts.append(raw[end:first])
                    end = last
                kept = b"".join([*parts, raw[end:]])
                rows.append((kept, len(raw), len(raw) - len(kept), len(gone)))
            yield pd.DataFrame(rows, columns=list(results))

    rows = docs.select(order_id(text_or_empty()).alias("_id"), F.struct(*carried).alias("_row"), text_or_empty().alias("_text"))
    joined = rows.join(spans.withColumnRenamed("id", "_id"), "_id", "left")
    return joined.select("_row", remove("_text", "spans").alias("_result")).select("_row.*", "_result.*")
