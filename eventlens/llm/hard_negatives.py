"""Hard negatives for contrastive training, found by ranges of single coordinates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import written
from eventlens.session import ship_code

#: Scores below this are exact in double precision.
EXACT = 2.0**53

#: Rows of a length bucket, anchors verified at a time, coordinates that an anchor looks at.
BUCKET, BLOCK, FOCUS = 8192, 128, 3

#: Share of the rows that is searched first, to learn what a result must score at least.
FIRST_LOOK = 16

FOUND = "request long, other_id long, score long"


@dataclass
class Requests:
    """What to look for: ``count`` best scores from ``low`` to ``high``, for the anchor of each request."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray  # of each request, ascending: its place in the three arrays above
    low: np.ndarray
    high: np.ndarray
    count: int
    same_label: bool


class LengthBucket:
    """Vectors of similar length with one sorted list per coordinate, made when an anchor first asks for it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # equal scores are then met by ascending id
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        lengths = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.shortest, self.longest = lengths.min(), lengths.max()
        self.unit = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """The coordinate's values in ascending order and each vector's place among them."""
        if coordinate not in self.lists:
            values = self.unit[:, coordinate]
            order = np.argsort(values)
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order), dtype=np.uint32)
            self.lists[coordinate] = values[order], place
        return self.lists[coordinate]

    def candidates(self, unit: np.ndarray, length: float, low: float) -> np.ndarray | None:
        """Which vectors may score ``low`` or more with an anchor, by its largest coordinates (None: no vector).

        The score fixes the widest angle between the two.  An angle between
        vectors is at least the difference of their angles to any axis, which
        leaves a range of values for each coordinate.
        """
        reach = length * (self.longest if low > 0 else self.shortest)
        cosine = low / reach if reach > 0 else (1.0 if low > 0 else -1.0)
        if reach == 0 and low > 0 or cosine > 1 + 1e-9:
            return None
        feasible = np.ones(len(self.ids), bool)
        if cosine <= -1 or self.shortest == 0:
            return feasible
        widest = np.arccos(min(cosine, 1.0))
        for coordinate in np.argpartition(-np.abs(unit), min(FOCUS, len(unit)) - 1)[:FOCUS]:
            angle = np.arccos(np.clip(unit[coordinate], -1, 1))
            values, place = self.sorted_list(int(coordinate))
            begin = np.searchsorted(values, np.cos(min(np.pi, angle + widest)) - 1e-7, "left")
            end = np.searchsorted(values, np.cos(max(0.0, angle - widest)) + 1e-7, "right")
            if end - begin < len(values):
                feasible &= place - np.uint32(begin) < np.uint32(end - begin)  # places before ``begin`` wrap around
        return feasible


class Best:
    """The best results of every request so far; a full list raises what its request must score."""

    def __init__(self, requests: Requests):
        shape = len(requests.anchor), requests.count
        self.scores, self.ids = np.full(shape, -np.inf), np.zeros(shape, np.int64)
        self.low, self.high = requests.low.astype(float), requests.high.astype(float)

    def add(self, request: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer results whose ids ascend."""
        fits = np.flatnonzero((scores >= self.low[request]) & (scores <= self.high[request]))
        if not len(fits):
            return
        count = self.scores.shape[1]
        if len(fits) > count:
            offered = scores[fits]
            last = np.partition(offered, -count)[-count]
            above = fits[offered > last]
            fits = np.concatenate([above, fits[offered == last][:count - len(above)]])
        scores = np.concatenate([self.scores[request], scores[fits]])
        ids = np.concatenate([self.ids[request], ids[fits]])
        top = np.lexsort((ids, -scores))[:count]
        self.scores[request], self.ids[request] = scores[top], ids[top]
        self.low[request] = max(self.low[request], self.scores[request, -1])


def length_buckets(batches: Iterator[pd.DataFrame], width: int) -> Iterator[LengthBucket]:
    """Cut batches into runs of vectors that differ in length by a tenth at most, or in any case by size."""
    for batch in batches:
        vectors = np.zeros((len(batch), width))
        for row, vector in enumerate(batch["vector"]):
            vectors[row, :len(vector)] = vector
        ids, labels = batch["id"].to_numpy(np.int64), batch["label"].to_numpy()
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        order = np.argsort(-lengths, kind="stable")
        begin = 0
        while begin < len(order):
            longest = lengths[order[begin]]
            end = int(np.searchsorted(-lengths[order], -0.9 * longest, "right")) if longest else len(order)
            part = order[begin:min(max(end, begin + 1), begin + BUCKET)]
            yield LengthBucket(ids[part], labels[part], vectors[part])
            begin += len(part)


def search_bucket(bucket: LengthBucket, requests: Requests, best: Best, first: np.ndarray) -> None:
    """Verify the candidates of every anchor; ``first`` has where each anchor's requests begin."""
    lengths = np.sqrt(np.einsum("ij,ij->i", requests.vectors, requests.vectors))
    exact = np.float32 if lengths.max(initial=0) * bucket.longest < 2**24 else np.float64
    others = bucket.vectors.astype(exact)
    for begin in range(0, len(requests.ids), BLOCK):
        wanted, masks = [], []
        for anchor in range(begin, min(begin + BLOCK, len(requests.ids))):
            mine = slice(first[anchor], first[anchor + 1])
            if mine.start == mine.stop:
                continue
            length = lengths[anchor]
            mask = bucket.candidates(requests.vectors[anchor] / max(length, 1e-300), length, best.low[mine].min())
            if mask is None:
                continue
            mask &= (bucket.labels == requests.labels[anchor]) == requests.same_label
            mask &= bucket.ids != requests.ids[anchor]
            wanted.append(anchor)
            masks.append(mask)
        if not wanted:
            continue
        columns = np.flatnonzero(np.logical_or.reduce(masks))
        scores = requests.vectors[wanted].astype(exact) @ others[columns].T
        for anchor, mask, row in zip(wanted, masks, scores):
            mine = range(first[anchor], first[anchor + 1])
            hits = np.flatnonzero(mask[columns] & (row >= best.low[mine.start:mine.stop].min()))
            if len(hits):
                ids, found = bucket.ids[columns[hits]], row[hits].astype(float)
                for request in mine:
                    best.add(request, ids, found)


def search(vectors: DataFrame, requests: Requests) -> DataFrame:
    """Up to ``count`` results of every request: ``request``, ``other_id``, ``score``, ``rank``."""
    shared = vectors.sparkSession.sparkContext.broadcast(vars(requests))  # its size is bounded by the caller

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = Requests(**shared.value)
        best = Best(asked)
        first = np.searchsorted(asked.anchor, np.arange(len(asked.ids) + 1))
        for bucket in length_buckets(batches, asked.vectors.shape[1]):
            search_bucket(bucket, asked, best, first)
        request, place = np.nonzero(best.scores > -np.inf)
        for begin in range(0, len(request), 100_000):
            at = request[begin:begin + 100_000], place[begin:begin + 100_000]
            yield pd.DataFrame({"request": at[0], "other_id": best.ids[at], "score": best.scores[at].astype(np.int64)})

    order = Window.partitionBy("request").orderBy(F.desc("score"), "other_id")
    return vectors.mapInPandas(look, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= requests.count)


def search_twice(vectors: DataFrame, requests: Requests) -> DataFrame:
    """``search``, after a look at some of the rows has shown what the results of all rows score at least."""
    some = search(vectors.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0), requests)
    last = some.where(F.col("rank") == requests.count).select("request", "score").toPandas()  # a row per request at most
    low = requests.low.astype(float)
    low[last["request"]] = np.maximum(low[last["request"]], last["score"])
    return search(vectors, replace(requests, low=low))


def mine_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90),
                   scale: int = 256, at_once: int = 20_000) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a band.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a
    condition on them.  Components become ``floor(scale * x)``, so scores
    (inner products) are exact integers.  Equal scores count by ascending id.
    Positives are the best rows of the anchor's label; a negative scores
    between ``band`` percent of the positive.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.

    Rows are dealt by length.  Each task cuts them into buckets of similar
    length and compares an anchor only with the rows whose coordinates allow
    the score that its worst result has so far.  Anchors are taken
    ``at_once``, which bounds what is sent to the tasks.

    Rows with a null id, label or vector, a component that is null or not
    finite, or a squared length of 2^53 or more after scaling take no part.
    Shorter vectors count as filled up with zeros.  Rows that share an id are
    compared each, but not with one another.  Empty table: no rows.
    """
    ship_code()
    spark = rows.sparkSession
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < EXACT))
    usable = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding",
                         F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    usable = usable.dropna(subset=["id", "label", "embedding"]).where(F.coalesce(finite, F.lit(False))).select(
        "id", "label", "is_anchor", vector.alias("vector"))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = usable.withColumn("squared", squared).where(F.col("squared") < EXACT)
    size = usable.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width"), F.count_if("is_anchor").alias("anchors")).first()
    tasks = max(spark.sparkContext.defaultParallelism, size["rows"] // 200_000)
    vectors = written(usable.repartitionByRange(tasks, F.desc("squared"), "id").sortWithinPartitions(F.desc("squared")), "vectors")

    rounds = -(-size["anchors"] // at_once)
    turn = F.pmod(F.xxhash64("id", F.lit("turn")), F.lit(max(rounds, 1)))
    done = [_mine(vectors, vectors.where("is_anchor").where(turn == number), size["width"], positives, negatives, band)
            for number in range(max(rounds, 1))]
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def _mine(vectors: DataFrame, anchors: DataFrame, width: int | None, positives: int, negatives: int, band: tuple[int, int]) -> DataFrame:
    spark = vectors.sparkSession
    chosen = anchors.select("id", "label", "vector").toPandas().sort_values(["id", "label"], kind="stable")
    matrix = np.zeros((len(chosen), max(width or 1, 1)))
    for row, values in enumerate(chosen["vector"]):
        matrix[row, :len(values)] = values
    ids, labels, every = chosen["id"].to_numpy(np.int64), chosen["label"].to_numpy(np.int64), np.arange(len(chosen))
    asked = Requests(ids, labels, matrix, every, np.full(len(every), -np.inf), np.full(len(every), np.inf), positives, True)
    near = search_twice(vectors, asked).toPandas().sort_values(["request", "rank"])  # ``positives`` rows per anchor at most

    score = near["score"].to_numpy(np.int64)
    bounds = {"low": -(-band[0] * score // 100), "high": band[1] * score // 100}
    found = search_twice(vectors, Requests(ids, labels, matrix, near["request"].to_numpy(), **bounds, count=negatives, same_label=False))
    pairs = pd.DataFrame({"request": np.arange(len(near)), "anchor_id": ids[near["request"]], "positive_id": near["other_id"].to_numpy(),
                          "positive_score": score})
    named = spark.createDataFrame(pairs, "request long, anchor_id long, positive_id long, positive_score long")
    joined = written(found.join(named, "request"), "negatives")
    return joined.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                         F.col("score").alias("negative_score"))
