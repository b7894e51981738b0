"""Ranked lexical search over a quadtree of term impacts."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count, repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from eventlens.llm.common import in_blocks, text_or_empty, written
from eventlens.session import ship_code

#: Terms are runs of ASCII letters, digits and all bytes of other characters; A-Z are lower-cased.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

#: Cells of one tree, document ranges looked at together, bytes of item texts searched at a time.
CELLS, TOGETHER, ITEM_BYTES = 1 << 20, 512, 8 << 20

#: Stands for a document without an id while documents are ordered.
NO_ID = (1 << 63) - 1


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class ImpactTree:
    """A compressed quadtree over (term, document) cells; every quadrant knows the greatest impact inside.

    Only occupied quadrants are stored, from single cells up to the root.  Node
    0 stands for an empty quadrant.  ``children[4 * node + 2 * lower + right]``
    is the quadrant of a node with the later half of its terms and documents.
    """

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        self.height = max(int(terms.max(initial=0)), int(documents.max(initial=0)), 1).bit_length()
        code = np.zeros(len(terms), np.int64)
        for bit in range(self.height):
            code |= (terms.astype(np.int64) >> bit & 1) << (2 * bit + 1) | (documents.astype(np.int64) >> bit & 1) << (2 * bit)
        order = np.argsort(code)
        code, greatest = code[order], impacts[order]
        maxima, children, first = [np.zeros(1, np.int64), greatest], [np.zeros(4 * (len(code) + 1), np.int32)], 1
        for _ in range(self.height):
            parent = code >> 2
            begins = np.flatnonzero(np.diff(parent, prepend=-1))
            links = np.zeros(4 * len(begins), np.int32)
            links[4 * np.repeat(np.arange(len(begins)), np.diff(begins, append=len(code))) + (code & 3)] = np.arange(first, first + len(code))
            first += len(code)
            code, greatest = parent[begins], np.maximum.reduceat(greatest, begins)
            children.append(links)
            maxima.append(greatest)
        self.maxima, self.children, self.root = np.concatenate(maxima), np.concatenate(children), first


class Ranking:
    """The best documents of one item so far: highest score first, then least id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def may_enter(self, bounds: np.ndarray, least_ids: np.ndarray) -> np.ndarray:
        if len(self.ids) < self.size:
            return bounds > 0
        return (bounds > self.scores[-1]) | (bounds == self.scores[-1]) & (least_ids < self.ids[-1])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        top = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[top], ids[top]


def rank_documents(tree: ImpactTree, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, ranking: Ranking) -> None:
    """Add the tree's documents (ids ascending) to an item's ranking, best document ranges first.

    The paths of all the item's terms descend together.  At every range, the
    weighted maxima of the terms' quadrants bound the score of any document in
    it; a range that can't enter the ranking is dropped with all below it.
    """
    number = count()
    roots = np.full((1, len(terms)), tree.root, np.int32)
    agenda = [(0, next(number), tree.height, np.zeros(1, np.int64), np.full(1, np.iinfo(np.int64).max), roots)]
    while agenda:
        _, _, height, begins, bounds, nodes = heappop(agenda)
        keep = ranking.may_enter(bounds, ids[begins])
        if not keep.any():
            continue
        begins, nodes = begins[keep], nodes[keep]
        links = nodes * 4 + (terms >> (height - 1) & 1) * 2
        nodes = tree.children[np.concatenate([links, links + 1])]
        begins = np.concatenate([begins, begins + (1 << (height - 1))])
        bounds = tree.maxima[nodes] @ weights
        keep = np.flatnonzero(bounds > 0)
        keep = keep[ranking.may_enter(bounds[keep], ids[begins[keep]])]
        if height == 1:
            ranking.add(bounds[keep], ids[begins[keep]])
            continue
        keep = keep[np.argsort(-bounds[keep], kind="stable")]
        for at in range(0, len(keep), TOGETHER):
            part = keep[at:at + TOGETHER]
            heappush(agenda, (-int(bounds[part[0]]), next(number), height - 1, begins[part], bounds[part], nodes[part]))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: ``id``, ``n`` (all its terms), and ``terms`` of the vocabulary with their ``times``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # the terms of at most ITEM_BYTES of text
    schema = "id long, n long, terms array<int>, times array<int>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, size = shared.value.get, max(len(shared.value), 1)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for block in in_blocks(map(len, texts), 1 << 22):
                part = texts[block]
                words = [terms_of(text) for text in part]
                lengths = np.array([len(w) for w in words], np.int64)
                found = np.fromiter((t for w in words for t in map(known, w, repeat(-1))), np.int64, int(lengths.sum()))
                cells = np.repeat(np.arange(len(part)), lengths) * size + found
                cells, times = np.unique(cells[found >= 0], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(part) + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("id")[block], pa.array(lengths),
                    pa.ListArray.from_arrays(offsets, pa.array(cells % size, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
                ], ["id", "n", "terms", "times"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), text_or_empty().alias("text"))
    return texts.mapInArrow(scan, schema)


def search_documents(docs: DataFrame, items: DataFrame, size: int = 20) -> DataFrame:
    """The ``size`` documents that score highest for each item's text: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``.  Its impact on a
    document, a saturating share of its occurrences by the document's length,
    is a whole number, so scores are exact.  Equal scores count by ascending
    ``doc_id``.  Terms compare in lower case for A-Z only.

    Documents are read once to count the items' terms in them and once, from
    those counts, to rank: each task builds trees over its documents and the
    items' terms, and hands on ``size`` rows per item.  Items are searched in
    parts of a few megabytes of text, which bounds what is sent to the tasks.

    Null or empty text of a document or item: no terms, so no result.  Null
    ``doc_id``: ranked last among equals.  Repeated documents: ranked each.
    Equal rows of ``items`` are one item; two texts of one ``item_id`` are
    ranked apart.  Very long texts count whole.  Empty tables: no rows.
    """
    ship_code()
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where(F.length("text") > 0).distinct()
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES))
    turn = F.pmod(F.xxhash64("text", F.col("item_id").cast("string")), F.lit(parts))
    result = None
    for part in range(parts):
        found = _search(docs, items.where(turn == part).collect(), items.schema["item_id"].dataType.simpleString(), size)
        result = found if result is None else result.unionByName(found)
    return result


def _search(docs: DataFrame, items: list[Row], id_type: str, size: int) -> DataFrame:
    spark = docs.sparkSession
    texts = [terms_of(item["text"]) for item in items]
    vocabulary = {term: number for number, term in enumerate(sorted({t for text in texts for t in text}))}
    counted = written(count_terms(docs, vocabulary), "term-counts")
    totals = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    documents, all_terms = totals["documents"], max(totals["terms"], 1)
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term of the items
        frequency[term] = df
    weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    row_of = np.empty(len(vocabulary), np.int64)
    row_of[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))  # rare terms share quadrants, which stay empty
    queries = []
    for text in texts:
        terms, times = np.unique(np.array([vocabulary[t] for t in text], np.int64), return_counts=True)
        queries.append((row_of[terms], weight[terms] * times))
    shared = spark.sparkContext.broadcast((row_of, queries))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, wanted = shared.value
        rankings = [Ranking(size) for _ in wanted]
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy()
            for block in in_blocks(sizes.tolist(), CELLS):
                part = batch[block]
                if not part.num_rows:
                    continue
                order = np.argsort(part.column("id").to_numpy(), kind="stable")
                ids = part.column("id").to_numpy()[order]
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                document = np.repeat(np.arange(len(order)), sizes[block])
                times = part.column("times").flatten().to_numpy().astype(np.int64)
                if not len(times):
                    continue
                longer = 75 + 25 * part.column("n").to_numpy()[document] * documents // all_terms
                impacts = 1_000_000_000 * times // (1000 * times + 12 * longer)
                grid_rows = rows[part.column("terms").flatten().to_numpy()]
                tree = ImpactTree(grid_rows, place[document], impacts)
                present = np.zeros(len(rows), bool)
                present[grid_rows] = True
                ids = np.pad(ids, (0, (1 << tree.height) - len(ids)), constant_values=NO_ID)
                for (terms, weights), ranking in zip(wanted, rankings):
                    useful = present[terms] & (weights > 0)
                    rank_documents(tree, ids, terms[useful], weights[useful], ranking)
        numbers = np.repeat(np.arange(len(rankings)), [len(r.ids) for r in rankings])
        if len(numbers):
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), *(pa.array(np.concatenate([getattr(r, name) for r in rankings])) for name in ("ids", "scores"))],
                ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = counted.mapInArrow(rank, "item long, doc_id long, score long").withColumn("rank", F.row_number().over(order))
    names = spark.createDataFrame([(n, item["item_id"]) for n, item in enumerate(items)], f"item long, item_id {id_type}")
    named = ranked.where(F.col("rank") <= size).join(names, "item")
    return named.select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
