"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.labelled import fold_of, labelled_sample
from eventlens.session import ship_code

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:?"
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in STOPS)
#: Own features of a line; the same of the line before and the line after are appended.
OWN = 10


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """One row of features and one length per line with a word; an empty text is one empty line."""
    rows, sizes, seen = [], [], set()
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        letters = size - n + 1
        rows.append((
            min(n, 50) / 50,
            (size - len(line.translate(None, MARKS))) / letters,
            (size - len(line.translate(None, UPPER))) / letters,
            (size - len(line.translate(None, DIGITS))) / letters,
            (size - len(line.translate(None, STOPS))) / n,
            1 - len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n,
            min(letters / n, 30) / 10,
            float(line in seen),
            float(line[-1:] in b".!?"),
        ))
        sizes.append(size)
        seen.add(line)
    own = np.array(rows or [(0.0,) * OWN], np.float32)
    edge = np.zeros((1, OWN), np.float32)
    around = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.ones((len(own), 1), np.float32)])
    return around, np.array(sizes or [1], np.float32)


def marginals(scores: np.ndarray, lengths: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded chains.

    ``scores`` is (chains, lines, 2), ``links[a, b]`` the score of label b after
    label a.  Returns each line's label probabilities and the expected number
    of each pair of neighbouring labels per chain.
    """
    chains, steps, _ = scores.shape
    weight = np.exp(scores - scores.max(2, keepdims=True))
    link = np.exp(links)
    inside = np.arange(steps) < lengths[:, None]
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    for t in range(steps):
        a = weight[:, t] * (forward[:, t - 1] @ link if t else 1)
        forward[:, t] = a / a.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        b = (weight[:, t + 1] * backward[:, t + 1]) @ link.T
        backward[:, t] = np.where(inside[:, t + 1, None], b / b.sum(1, keepdims=True), 1)
    both = forward * backward
    pairs = forward[:, :-1, :, None] * link * (weight[:, 1:] * backward[:, 1:])[:, :, None, :]
    pairs = pairs / np.maximum(pairs.sum((2, 3), keepdims=True), 1e-30) * inside[:, 1:, None, None]
    return both / both.sum(2, keepdims=True), pairs.sum(1)


@dataclass
class LineCrf:
    """Weights of line features and label pairs, and the step from good lines to a good document."""

    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def good_share(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted probability of a good line, by document; chains of like length run together."""
        out = np.empty(len(texts))
        order = sorted(range(len(texts)), key=lambda i: len(texts[i][1]))
        begin = 0
        while begin < len(order):
            end = begin + 1
            while end < len(order) and (end - begin + 1) * len(texts[order[end]][1]) <= 100_000 and end - begin < 1024:
                end += 1
            own = [texts[i] for i in order[begin:end]]
            lengths = np.array([len(size) for _, size in own])
            features, sizes = padded(own, lengths.max())
            good = marginals(features @ self.weights, lengths, self.links)[0][:, :, 1]
            out[order[begin:end]] = (good * sizes).sum(1) / sizes.sum(1)
            begin = end
        return out

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * logit(self.good_share(texts)) - self.shift))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def padded(texts: list[tuple[np.ndarray, np.ndarray]], steps: int) -> tuple[np.ndarray, np.ndarray]:
    features = np.zeros((len(texts), steps, 3 * OWN + 1), np.float32)
    sizes = np.zeros((len(texts), steps), np.float32)
    for i, (own, size) in enumerate(texts):
        features[i, :len(size)], sizes[i, :len(size)] = own, size
    return features, sizes


def adam(parameters: list[np.ndarray], gradient, steps: int, rate: float) -> None:
    """Follow ``gradient`` (of what is to grow) in place."""
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        for p, m, v, g in zip(parameters, first, second, gradient(step), strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, share: float = 0.5, steps: int = 150) -> LineCrf:
    """Maximum likelihood with each line labelled as its document; each document counts alike.

    ``share`` is the share of good documents among all labelled ones; the
    sample's own share is corrected to it.
    """
    model = LineCrf(np.zeros((3 * OWN + 1, 2), np.float32), np.zeros((2, 2), np.float32))
    if len(set(labels.tolist())) < 2:
        model.slope, model.shift = 0.0, 20.0 * (share - 0.5)
        return model
    lengths = np.array([len(size) for _, size in texts])
    features, sizes = padded(texts, lengths.max())
    inside = (sizes > 0) / lengths[:, None]
    truth = np.eye(2, dtype=np.float32)[labels]

    def gradient(_):
        probable, pairs = marginals(features @ model.weights, lengths, model.links)
        lines = (truth[:, None] - probable) * inside[:, :, None]
        seen = truth[:, :, None] * truth[:, None, :] * (lengths - 1)[:, None, None]
        return (np.tensordot(features, lines, ((0, 1), (0, 1))) / len(texts) - 1e-4 * model.weights,
                ((seen - pairs) / lengths[:, None, None]).mean(0) - 1e-2 * model.links)

    adam([model.weights, model.links], gradient, steps, 0.1)
    evidence = logit(model.good_share(texts))
    line = np.array([1.0, 0.0])

    def calibration(_):
        miss = labels - 1 / (1 + np.exp(-line[0] * evidence - line[1]))
        return [np.array([(miss * evidence).mean() - 1e-3 * line[0], miss.mean()])]

    adam([line], calibration, 1000, 0.02)
    own = labels.mean()
    model.slope, model.shift = float(line[0]), float(line[1] + logit(np.array(share)) - logit(np.array(own)))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None, folds: int = 5,
                  held_out: int = 0, sample: int = 1200, sample_lines: int = 32) -> DataFrame:
    """Add ``held_out`` and ``score`` (0 to 1, higher: better) to every document.

    The model learns from ``labels.quality`` of at most ``sample`` documents,
    none of them of the part ``held_out`` of ``folds`` parts, and of each from a
    run of at most ``sample_lines`` lines.  Every line of every document is scored.

    Null or empty text: scored as one empty line.  Null ``doc_id``: scored, not
    held out.  Repeated rows: scored alike.  No labels, or only one kind: all
    documents get the same score.  ``columns`` (default: all) are carried along;
    those with a result's name are replaced.
    """
    ship_code()
    labels = labels.where(fold_of(F.col("doc_id"), folds) != held_out)
    share = labels.agg(F.avg("quality")).first()[0]

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = []
            for text in batch["text"]:
                rows, sizes = line_features(text)
                begin = len(text or "") % max(1, len(sizes) - sample_lines + 1)
                runs.append((rows[begin:begin + sample_lines].tobytes(), sizes[begin:begin + sample_lines].tobytes()))
            yield pd.DataFrame({"rows": [r for r, _ in runs], "sizes": [s for _, s in runs], "label": batch["label"], "doc_id": batch["doc_id"]})

    learned = labelled_sample(docs, labels, "quality", sample).mapInPandas(features, "rows binary, sizes binary, label int, doc_id long")
    rows = sorted(learned.collect(), key=lambda r: r.doc_id)  # ``sample`` rows of bounded size
    texts = [(np.frombuffer(r.rows, np.float32).reshape(-1, 3 * OWN + 1), np.frombuffer(r.sizes, np.float32)) for r in rows]
    model = fit(texts, np.array([r.label for r in rows], int), 0.5 if share is None else share)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score([line_features(t) for t in texts]), dtype=float)

    carried = [c for c in columns or docs.columns if c not in ("held_out", "score")]
    return docs.select(*carried, (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"), score(F.col("text").cast("string")).alias("score"))
