"""Toxicity of documents from a bidirectional gated recurrent network over all overlapping windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import in_blocks
from eventlens.llm.labelled import fold_of, labelled_sample
from eventlens.llm.line_crf import adam, logit
from eventlens.llm.winnowing import words_of
from eventlens.session import ship_code

WORD_BUCKETS, GRAM_BUCKETS = 1 << 17, 1 << 17
#: Lengths of the character runs that a word is known by, its two borders included.
GRAMS = (3, 5)
#: Words per window, and words from one window's start to the next.
WINDOW, STRIDE = 16, 8
INPUTS, HIDDEN = 2 + 2 * len(GRAMS), 8


def gram_buckets(words: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the run of characters at each position, 0 where it leaves its word; where each word begins."""
    text = np.frombuffer(b" " + b"  ".join(words) + b" " * size, np.uint8).astype(np.uint32)
    widths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    n = int(widths.sum())
    mixed = np.zeros(n, np.uint32)
    for i in range(size):
        mixed = (mixed ^ text[i:i + n]) * np.uint32(0x01000193)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x9E3779B1)
    ends = np.cumsum(widths)
    inside = np.arange(n) + size <= np.repeat(ends, widths)
    return np.where(inside, mixed % np.uint32(GRAM_BUCKETS - 1) + 1, 0), ends - widths


def word_buckets(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) % WORD_BUCKETS for w in words), np.int64, len(words))


class Evidence:
    """How much more often toxic documents hold a word, or a trigram of characters, than others."""

    def __init__(self, words: np.ndarray, *grams: np.ndarray):
        self.words, self.grams = words, grams
        for table in grams:
            table[0] = 0  # no run of characters

    @classmethod
    def count(cls, texts: list[str], labels: np.ndarray) -> Evidence:
        tables = []
        for buckets, of in ((WORD_BUCKETS, word_buckets), *((GRAM_BUCKETS, lambda w, n=n: gram_buckets(w, n)[0]) for n in GRAMS)):
            seen = np.zeros((2, buckets), np.float32)
            for text, label in zip(texts, labels, strict=True):
                if words := list(set(words_of(text))):
                    seen[label, np.unique(of(words))] += 1
            rate = seen / np.maximum(1, np.bincount(labels, minlength=2))[:, None]
            # Difference of the two rates in standard deviations: small for whatever is rare.
            spread = np.sqrt((seen.sum(0) + 4) / max(1, len(labels))) * np.sqrt(2 / max(1, len(labels)))
            tables.append(np.clip((rate[1] - rate[0]) / (2 * spread) / 4, -3, 3).astype(np.float32))
        return cls(*tables)


class WordInputs:
    """Network inputs of each word seen, computed once; row 0 stands for no word."""

    def __init__(self, evidence: Evidence, remembered: int = 500_000):
        self.evidence, self.remembered = evidence, remembered
        self.clear()

    def clear(self) -> None:
        self.number: dict[bytes, int] = {}
        self.table = np.zeros((1024, INPUTS), np.float32)

    def numbers(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        if len(self.number) > self.remembered:
            self.clear()
        known = self.number
        if new := [w for w in set().union(*texts) if w not in known]:
            first = len(known) + 1
            known.update(zip(new, range(first, first + len(new))))
            rows = np.ones((len(new), INPUTS), np.float32)
            rows[:, 0] = self.evidence.words[word_buckets(new)]
            for i, (size, table) in enumerate(zip(GRAMS, self.evidence.grams, strict=True)):
                grams, starts = gram_buckets(new, size)
                weights = table[grams]
                rows[:, 2 * i + 1] = np.maximum.reduceat(weights, starts)
                rows[:, 2 * i + 2] = np.add.reduceat(weights, starts) / np.maximum(1, np.add.reduceat(grams > 0, starts))
            if first + len(new) > len(self.table):
                self.table = np.vstack([self.table, np.zeros((len(self.table) + len(new), INPUTS), np.float32)])
            self.table[first:first + len(new)] = rows
        return [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in texts]


def windows_of(numbers: np.ndarray) -> np.ndarray:
    """All windows of a text's words, each sharing half its words with the next; one at least."""
    count = max(1, -(-(len(numbers) - WINDOW) // STRIDE) + 1)
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int64)
    padded[:len(numbers)] = numbers
    return padded[np.arange(count)[:, None] * STRIDE + np.arange(WINDOW)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_gru(inputs: np.ndarray, w: np.ndarray, u: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (steps, rows, hidden) for inputs (steps, rows, inputs); ``keep`` collects what learning needs."""
    h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states = np.empty((*inputs.shape[:2], HIDDEN), np.float32)
    for t, x in enumerate(inputs):
        gates = x @ w
        zr = sigmoid(gates[:, :2 * HIDDEN] + h @ u[:, :2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        c = np.tanh(gates[:, 2 * HIDDEN:] + (r * h) @ u[:, 2 * HIDDEN:])
        if keep is not None:
            keep.append((x, h, z, r, c))
        h = h + z * (c - h)
        states[t] = h
    return states


def gru_gradient(kept: list, upstream: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Back-propagation through time."""
    dw, du = np.zeros_like(w), np.zeros_like(u)
    dh = np.zeros_like(upstream[0])
    for (x, h, z, r, c), up in zip(reversed(kept), upstream[::-1], strict=True):
        dh = dh + up
        dc = dh * z * (1 - c * c)
        drh = dc @ u[:, 2 * HIDDEN:].T
        gates = np.hstack([dh * (c - h) * z * (1 - z), drh * h * r * (1 - r), dc])
        dw += x.T @ gates
        du[:, :2 * HIDDEN] += h.T @ gates[:, :2 * HIDDEN]
        du[:, 2 * HIDDEN:] += (r * h).T @ dc
        dh = dh * (1 - z) + drh * r + gates[:, :2 * HIDDEN] @ u[:, :2 * HIDDEN].T
    return dw, du


@dataclass
class WindowGru:
    """Two recurrent passes, attention over their states, one output; then the step from windows to a document."""

    evidence: Evidence
    parameters: list[np.ndarray] = field(default_factory=list)
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self):
        random = np.random.default_rng(7)
        shapes = [(INPUTS, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN)] * 2 + [(2 * HIDDEN,), (2 * HIDDEN,), (1,)]
        self.parameters = [random.normal(0, 0.3, s).astype(np.float32) for s in shapes]

    def windows(self, inputs: np.ndarray, labels: np.ndarray | None = None):
        """Output per window of inputs (steps, rows, inputs); with labels, the gradient of their likelihood."""
        w1, u1, w2, u2, attention, out, bias = self.parameters
        kept: tuple[list | None, list | None] = ([], []) if labels is not None else (None, None)
        states = np.concatenate([run_gru(inputs, w1, u1, kept[0]), run_gru(inputs[::-1], w2, u2, kept[1])[::-1]], 2)
        weight = np.exp(states @ attention) * inputs[:, :, -1] + 1e-9
        weight /= weight.sum(0)
        pooled = (states * weight[:, :, None]).sum(0)
        result = pooled @ out + bias
        if labels is None:
            return result
        miss = ((labels - sigmoid(result)) / len(labels)).astype(np.float32)
        dpooled = miss[:, None] * out
        dlogits = weight * ((states * dpooled).sum(2) - (pooled * dpooled).sum(1))
        dstates = weight[:, :, None] * dpooled + dlogits[:, :, None] * attention
        dw1, du1 = gru_gradient(kept[0], dstates[:, :, :HIDDEN], w1, u1)
        dw2, du2 = gru_gradient(kept[1], dstates[::-1, :, HIDDEN:], w2, u2)
        return [dw1, du1, dw2, du2, np.tensordot(dlogits, states, ((0, 1), (0, 1))), miss @ pooled, miss.sum(keepdims=True)]

    def most_toxic(self, texts: list[str], inputs: WordInputs) -> np.ndarray:
        """Greatest output over all windows of each text."""
        result = []
        for block in in_blocks((len(t or "") for t in texts), 1_000_000):
            numbers = inputs.numbers([words_of(t) for t in texts[block]])
            windows = [windows_of(n) for n in numbers]
            firsts = np.cumsum([0, *map(len, windows[:-1])])
            rows = np.concatenate(windows)
            outputs = np.concatenate([self.windows(inputs.table[rows[i:i + 8192].T]) for i in range(0, len(rows), 8192)])
            result.append(np.maximum.reduceat(outputs, firsts))
        return np.concatenate(result) if result else np.zeros(0)

    def score(self, texts: list[str], inputs: WordInputs) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self.most_toxic(texts, inputs).astype(float) - self.shift))


def fit(texts: list[str], labels: np.ndarray, share: float, steps: int = 400) -> WindowGru:
    """Count evidence on one half of the texts, learn the network on the other.

    Of each text of the second half the window with the most evidence is
    learned with the text's label, and any other window of a clean text as clean.
    ``share`` is the share of toxic documents among all labelled ones.
    """
    half = np.arange(len(texts)) % 2 == 0
    if min(np.bincount(labels[half], minlength=2).min(), np.bincount(labels[~half], minlength=2).min()) == 0:
        model = WindowGru(Evidence.count([], np.zeros(0, int)))
        model.slope, model.shift = 0.0, float(logit(np.array(share)))
        return model
    model = WindowGru(Evidence.count([t for t, h in zip(texts, half) if h], labels[half]))
    inputs, rows, truth = WordInputs(model.evidence), [], []
    second = [t for t, h in zip(texts, half) if not h]
    for text, label in zip(second, labels[~half], strict=True):
        windows = windows_of(inputs.numbers([words_of(text)])[0])
        strongest = inputs.table[windows, :-1].max(2).sum(1).argmax()
        chosen = [strongest] if label else [strongest, (strongest * 7 + 3) % len(windows)]
        rows.append(windows[chosen])
        truth += [label] * len(chosen)
    rows, truth = np.concatenate(rows), np.array(truth)
    random = np.random.default_rng(5)

    def gradient(_):
        batch = random.integers(0, len(rows), 512)
        return model.windows(inputs.table[rows[batch].T], truth[batch])

    adam(model.parameters, gradient, steps, 0.01)
    outputs = model.most_toxic(second, inputs).astype(float)
    line, own = np.array([1.0, 0.0]), labels[~half]

    def calibration(_):
        miss = own - 1 / (1 + np.exp(-line[0] * outputs - line[1]))
        return [np.array([(miss * outputs).mean() - 1e-3 * line[0], miss.mean()])]

    adam([line], calibration, 1500, 0.02)
    model.slope, model.shift = float(line[0]), float(line[1] + logit(np.array(share)) - logit(np.array(own.mean())))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None, folds: int = 3,
                   held_out: int = 1, sample: int = 4000, sample_chars: int = 20_000) -> DataFrame:
    """Add ``held_out`` and ``score`` (0 to 1, higher: more toxic) to every document.

    The network learns from ``labels.toxic`` of at most ``sample`` documents of at
    most ``sample_chars`` characters, none of them of the part ``held_out`` of
    ``folds`` parts.  Of every document all windows are scored; the most toxic
    one decides.

    Null or empty text: one window without words.  Null ``doc_id``: scored, not
    held out.  Repeated rows: scored alike.  No labels, or only one kind: all
    documents get the same score.  ``columns`` (default: all) are carried along;
    those with a result's name are replaced.
    """
    ship_code()
    labels = labels.where(fold_of(F.col("doc_id"), folds) != held_out)
    share = labels.agg(F.avg("toxic")).first()[0]
    learned = labelled_sample(docs, labels, "toxic", sample).where(F.length("text") <= sample_chars)
    rows = sorted(learned.collect(), key=lambda r: xxhash.xxh64_intdigest(str(r.doc_id)))  # ``sample`` rows of bounded size
    model = fit([r.text for r in rows], np.array([r.label for r in rows], int), 0.5 if share is None else share)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        inputs = WordInputs(model.evidence)
        for texts in batches:
            yield pd.Series(model.score(texts.tolist(), inputs), dtype=float)

    carried = [c for c in columns or docs.columns if c not in ("held_out", "score")]
    return docs.select(*carried, (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"), score(F.col("text").cast("string")).alias("score"))
