"""Encode and decode texts with merge-type SentencePiece vocabularies."""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise, repeat
from math import inf
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlens.llm.common import in_blocks, text_or_empty
from eventlens.llm.tokens import LETTERS
from eventlens.session import ship_code

SPACE = "▁"

#: Characters that are encoded, checked and decoded at a time.
BLOCK = 1 << 20

#: A vocabulary that leaves this as it is, but for the signs of spaces, has no rules to rewrite texts.
PROBE = "  ＡÀ ﬁ\t x "


class MergeEncoder:
    """Ids of a text by merging adjacent symbols, best-scored pair first.

    A text starts as single characters.  An agenda holds every adjacent pair
    whose union is a piece of the vocabulary, ordered by the piece's score and
    then from left to right; the first pair is merged and its new neighbours
    join the agenda until it is empty.  Characters outside the vocabulary
    become their UTF-8 bytes.

    Where no piece joins a word to a space, a line end or a punctuation mark
    behind it, a text is cut there, and each distinct word is merged once and
    then remembered.

    The sentencepiece library encodes every new word as well.  Where it gives
    other ids, they are used and the word is noted in ``differing``.
    """

    def __init__(self, model: bytes, remembered: int = 8_000_000, short: int = 40):
        self.library = SentencePieceProcessor(model_proto=model)
        if self.library.normalize(PROBE) != (SPACE + PROBE).replace(" ", SPACE):
            raise ValueError("the vocabulary rewrites texts before it encodes them")
        numbers = list(range(self.library.get_piece_size()))
        pieces, scores = self.library.id_to_piece(numbers), self.library.get_score(numbers)
        plain = [i for i in numbers if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
                                            or self.library.is_unused(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.cost = {pieces[i]: -scores[i] for i in plain if len(pieces[i]) > 1}
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in numbers if self.library.is_byte(i)}
        self.remembered, self.short, self.held = remembered, short, 0
        self.words: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self.cut = re.compile(self._places_to_cut())

    def _places_to_cut(self) -> str:
        """A pattern for stretches of text that no piece of the vocabulary reaches across."""
        joined = {pair for piece in self.cost for pair in pairwise(piece)}
        if any(right == SPACE != left for left, right in joined):
            return "(?s:.+)"
        if any("\n" in pair for pair in joined):
            return f"{SPACE}+[^{SPACE}]*"
        behind_letters = {right for left, right in joined if re.match(f"[{LETTERS}]", left)}
        marks = "".join(re.escape(c) for c in string.punctuation if c not in behind_letters)
        inside = f"[^{SPACE}\n{marks}]*"
        more = f"(?:(?<![{LETTERS}])[{marks}]{inside})*" if marks else ""
        return f"(?:{SPACE}+|[^{SPACE}]){inside}{more}"

    def _merge_word(self, parts: list[str]) -> None:
        """Merge few symbols: their agenda is short enough to be searched from end to end."""
        cost = self.cost.get
        agenda = list(map(cost, map(add, parts, parts[1:]), repeat(inf)))
        while agenda and (best := min(agenda)) < inf:
            at = agenda.index(best)
            parts[at] += parts.pop(at + 1)
            del agenda[at]
            if at:
                agenda[at - 1] = cost(parts[at - 1] + parts[at], inf)
            if at < len(agenda):
                agenda[at] = cost(parts[at] + parts[at + 1], inf)

    def _merge_long(self, parts: list[str]) -> None:
        """Merge any number of symbols, with the agenda in a heap; merged symbols stay behind as empty ones."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        agenda: list[tuple[float, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                cost = self.cost.get(parts[left] + parts[right])
                if cost is not None:
                    heappush(agenda, (cost, left, right, len(parts[left]) + len(parts[right])))

        for left in range(len(parts) - 1):
            propose(left, left + 1)
        while agenda:
            _, left, right, size = heappop(agenda)
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != size:
                continue  # one of the two has been merged since
            parts[left] += parts[right]
            parts[right] = ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])

    def merge(self, text: str) -> list[int]:
        """Ids of one stretch of text."""
        parts = list(text)
        if len(parts) <= self.short:
            self._merge_word(parts)
        else:
            self._merge_long(parts)
        ids: list[int] = []
        for part in filter(None, parts):
            known = self.ids.get(part)
            if known is not None:
                ids.append(known)
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in part.encode())
            else:
                ids.append(self.library.unk_id())
        return ids

    def _learn(self, words: list[str]) -> None:
        # The library puts a space before every text; a line end keeps it apart from words that have none.
        checked = self.library.encode([w[1:] if w.startswith(SPACE) else "\n" + w for w in words], num_threads=1)
        for word, right in zip(words, checked, strict=True):
            if word == SPACE:
                right = self.merge(word)  # no text, which the library encodes as nothing
            elif not word.startswith(SPACE):
                right = right[2:]
            if self.merge(word) != right:
                self.differing.add(word)
            self.words[word] = array("i", right).tobytes()
            self.held += len(word)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Each text's ids as 32-bit integers, and whether the library agreed with all of its words."""
        if self.held > self.remembered:
            self.words.clear()
            self.held = 0
        split = [self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        self._learn(list({word for words in split for word in words if word not in self.words}))
        agreed = [not self.differing or self.differing.isdisjoint(words) for words in split]
        return [b"".join([self.words[word] for word in words]) for words in split], agreed


def encode_pieces(docs: DataFrame, model: bytes, columns: list[str] | None = None, decode: bool = True) -> DataFrame:
    """Texts as vocabulary ids: ``columns`` (default: all), ``ids``, ``decoded`` and ``agreed``.

    Every text's ids end with the vocabulary's end id.  ``agreed`` tells whether
    the sentencepiece library gives the same ids for all words of the text; if
    not, the library's are used.  ``decoded`` is the text that the library makes
    of the ids (null with ``decode=False``).

    Null or empty text: only the end id, decoded as an empty text.  Repeated
    rows: encoded each.  Very long texts: encoded whole, in memory that grows
    with the longest text.  Empty table: no rows.  Columns of the input named
    ``ids``, ``decoded`` or ``agreed`` are replaced.
    """
    ship_code()
    results = {"ids": "array<int>", "decoded": "string", "agreed": "boolean"}
    kept = [F.col(f"`{c}`") for c in (columns if columns is not None else docs.columns) if c not in results]
    rows = docs.select(F.struct(*kept).alias("kept") if kept else F.lit(None).cast("string").alias("kept"), text_or_empty().alias("text"))
    kept_type = rows.schema["kept"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = MergeEncoder(model)
        library = encoder.library
        end = array("i", [library.eos_id()]).tobytes()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for block in in_blocks(map(len, texts), BLOCK):
                part = texts[block]
                if not part:
                    continue
                found, agreed = encoder.encode(part)
                own = [ids + end for ids in found]
                sizes = np.array([0, *map(len, own)]).cumsum() // 4
                decoded = library.decode([np.frombuffer(ids, np.int32).tolist() for ids in own], num_threads=1) if decode else [None] * len(part)
                ids = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.frombuffer(b"".join(own), np.int32)))
                columns = [batch.column("kept")[block], ids, pa.array(decoded, pa.string()), pa.array(agreed)]
                yield pa.RecordBatch.from_arrays(columns, ["kept", *results])

    schema = ", ".join([f"kept {kept_type}", *(f"{name} {kind}" for name, kind in results.items())])
    encoded = rows.mapInArrow(encode, schema)
    return encoded.select("kept.*", *results) if kept else encoded.select(*results)


def load_model(path: str) -> bytes:
    """The vocabulary file, read where the job starts and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()
