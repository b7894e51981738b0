"""Token ids of whole texts, with each distinct word encoded once per task."""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers


def load_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Letters whose lower case, composition and byte spelling depend on nothing around them, and plain punctuation.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = re.compile(rf"([{LETTERS}]*)([!-&(-/:-@\[-`{{-~]*)")


class WordEncoder:
    """Encode texts with a tokenizer that drops white space and never joins across it.

    Such a tokenizer gives a text the ids of its space-separated words, one
    after the other, so a bounded memory of words already encoded saves most of
    the work.  A new word of plain letters, perhaps with punctuation behind it,
    is one or two entries for the tokenizer's model, which gets them without
    the steps for general text; any other word takes all steps.  Ids are
    returned as little-endian unsigned 32-bit integers.

    At most about ``remembered`` words are kept, in two halves: when the newer
    half is full, it takes the place of the older one, and words that come again
    move over, so frequent words stay and rare ones go.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 200_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.remembered = remembered
        self.raw = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[bytes, bytes] = {}
        self.older_words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.older_pieces: dict[str, bytes] = {}
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: spell.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def _piece(self, piece: str) -> bytes:
        if not piece:
            return b""
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.older_pieces.get(piece)
            if ids is None:
                tokens = self.model.tokenize(piece if piece.isascii() else piece.translate(self.spelling))
                ids = b"".join([self.raw[t.id] for t in tokens])
            self.pieces[piece] = ids
        return ids

    def _learn(self, word: bytes) -> bytes:
        ids = self.older_words.get(word)
        if ids:
            self.words[word] = ids
            return ids
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text)
        if plain:
            ids = self._piece(plain[1].lower()) + self._piece(plain[2])
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self.words[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if 2 * len(self.words) > self.remembered:
            self.words, self.older_words = {}, self.words
        if 2 * len(self.pieces) > self.remembered:
            self.pieces, self.older_pieces = {}, self.pieces
        known = self.words.get
        return b"".join([known(w) or self._learn(w) for w in (text or "").encode("utf-8", "replace").split()])
