"""Token ids of whole texts, for tokenizers that drop white space.

Such a tokenizer never merges across white space, so a text's ids are the ids
of its words in a row.  Corpora repeat their words, so each Python worker
remembers the ids of words it has met and only asks the tokenizer for new ones.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import regex
import tokenizers

from chirpwork.functions.common import ship_with_tasks

#: Words remembered per worker (about 200 bytes each); the memory starts afresh beyond that.
MEMO_WORDS = 800_000

#: The pieces into which word tokenizers split text: letter runs, single digits, other runs.
PIECES = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


#: The end of the Latin, Greek and Cyrillic letters.
LAST_PLAIN = "\u052f"


class WordIds:
    """Ids of words as little-endian unsigned 32-bit values."""

    def __init__(self, path: str):
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, the same as the tokenizer gives for it whole."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self.words)
        if len(self.words) + len(new) > MEMO_WORDS:
            self.words, self.pieces = {"": b""}, {}
            new = set().union(*split) - {""}
        self._learn(new)
        look = self.words.__getitem__
        return [b"".join(map(look, words)) for words in split]

    def _learn(self, words: set[str]) -> None:
        parts = {}
        for word in words:
            plain = _pieces(word)
            if plain is None:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                self.words[word] = np.asarray(ids, "<u4").tobytes()
            else:
                parts[word] = plain
        self._learn_pieces(list(set().union(*parts.values()).difference(self.pieces)))
        for word, pieces in parts.items():
            self.words[word] = b"".join(map(self.pieces.__getitem__, pieces))

    def _learn_pieces(self, pieces: list[str]) -> None:
        """One call for all new pieces; the tokenizer tells which ids belong to which."""
        if pieces:
            found = self.tokenizer.encode(" ".join(pieces), add_special_tokens=False)
            ids = np.asarray(found.ids, "<u4").tobytes()
            ends = np.searchsorted(np.asarray(found.word_ids), np.arange(len(pieces) + 1)) * 4
            for piece, start, end in zip(pieces, ends.tolist(), ends[1:].tolist()):
                self.pieces[piece] = ids[start:end]


def _pieces(word: str) -> list[str] | None:
    """The lower-cased pieces of a word, or None where only the tokenizer itself can split it.

    That holds for apostrophes (contractions), special tokens, letters whose
    lower case depends on their place in the word or is longer, and scripts
    whose characters Unicode versions may class differently.
    """
    if "'" in word or "<|" in word or "Σ" in word or max(word) > LAST_PLAIN:
        return None
    if not word.isascii():
        word = unicodedata.normalize("NFC", word)
    low = word.lower()
    return PIECES.findall(low) if len(low) == len(word) else None


def word_ids(path: str) -> WordIds:
    """This worker's `WordIds` for a tokenizer file.

    Functions reach the workers pickled by value, so a global of this module
    would last for one task; the tokenizers module lasts as long as the worker.
    """
    kept = tokenizers.__dict__.setdefault("_word_ids", {})
    if path not in kept:
        kept[path] = WordIds(path)
    return kept[path]


ship_with_tasks(__name__)
