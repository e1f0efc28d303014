"""The word-level BPE vocabulary: reading it, and splitting texts into the pieces it encodes.

The vocabulary file describes a byte-level BPE whose pieces are words: texts
are composed (NFC) and lower-cased, white space only separates pieces, and the
last symbol of a piece carries an end-of-word mark.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import regex
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

FILE = "word_bpe_49k.json"
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: From this character on Unicode still gains letters, so which are letters depends on a library's version;
#: text with such characters is split by the tokenizers library itself.
LATER_SCRIPTS = "\u0500"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of vocabulary file ``name``; the folder defaults to ``$TOKENIZER_DIR`` of this process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (chr(256 + i) for i in range(256))
    return [chr(b) if b in shown else next(hidden) for b in range(256)]


class WordVocabulary:
    """Ids, merges and special strings of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids: dict[str, int] = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for text, i in (ids | self.special).items():
            self.strings[i] = text
        symbols = byte_symbols()
        #: The first symbol of each byte value, inside a word and as its last byte.
        self.inner = [ids[c] for c in symbols]
        self.final = [ids[c + end] for c in symbols]
        #: (left id, right id) -> (rank, id of the merged symbol); low ranks merge first.
        self.merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])
        }
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._piece = regex.compile(PIECE)
        tokenizer = Tokenizer.from_str(json.dumps({**spec, "model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}))
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = Split(Regex(PIECE), "removed", invert=True).pre_tokenize_str

    def pieces(self, chunk: str) -> list[str | int]:
        """Split a stretch of text into pieces to encode; special strings come as their ids."""
        found: list[str | int] = []
        for part in self._special.split(chunk) if "<|" in chunk else [chunk]:
            if part in self.special:
                found.append(self.special[part])
            else:
                found += self._words(part)
        return found

    def _words(self, part: str) -> list[str]:
        """A part's words, numbers and runs of other characters, composed and lower-cased."""
        if part and max(part) >= LATER_SCRIPTS:
            return [piece for piece, _ in self._split(self._normalize(part))]
        # Lower-casing works letter by letter: a capital sigma never takes its word-final form.
        return self._piece.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())

    def first_symbols(self, piece: str) -> list[int]:
        """The symbols of a piece before any merge, one for each byte."""
        data = piece.encode()
        return [*map(self.inner.__getitem__, data[:-1]), self.final[data[-1]]]


def chunks(text: str) -> list[str]:
    """Cut a text at spaces and line feeds, which always separate pieces.

    Each chunk encodes on its own, so that chunks seen before come from a cache.
    """
    return text.replace("\n", " ").split(" ")


@functools.lru_cache(maxsize=2)
def load_word_vocabulary(path: str) -> WordVocabulary:
    """One vocabulary per Python worker, kept over its tasks."""
    return WordVocabulary(path)
