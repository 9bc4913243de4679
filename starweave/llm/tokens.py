"""Token ids of whole texts under a byte-level BPE vocabulary.

A vocabulary's pre-tokenizer cuts a text into words, marks and white space, and the tokens of
each such pre-token are the same wherever it stands. Prose repeats them, so many texts are cut
at once, each distinct pre-token is encoded, and the ids are put together from these.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Pieces of text and words whose tokens one task keeps, about 80 MB together. Later ones are
#: encoded every time.
CACHED_PIECES, CACHED_WORDS = 1 << 17, 1 << 18

#: Characters that are cut at once.
CHUNK = 1 << 20

LETTER, NUMBER, OTHER, WHITE = 1, 2, 3, 4


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, for the
    characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


BYTE_LETTERS = byte_letters()


def in_letters(word: str) -> str:
    """A pre-token in the letters that byte-level vocabularies write for bytes."""
    return word.encode().decode("latin-1").translate(BYTE_LETTERS)


class PreTokenizer:
    """Cuts texts like the byte-level pre-tokenizer of a tokenizers JSON file, in bulk.

    What matters about a character is only whether it is a letter, a number, white space or
    something else, and where that changes. The file's own pre-tokenizer is asked for the kind
    of each character that occurs.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        added = tokenizer.get_added_tokens_decoder().values()
        kind = json.loads(tokenizer.pre_tokenizer.__getstate__()) if tokenizer.pre_tokenizer else {}
        if (kind.get("type"), kind.get("add_prefix_space"), kind.get("use_regex")) != ("ByteLevel", False, True) or tokenizer.normalizer:
            raise ValueError("only byte-level vocabularies that leave texts as they are will do")
        if any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("special tokens must not depend on what surrounds them")
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = re.compile("|".join(re.escape(t) for t in sorted((t.content for t in added), key=len, reverse=True)) or r"(?!)")
        self._kinds = np.zeros(0x110000, dtype=np.uint8)

    def _kind(self, character: str) -> int:
        """A character's kind: that of the run which it continues."""
        runs = (("a", LETTER), ("1", NUMBER), ("!", OTHER))
        return next((kind for run, kind in runs if len(self._split(run + character)) == 1), WHITE)

    def sections(self, text: str) -> tuple[list[str], int]:
        """The text between special tokens, in parts of about CHUNK characters, and the number of these tokens."""
        found = self.special.split(text)
        parts = []
        for section in found:
            while len(section) > CHUNK and (cut := re.compile(r"(?<=\S) (?=\S)").search(section, CHUNK)):
                parts.append(section[:cut.start()])
                section = section[cut.start():]
            parts.append(section)
        return [p for p in parts if p], len(found) - 1

    def cut(self, sections: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The pre-tokens of all sections in one array, and the section of each."""
        text = "".join(sections)
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        kinds = self._kinds[points]
        if not kinds.all():
            for point in np.unique(points[kinds == 0]):
                self._kinds[point] = self._kind(chr(point))
            kinds = self._kinds[points]
        edges = np.append(0, np.cumsum([len(s) for s in sections]))
        first = np.zeros(len(points) + 3, dtype=bool)
        first[edges] = True
        white = kinds == WHITE
        # Of white space before something visible, the last character stands by itself; a
        # space belongs to what follows.
        last = white & ~first[1: len(points) + 1] & ~np.append(white[1:], True)
        joined = np.append(False, (last & (points == ord(" ")))[:-1])
        begins = first[: len(points)] | last | ((kinds != np.append(0, kinds[:-1])) & ~joined)
        self._contract(points, first, begins)
        at = np.flatnonzero(begins)
        size = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        ends = np.append(0, np.cumsum(size))[np.append(at, len(points))]
        words = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text.encode())])
        return words, np.searchsorted(edges, at, side="right") - 1

    @staticmethod
    def _contract(points: np.ndarray, first: np.ndarray, begins: np.ndarray) -> None:
        """Keep the endings 's 't 'm 'd 're 've 'll in one piece where an apostrophe begins a pre-token."""
        at = np.flatnonzero(begins & (points == ord("'")))
        after = np.concatenate([points, np.zeros(2, dtype=np.uint32)])
        one = np.where(first[at + 1], 0, after[at + 1])
        two = np.where(first[at + 2], 0, after[at + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))
        for found, length in ((at[short], 2), (at[long], 3)):
            begins[found + 1] = False
            ends = found + length
            begins[ends[ends < len(begins)]] = True

    def chunks(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Pre-tokens of a column in chunks, with the row of each; and per row the special tokens found."""
        held, rows, size, special = [], [], 0, np.zeros(len(texts), dtype=np.int64)
        for row, text in enumerate(texts):
            sections, special[row] = self.sections(text.as_py() or "")
            for section in sections:
                held.append(section)
                rows.append(row)
                size += len(section)
                if size >= CHUNK:
                    words, at = self.cut(held)
                    yield words, np.array(rows)[at], special
                    held, rows, size, special = [], [], 0, np.zeros(len(texts), dtype=np.int64)
        words, at = self.cut(held) if held else (pa.array([], pa.large_string()), np.empty(0, dtype=np.int64))
        yield words, np.array(rows, dtype=np.int64)[at], special


@lru_cache(maxsize=1)
def pre_tokenizer(definition: str) -> PreTokenizer:
    """The pre-tokenizer of a tokenizers JSON file, given as text; kept for later tasks."""
    return PreTokenizer(definition)


class _Words(dict):
    """Ids, as bytes, of pre-tokens."""

    def __init__(self, tokenize: Callable) -> None:
        super().__init__()
        self.tokenize = tokenize

    def __missing__(self, word: str) -> bytes:
        found = np.array([t.id for t in self.tokenize(in_letters(word))], dtype="<u4").tobytes()
        if len(self) < CACHED_WORDS and len(word) < 64:
            self[word] = found
        return found


def encoder(definition: str) -> Callable[[pa.Array], list[np.ndarray]]:
    """A function from a column of texts to arrays of unsigned 32-bit ids (null: no ids).

    definition: the text of a tokenizers JSON file with a byte-level pre-tokenizer and no
    normalizer. Special tokens are found in texts but none are added. The function remembers
    words, so it should not outlive its task.
    """
    splitter = pre_tokenizer(definition)
    words = _Words(splitter.tokenize)

    def encode(texts: pa.Array) -> list[np.ndarray]:
        ids, sizes = [np.empty(0, dtype="<u4")], np.zeros(len(texts), dtype=np.int64)
        special = np.zeros(len(texts), dtype=np.int64)
        for found, row, marks in splitter.chunks(texts):
            coded = found.dictionary_encode()
            each = [words[word] for word in coded.dictionary.to_pylist()]
            length = np.array([len(x) // 4 for x in each], dtype=np.int64)
            known = np.frombuffer(b"".join(each), dtype="<u4")
            own = coded.indices.to_numpy()
            size = length[own]
            # Each pre-token's ids lie together in `known`; take them in the order of the text.
            first = (np.cumsum(length) - length)[own] - (np.cumsum(size) - size)
            ids.append(known[np.repeat(first, size) + np.arange(size.sum())])
            sizes += np.bincount(row, size, len(texts)).astype(np.int64)
            special += marks
        out = np.split(np.concatenate(ids), np.cumsum(sizes)[:-1]) if len(texts) else []
        for at in np.flatnonzero(special):
            out[at] = np.array(splitter.tokenizer.encode(texts[int(at)].as_py(), add_special_tokens=False).ids, dtype="<u4")
        return out

    return encode
