"""BPE encoding and decoding with a deterministic automaton over tokens.

The automaton reads tokens and accepts exactly the token sequences that BPE would make of
some word. It starts as one state that allows every letter. Each merge of u and v, in order
of rank, adds a gadget: after u a state of its own that no longer allows v, and an arc for
the merged token from wherever u was allowed to wherever v led. A word's encoding is the one
accepted path that spells it, and decoding writes down the labels of the arcs.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.tokens import BYTE_LETTERS, CACHED_PIECES, CACHED_WORDS
from starweave.llm.words import slices

#: Ranks after every merge: of a token itself, and of one that was never closed.
_ALWAYS, _NEVER = 1 << 60, 1 << 61


@dataclass
class MergeAutomaton:
    """Transition tables of the automaton.

    leads_to[token] is the state after a token, whatever came before. closed[state] has the
    tokens that a state does not allow and the rank from which on. A merged token was made
    from the arcs of its left part, so it is allowed if its left part was allowed then:
    origins[token] lists these parts with the rank up to which each matters.
    """

    leads_to: dict[str, int] = field(default_factory=dict)
    closed: list[dict[str, int]] = field(default_factory=lambda: [{}])
    origins: dict[str, tuple[tuple[str, int], ...]] = field(default_factory=dict)
    longest: int = 1

    def allows(self, state: int, token: str) -> bool:
        closed = self.closed[state]
        if closed:
            for part, rank in self.origins[token]:
                if closed.get(part, _NEVER) <= rank:
                    return False
        return True

    def path(self, word: str, end_mark: str = "") -> list[str]:
        """The labels of the accepted path that spells a word; end_mark closes its last letter.

        From each state the longest label is tried first; a dead end takes back the last one.
        """
        size, leads_to = len(word), self.leads_to
        chosen: list[str] = []
        states, ends, tries = [0], [0], [size]
        while ends[-1] < size:
            at = ends[-1]
            for end in range(min(tries[-1], at + self.longest), at, -1):
                token = word[at:end] if end < size else word[at:] + end_mark
                if token in leads_to and self.allows(states[-1], token):
                    tries[-1] = end - 1
                    chosen.append(token)
                    states.append(leads_to[token])
                    ends.append(end)
                    tries.append(size)
                    break
            else:
                if not chosen:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                for stack in (chosen, states, ends, tries):
                    stack.pop()
        return chosen


def compile_merges(letters: list[str], merges: list[tuple[str, str]]) -> MergeAutomaton:
    """Build the automaton for merges in order of rank over an alphabet of letters."""
    auto = MergeAutomaton({x: 0 for x in letters}, [{}], {x: ((x, _ALWAYS),) for x in letters})
    users = [len(letters) + 1]
    for rank, (u, v) in enumerate(merges):
        merged = u + v
        if merged in auto.leads_to:
            raise ValueError(f"two merges make {merged!r}")
        if u not in auto.leads_to or v not in auto.leads_to or not auto.allows(auto.leads_to[u], v):
            continue  # earlier merges keep the two from ever standing side by side
        before, after = auto.leads_to[u], auto.leads_to[v]
        users[after] += 1
        if users[before] > 1:
            users[before] -= 1
            auto.closed.append(dict(auto.closed[before]))
            users.append(1)
            before = len(users) - 1
            auto.leads_to[u] = before
        auto.closed[before][v] = rank
        auto.leads_to[merged] = after
        auto.origins[merged] = ((merged, _ALWAYS), *((part, min(limit, rank)) for part, limit in auto.origins[u]))
        auto.longest = max(auto.longest, len(merged))
    return auto


class WordEncoder:
    """Encodes and decodes texts under a tokenizers JSON file whose BPE marks word ends.

    The file's normalizer must compose characters (NFC), join white space and lower-case;
    its pre-tokenizer must keep the matches of a pattern and drop white space.
    """

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model = parts["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        made = {u + v for u, v in merges}
        self.automaton = compile_merges([t for t in self.vocabulary if t not in made], merges)
        self.words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.pieces: dict[str, tuple[bytes, str]] = {}
        self.known: dict[str, tuple[bytes, str]] = {}

    def _word(self, word: str) -> tuple[bytes, str]:
        """Ids and labels of one word of the pre-tokenizer."""
        labels = self.automaton.path(word.encode().decode("latin-1").translate(BYTE_LETTERS), self.end)
        found = np.array([self.vocabulary[t] for t in labels], dtype="<u4").tobytes(), " ".join(labels)
        if len(self.known) < CACHED_WORDS:
            self.known[word] = found
        return found

    def _piece(self, piece: str) -> tuple[bytes, str]:
        """Ids and labels of what stands between white space."""
        # Each letter is lower-cased by itself, so a final sigma is like any other.
        text = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        parts = [self.known.get(word) or self._word(word) for word in ([text] if text.isascii() and text.isalpha() else self.words.findall(text))]
        found = parts[0] if len(parts) == 1 else (b"".join([ids for ids, _ in parts]), " ".join([labels for _, labels in parts]))
        if len(self.pieces) < CACHED_PIECES:
            self.pieces[piece] = found
        return found

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """Ids (little-endian unsigned 32-bit) of a text, and its decoded form."""
        text = text or ""
        if any(s in text for s in self.special):
            cut = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            found = [(np.array([self.special[x]], dtype="<u4").tobytes(), x) if x in self.special else self.encode(x) for x in cut]
        else:
            # These four separate words for str.split but are no white space in Unicode.
            unusual = any(c in text for c in "\x1c\x1d\x1e\x1f")
            known = self.pieces.get
            found = [known(p) or self._piece(p) for p in (regex.split(r"\s+", text) if unusual else text.split())]
        return b"".join([ids for ids, _ in found]), " ".join([labels for _, labels in found if labels])


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder for a tokenizer file's text, compiled once in each Python process."""
    return WordEncoder(definition)


def encode_words(docs: DataFrame, tokenizer: str, *, text: str = "text") -> DataFrame:
    """Add ids (little-endian unsigned 32-bit integers) and decoded text to documents.

    tokenizer: the text of a tokenizers JSON file. A null text is encoded like an empty one.
    Columns of these names that docs has already are replaced.
    """
    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = word_encoder(tokenizer).encode
        for texts in batches:
            for part in slices(texts):
                both = [encode(t.as_py()) for t in part]
                yield pa.StructArray.from_arrays([pa.array([i for i, _ in both], pa.binary()), pa.array([d for _, d in both], pa.string())], ["ids", "decoded"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("ids", "decoded")]
    return docs.withColumn("_encoded", encoded(F.col(text))).select(*kept, "_encoded.*")
