"""Token counts from a byte-pair tokenizer compiled into a finite-state transducer.

A byte-pair encoding has a useful property: the tokens of a word's prefix are
settled by which token ends at each position, and a token may follow another
only if the merges would not have joined across their border.  So a reader
that remembers, for the last few positions of a word, the token that ends there
and how many tokens lead up to it, can read on byte by byte.  That memory is a
state; reading a byte leads to another state and emits a number of tokens.  The
states and transitions are built when a text first needs them, and are kept.

White space returns every state to the start.  The map that a chunk of text
applies to the states is therefore known from three things: the text before its
first white space, the tokens between, and the text after its last white
space.  Such maps compose in any grouping, so long texts are counted in chunks
whose maps are joined pairwise.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from deedstar.llm.texts import map_texts

WORD_END = "</w>"
CHUNK_CHARS = 1 << 16
# States and words kept per Python worker; the tables start anew beyond that.
MAX_STATES = 400_000
MAX_WORDS = 1_000_000

_LAST = 1 << 62  # marks the last byte of a word in transition keys
# Python's split() and isspace() also take four control characters for white space.
_NOT_SPACE = re.compile(r"[\x1c-\x1f]")
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")


def split_spaces(text: str) -> list[str]:
    """The parts of a text between white space, without empty ones."""
    if _NOT_SPACE.search(text):
        return [p for p in _SPACES.split(text) if p]
    return text.split()


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    others = (b for b in range(256) if b not in letters)
    letters.update({b: chr(256 + i) for i, b in enumerate(others)})
    return [letters[b] for b in range(256)]


class Transducer:
    """Counts the tokens of single words.

    A state is the recent part of a word that may still begin or continue a
    token, with the token ending at each of its positions and the number of
    tokens up to there, relative to the last position.
    """

    def __init__(self, merges: list[tuple[str, str]], vocabulary: set[str]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.vocabulary = vocabulary
        self.open = {token[:i] for token in vocabulary for i in range(1, len(token.removesuffix(WORD_END)) + 1)}
        self.borders: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, int] = {}
        self.contents: list[tuple] = []
        self.next: dict[int, tuple[int, int]] = {}
        self.start = self._state(("", (None,), (0,)))

    def _state(self, content: tuple) -> int:
        if content not in self.states:
            self.states[content] = len(self.contents)
            self.contents.append(content)
        return self.states[content]

    def may_follow(self, left: str | None, right: str) -> bool:
        """Whether the merges leave a border between two adjacent tokens.

        The merges are undone from the latest on.  At each step the symbols at
        the border must not have a merge of their own that comes before the
        merge that took one of them away.
        """
        if left is None:
            return True
        known = self.borders.get((left, right))
        if known is not None:
            return known
        never = len(self.rank)
        a, b, a_until, b_until, answer = left, right, never, never, True
        while a in self.parts or b in self.parts or (a, b) in self.rank:
            joined = self.rank.get((a, b), never)
            # Of equal merges the leftmost comes first.
            if joined < a_until and joined <= b_until and joined < never:
                answer = False
                break
            a_made = self.rank[self.parts[a]] if a in self.parts else -1
            b_made = self.rank[self.parts[b]] if b in self.parts else -1
            if a_made == b_made == -1:
                break
            if a_made >= b_made:
                a, a_until = self.parts[a][1], a_made
            else:
                b, b_until = self.parts[b][0], b_made
        if len(self.borders) >= MAX_WORDS:
            self.borders.clear()
        self.borders[left, right] = answer
        return answer

    def _read(self, state: int, letter: str, last: bool) -> tuple[int, int]:
        """The transition for a letter: the next state and the tokens emitted."""
        recent, tokens, counts = self.contents[state]
        grown = recent + letter
        for start in range(len(grown)):
            token = grown[start:] + WORD_END if last else grown[start:]
            if token in self.vocabulary and self.may_follow(tokens[start], token):
                break
        else:
            raise ValueError(f"no token of the vocabulary ends {grown!r}")
        emitted = counts[start] + 1
        if last:
            return self.start, emitted
        keep = next((i for i in range(len(grown)) if grown[i:] in self.open), len(grown))
        tokens = (*tokens[keep:], token)
        counts = (*(c - emitted for c in counts[keep:]), 0)
        return self._state((grown[keep:], tokens, counts)), emitted

    def count(self, word: bytes) -> int:
        """The number of tokens of one word."""
        if len(self.contents) > MAX_STATES:
            self.reset()
        letters, state, total, end = byte_letters(), self.start, 0, len(word) - 1
        for i, byte in enumerate(word):
            key = state << 8 | byte | (_LAST if i == end else 0)
            step = self.next.get(key)
            if step is None:
                step = self.next[key] = self._read(state, letters[byte], i == end)
            state = step[0]
            total += step[1]
        return total


class TokenCounter:
    """Counts tokens as a tokenizer file defines them: normalization, splitting, byte pairs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if model["end_of_word_suffix"] != WORD_END or len(splits) != 1 or not splits[0]["invert"]:
            raise ValueError(f"{path} is not a byte-pair tokenizer with word ends and one split pattern")
        self.transducer = Transducer(merges, set(model["vocab"]))
        self.split = regex.compile(splits[0]["pattern"]["Regex"])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.pieces: dict[str, int] = {}

    def _plain(self, piece: str) -> int:
        # Lower-casing is by character: a capital sigma becomes the same letter everywhere.
        text = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return sum(self.transducer.count(w.encode()) for w in self.split.findall(text))

    def piece(self, piece: str) -> int:
        """Tokens of a text without white space."""
        known = self.pieces.get(piece)
        if known is None:
            if self.special and "<" in piece and self.special.search(piece):
                known = len(self.special.findall(piece)) + sum(map(self._plain, self.special.split(piece)))
            else:
                known = self._plain(piece)
            if len(self.pieces) >= MAX_WORDS:
                self.pieces.clear()
            self.pieces[piece] = known
        return known

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """What a chunk does to any state: (text before white space, tokens between, text after it).

        The middle is None if the chunk has no white space at all.
        """
        pieces = split_spaces(chunk)
        if not pieces:
            return ("", 0, "") if chunk else ("", None, "")
        head = "" if _SPACES.match(chunk) else pieces.pop(0)
        if head and not pieces and not _SPACES.match(chunk[-1]):
            return head, None, ""
        tail = pieces.pop() if pieces and not _SPACES.match(chunk[-1]) else ""
        return head, sum(map(self.piece, pieces)), tail

    def join(self, a: tuple, b: tuple) -> tuple:
        """The map of two adjacent chunks."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.piece(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return sum(map(self.piece, split_spaces(text)))
        maps = [self.chunk_map(text[i : i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.join(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, middle, tail = maps[0]
        return self.piece(head) + (middle or 0) + self.piece(tail)


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: ``n_bytes`` of its UTF-8 text and ``n_tokens``.

    ``tokenizer_path`` names a tokenizer file on the driver; Spark ships it to
    the executors.  NULL and blank texts have no tokens.  Special tokens that a
    text spells out count as one token each; none are added.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def measure(texts: list[bytes]) -> list:
        counter = _counter(SparkFiles.get(name))
        return [list(map(len, texts)), [counter.count(t.decode("utf-8", "replace")) for t in texts]]

    return map_texts(docs, measure, "n_bytes long, n_tokens long")
