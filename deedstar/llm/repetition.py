"""Quality rules on repeated text: how much of a document lies in repeated word sequences and lines.

Every word is hashed once.  The hashes of all word sequences of length ``n``
follow from those of length ``n - 1`` by one multiplication and addition, so
all lengths cost one numpy pass each.  A repeated sequence contains repeated
shorter ones, so the search ends at the first length without repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.llm.texts import map_texts

# Largest share of a document's characters inside sequences of n words that occurred before.
SEQUENCE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share of the characters in lines that repeat an earlier line.
LINE_LIMIT = 0.20

SYMBOLS = b"#*$%&|<>"
_BASE = np.uint64(0x9E3779B97F4A7C15)

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, worst_sequence_excess double"
)


def repeated_starts(hashes: np.ndarray) -> np.ndarray:
    """Positions whose hash occurs more than once."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    repeated = np.zeros(len(hashes), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return np.flatnonzero(repeated)


def covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a sequence of ``n`` words that begins at one of ``starts``."""
    steps = np.zeros(n_words + 1, dtype=np.int32)
    steps[starts] += 1
    steps[starts + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def measure(text: bytes) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    words = text.split()
    n_words = len(words)
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    if not n_words:
        return 0, 0, n_symbols, 0, 0, 0.0, -1.0
    if text.isascii():
        lengths = np.fromiter(map(len, words), np.int64, n_words)
    else:
        lengths = np.fromiter((len(w.decode("utf-8", "replace")) for w in words), np.int64, n_words)
    word_chars = int(lengths.sum())

    lines = [line for line in text.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    n_dup_lines = dup_line_bytes = 0
    for line in lines:
        if line in seen:
            n_dup_lines += 1
            dup_line_bytes += len(line)
        seen.add(line)

    word_hashes = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    sequences, n_repeat_words, excess = word_hashes, 0, -1.0
    for n in range(2, min(max(SEQUENCE_LIMITS), n_words) + 1):
        sequences = sequences[:-1] * _BASE + word_hashes[n - 1 :]
        if n != 3 and n not in SEQUENCE_LIMITS:
            continue
        starts = repeated_starts(sequences)
        if not len(starts):
            break
        if n == 3:
            n_repeat_words = int(covered(starts, n, n_words).sum())
        else:
            first = np.unique(sequences[starts], return_index=True)[1]
            again = lengths[covered(np.delete(starts, first), n, n_words)].sum()
            excess = max(excess, float(again) / word_chars - SEQUENCE_LIMITS[n])
    return (
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        dup_line_bytes / sum(map(len, lines)), excess,
    )


def repetition_rules(docs: DataFrame) -> DataFrame:
    """One row per document: its repetition measures and whether it is ``repetitive``.

    Words are runs of characters other than ASCII white space.  NULL and blank
    texts have no words, measures of zero, and are not repetitive.  Repeated
    rows are measured each for itself.
    """
    measured = map_texts(docs, lambda texts: list(zip(*map(measure, texts))), COLUMNS)
    return measured.withColumn(
        "repetitive",
        (F.col("dup_line_share") > LINE_LIMIT) | (F.col("worst_sequence_excess") > 0),
    )
