"""Language identification with bit-sliced Bloom filters of byte n-grams.

One array of slots holds a filter for every language at once: bit ``l`` of a
slot belongs to language ``l``.  An n-gram is looked up in a few slots, and the
AND of their masks names all languages that contain it.  For each language the
hits over a document are counted and corrected for the filter's rate of false
positives; the language with the most remaining hits wins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.llm.texts import labelled_sample, letters_only, map_texts

GRAM_BYTES = 5
SLOT_BITS = 20  # slots of the filters: 2 ** SLOT_BITS
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
# An n-gram belongs to a language if this share of its documents has it, and
# if no other language uses it many times more often.
MIN_DOCUMENT_SHARE = 0.01
MIN_RELATIVE_SHARE = 0.25
# Labelled rows and characters that training reads at most.
SAMPLE_ROWS = 5_000
SAMPLE_CHARS = 20_000_000
BLOCK_BYTES = 1 << 20

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")


def grams(block: bytes) -> np.ndarray:
    """All n-grams of a text as integers."""
    size = len(block) - GRAM_BYTES + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    raw = np.frombuffer(block, dtype=np.uint8)
    codes = raw[:size].astype(np.uint64)
    for i in range(1, GRAM_BYTES):
        codes <<= np.uint64(8)
        codes |= raw[i : size + i]
    return codes


def document_frequencies(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of some texts in order, and how many of the texts have each."""
    codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for start in range(0, len(texts), 250):
        new, seen = np.unique(np.concatenate([np.unique(grams(t)) for t in texts[start : start + 250]]), return_counts=True)
        codes, where = np.unique(np.concatenate([codes, new]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, seen]), len(codes)).astype(np.int64)
    return codes, counts


def slots(codes: np.ndarray, multiplier: int) -> np.ndarray:
    return (codes * np.uint64(multiplier)) >> np.uint64(64 - SLOT_BITS)


@dataclass
class LanguageFilters:
    languages: list[str]
    masks: np.ndarray  # one mask of languages per slot
    false_positives: np.ndarray  # per language

    def decide(self, text: bytes) -> tuple[str, float]:
        """The language of a text, and its share of the corrected hits of all languages."""
        if not _LETTER.search(text.decode("utf-8", "replace")):
            return UNDETERMINED, 0.0
        clean = b" " + b" ".join(letters_only(text).split()) + b" "
        counts = np.zeros(1 << len(self.languages), dtype=np.int64) if len(self.languages) <= 12 else None
        hits, total = np.zeros(len(self.languages)), 0
        for start in range(0, len(clean), BLOCK_BYTES):
            codes = grams(clean[start : start + BLOCK_BYTES + GRAM_BYTES - 1])
            found = self.masks[slots(codes, MULTIPLIERS[0])]
            for m in MULTIPLIERS[1:]:
                found &= self.masks[slots(codes, m)]
            total += len(codes)
            if counts is not None:
                counts += np.bincount(found, minlength=len(counts))
            else:
                hits += [np.count_nonzero(found & found.dtype.type(1 << i)) for i in range(len(self.languages))]
        if counts is not None:
            every = np.arange(len(counts))
            hits = np.array([counts[(every >> i) & 1 == 1].sum() for i in range(len(self.languages))], dtype=float)
        true_hits = np.maximum(0.0, (hits - total * self.false_positives) / (1.0 - self.false_positives))
        best = int(np.argmax(true_hits))
        return self.languages[best], float(true_hits[best] / max(true_hits.sum(), 1e-9))


def train_filters(docs: DataFrame, labels: DataFrame) -> LanguageFilters | None:
    """Fill the filters from a bounded sample of ``docs`` with ``labels`` (doc_id, lang); None without any label.

    Languages are ordered by how many documents have them, so that texts with
    no known n-gram get the most common one.
    """
    sample = labelled_sample(docs, labels.where(F.col("lang").isNotNull()), SAMPLE_ROWS, SAMPLE_CHARS)
    texts: dict[str, list[bytes]] = defaultdict(list)
    for row in sample.select("lang", "text").toLocalIterator():
        texts[row.lang].append(b" " + b" ".join(letters_only((row.text or "").encode()).split()) + b" ")
    if not texts:
        return None
    languages = sorted(texts, key=lambda name: (-len(texts[name]), name))
    if len(languages) > 64:
        raise ValueError(f"at most 64 languages fit into a mask, the labels have {len(languages)}")
    shares = []
    for name in languages:
        codes, seen = document_frequencies(texts[name])
        shares.append((codes, seen / len(texts[name])))
    every, where = np.unique(np.concatenate([codes for codes, _ in shares]), return_inverse=True)
    largest = np.zeros(len(every))
    np.maximum.at(largest, where, np.concatenate([share for _, share in shares]))
    width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= len(languages))
    masks = np.zeros(1 << SLOT_BITS, dtype=width)
    for i, (codes, share) in enumerate(shares):
        own = largest[np.searchsorted(every, codes)]
        kept = codes[(share >= MIN_DOCUMENT_SHARE) & (share >= MIN_RELATIVE_SHARE * own)]
        for m in MULTIPLIERS:
            masks[slots(kept, m)] |= width(1 << i)
    filled = np.array([np.count_nonzero(masks & width(1 << i)) for i in range(len(languages))]) / len(masks)
    return LanguageFilters(languages, masks, filled ** len(MULTIPLIERS))


def identify_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``lang_pred`` and ``score`` (0 to 1), learned from ``labels`` (doc_id, lang).

    Texts that are NULL or have no letter get ``und``, and so do all texts if
    no label names a language.
    """
    filters = train_filters(docs, labels)
    if filters is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    return map_texts(
        docs, lambda texts: list(zip(*map(shared.value.decide, texts))), "lang_pred string, score double"
    )
