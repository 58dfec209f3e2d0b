"""Toxicity by compression distance: which of two zstandard dictionaries fits a text better.

One dictionary is filled from ordinary text.  The other holds the same and, in
front of it, the words and shorter stretches that toxic documents share and
ordinary ones lack.  Whole words count too, because a toxic word can be built
of syllables that ordinary words have as well.  Windows of one word are compressed with both.  The more
bytes a window saves with the toxic dictionary, the stronger the evidence; how
many windows of each strength, and how dense, make a toxic document is
calibrated on labels.

zstandard stores a block as it is when compression would gain only a few
bytes, and looks for no matches in its last bytes, so every window stands
between the halves of a fixed phrase that both dictionaries hold.
"""

from __future__ import annotations

import heapq
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.llm.language import GRAM_BYTES, document_frequencies, grams
from deedstar.llm.texts import labelled_sample, letters_only, limit_batches, map_texts

# Labelled rows and characters that training reads at most.
SAMPLE_ROWS = 6_000
SAMPLE_CHARS = 24_000_000
PHRASE = bytes(range(128, 192))
ORDINARY_BYTES = 32 << 10
TOXIC_BYTES = 16 << 10
# A shared word, and the n-grams of a shared stretch, are this many times more
# frequent in toxic documents, and by this many standard deviations.
MIN_RATIO = 8.0
MIN_DEVIATIONS = 8.0
MIN_GRAM_DOCUMENTS = 3
MIN_WORD_DOCUMENTS = 5
# Texts are compared by so many of their sequences of three words.
SKETCH_SIZE = 16
# Windows are counted by whether they save at least so many bytes.
SAVINGS = (2, 3, 4, 5)
# The level searches chains of matches.  Fast levels keep one place per hash, so
# that ordinary words hide toxic ones.
LEVEL = 9
TOXIC_SCORE = 0.7
MAX_WINDOWS = 500_000  # windows whose savings a Python worker keeps


def _dictionary(content: bytes) -> tuple:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=128, dict_size=len(content), min_match=4, write_content_size=0
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return parameters, dictionary


def _sizes(windows: list[bytes], prepared: tuple) -> np.ndarray:
    """Compressed size of every window."""
    parameters, dictionary = prepared
    lengths = np.fromiter(map(len, windows), "<u8", len(windows))
    segments = np.stack([np.cumsum(lengths) - lengths, lengths], axis=1).astype("<u8")
    packed = zstandard.BufferWithSegments(b"".join(windows), segments.tobytes())
    compressor = zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)
    out = compressor.multi_compress_to_buffer(packed)
    return np.fromiter((len(out[i]) for i in range(len(out))), np.int64, len(out))


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]
    savings: dict[bytes, int] = field(default_factory=dict)
    prepared: tuple | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "savings": {}, "prepared": None}

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """For each text, how many of its windows save 0, 1, 2 and more bytes."""
        if self.prepared is None:
            # The same length in front of the ordinary text keeps its offsets alike.
            self.prepared = (
                _dictionary(bytes(len(self.toxic)) + self.ordinary + PHRASE),
                _dictionary(self.toxic + self.ordinary + PHRASE),
            )
        if len(self.savings) > MAX_WINDOWS:
            self.savings.clear()
        split = [letters_only(t).split() for t in texts]
        new = list({w for words in split for w in words if w not in self.savings})
        if new:
            windows = [PHRASE[:32] + b" " + w + b" " + PHRASE[32:] for w in new]
            saved = _sizes(windows, self.prepared[0]) - _sizes(windows, self.prepared[1])
            self.savings.update(zip(new, np.clip(saved, 0, SAVINGS[-1]).tolist()))
        counts = np.zeros((len(texts), SAVINGS[-1] + 1))
        for row, words in zip(counts, split):
            row += np.bincount(np.fromiter(map(self.savings.__getitem__, words), np.int64), minlength=len(row))
        return counts

    def features(self, texts: list[bytes]) -> np.ndarray:
        counts = self.evidence(texts)
        windows = np.maximum(counts.sum(axis=1), 1.0)
        columns = [np.ones(len(texts))]
        for least in SAVINGS:
            toxic = counts[:, least:].sum(axis=1)
            columns += [np.log1p(np.minimum(toxic, 20.0)), np.sqrt(toxic / windows) * 10.0]
        return np.stack(columns, axis=1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-self.features(texts) @ np.array(self.weights)))


def _without_copies(texts: list[bytes]) -> list[bytes]:
    """The texts that do not mostly repeat earlier ones.

    Copies of one text would make its rare words look like words that many texts share.
    """
    seen: set[int] = set()
    kept = []
    for text in texts:
        words = text.split()
        starts = range(max(1, len(words) - 2))
        sketch = heapq.nsmallest(SKETCH_SIZE, {xxhash.xxh64_intdigest(b" ".join(words[i : i + 3])) for i in starts})
        if 2 * sum(h in seen for h in sketch) < len(sketch):
            kept.append(text)
        seen.update(sketch)
    return kept


def _is_typical(seen: np.ndarray, elsewhere: np.ndarray, ratio: float) -> np.ndarray:
    """Whether document counts in toxic texts stand out from those in ordinary ones.

    ``ratio`` is the number of toxic texts for each ordinary one.
    """
    expected = (elsewhere + 0.5) * ratio
    return (seen >= MIN_RATIO * expected) & (seen - expected >= MIN_DEVIATIONS * np.sqrt(expected))


def _shared_words(toxic: list[bytes], ordinary: list[bytes]) -> Counter:
    """Whole words that are typical of toxic documents, with the number of documents that have them."""
    counted = Counter(w for t in toxic for w in set(t.split()))
    seen = {w: n for w, n in counted.items() if n >= MIN_WORD_DOCUMENTS}
    elsewhere = Counter(w for t in ordinary for w in seen.keys() & set(t.split()))
    typical = _is_typical(np.array(list(seen.values())), np.array([elsewhere[w] for w in seen]), len(toxic) / len(ordinary))
    return Counter({b" " + w + b" ": n for (w, n), kept in zip(seen.items(), typical) if kept})


def _shared_stretches(toxic: list[bytes], ordinary: list[bytes]) -> Counter:
    """Stretches of toxic texts whose n-grams are typical of toxic documents, with how often they occur."""
    codes, seen = document_frequencies(toxic)
    other_codes, other_seen = document_frequencies(ordinary)
    at = np.minimum(np.searchsorted(other_codes, codes), len(other_codes) - 1)
    elsewhere = np.where(other_codes[at] == codes, other_seen[at], 0)
    typical = codes[_is_typical(seen, elsewhere, len(toxic) / len(ordinary)) & (seen >= MIN_GRAM_DOCUMENTS)]
    # Leave out n-grams that span two words.
    inner = [all((c >> 8 * i) & 255 != 32 for i in range(1, GRAM_BYTES - 1)) for c in typical.tolist()]
    typical = typical[np.array(inner, dtype=bool)]
    stretches: Counter = Counter()
    for text in toxic:
        inside = np.concatenate([[0], np.isin(grams(text), typical), [0]]).astype(np.int8)
        for start, end in np.flatnonzero(np.diff(inside)).reshape(-1, 2):
            stretches[text[start : end + GRAM_BYTES - 1]] += 1
    return stretches


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1.0 / (1.0 + np.exp(-features @ weights))
        gradient = features.T @ (labels - p) - 0.1 * weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, gradient)
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Build and calibrate the dictionaries from a bounded sample of ``docs`` with ``labels`` (doc_id, toxic).

    Without ordinary examples every text scores 1, without toxic ones 0.
    """
    sample = labelled_sample(docs, labels.where(F.col("toxic").isNotNull()), SAMPLE_ROWS, SAMPLE_CHARS)
    texts: dict[bool, list[bytes]] = {True: [], False: []}
    for row in sample.select("text", "toxic").toLocalIterator():
        texts[bool(row.toxic)].append(b" " + b" ".join(letters_only((row.text or "").encode()).split()) + b" ")
    toxic, ordinary = texts[True], texts[False]
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", (40.0 if toxic else -40.0, *[0.0] * 2 * len(SAVINGS)))
    common = Counter(w for t in ordinary for w in t.split())
    # Later parts of a dictionary are cheaper to refer to, so the most common come last.
    filling = b" ".join(w for w, _ in reversed(common.most_common(8000)))[-ORDINARY_BYTES:]
    distinct = _without_copies(toxic)
    shared = _shared_stretches(distinct, ordinary) | _shared_words(distinct, ordinary)
    stretches = b"".join(s for s, _ in reversed(shared.most_common(4000)))
    model = ToxicityModel(stretches[-TOXIC_BYTES:], filling, ())
    labels_seen = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    model.weights = tuple(_fit(model.features(toxic + ordinary), labels_seen).tolist())
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``score`` between 0 and 1, the estimated chance that it is toxic.

    Learns from ``labels`` (doc_id, toxic).  NULL and blank texts have no
    evidence and score as ordinary text does.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity(docs, labels))
    return map_texts(docs, lambda texts: [model.value.score(texts)], "score double")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score ``TOXIC_SCORE`` or more, judged where they lie, without a join."""
    limit_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity(docs, labels))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.score([t or b"" for t in texts]))

    return docs.where(score(F.col("text").cast("binary")) < TOXIC_SCORE)
