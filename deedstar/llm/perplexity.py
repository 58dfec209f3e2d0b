"""A language model of word pairs with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs of adjacent words.  The model is a folder of
sorted arrays, in parts small enough for one task: hashes of words with their
counts, pairs of word numbers with theirs, and for every word what it does as
a context and in how many contexts it occurs.  Workers map these files into
memory and read only the pages they need, so a model may be larger than memory.

Counts are summed within a task before they are shuffled, as compressed arrays
per part.  Pairs are dealt out by hash of the whole pair, so a frequent word
does not burden one part.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.llm.texts import limit_batches, map_texts
from deedstar.session import shuffle_partitions, work_path

# The end of a text counts as a word and is the context of its first word; no
# word holds white space.
END = b"\n"
# Words that a task sums up before it hands over counts.
WORDS_AT_ONCE = 4_000_000
MAX_PARTS = 4096
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BLOBS = "part int, keys binary, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Compress an array of numbers; bytes of equal weight lie together."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their values (along the first axis)."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(values[order], starts, axis=0)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each 64-bit hash; parts are equal ranges, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def word_hashes(texts: list[bytes]) -> np.ndarray:
    """Hashes of the words of all texts, each text followed by its end."""
    words = [w for text in texts for w in (*text.lower().split(), END)]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass
class PairModel:
    """The files of a model in ``folder``, which all workers must be able to open."""

    folder: str
    parts: int
    words_in_part: list[int] = field(default_factory=list)
    train_tokens: int = 0

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("folder", "parts", "words_in_part", "train_tokens")}

    def save(self, name: str, part: int, values: np.ndarray) -> None:
        """Write a file in one step, so that a repeated task leaves the same whole file."""
        path = os.path.join(self.folder, f"{name}-{part:05d}.npy")
        with open(f"{path}.{os.getpid()}", "wb") as f:
            np.save(f, values)
        os.replace(f.name, path)

    def load(self, name: str, kind: str = "u8") -> list[np.ndarray]:
        """The mapped arrays of all parts; parts without data have no file."""
        paths = [os.path.join(self.folder, f"{name}-{part:05d}.npy") for part in range(self.parts)]
        return [np.load(p, mmap_mode="r") if os.path.exists(p) else np.zeros(0, kind) for p in paths]

    @cached_property
    def first_word(self) -> np.ndarray:
        """The number of the first word of every part, and the number of all words."""
        return np.concatenate([[0], np.cumsum(self.words_in_part)]).astype(np.int64)

    @property
    def n_words(self) -> int:
        return int(self.first_word[-1])

    @cached_property
    def _words(self) -> list[np.ndarray]:
        return self.load("words")

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of every word; unknown words have the number after the last."""
        distinct, where = np.unique(hashes, return_inverse=True)
        found = np.full(len(distinct), self.n_words, dtype=np.int64)
        ends = np.searchsorted(part_of(distinct, self.parts), np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(ends)):
            known, wanted = self._words[part], distinct[ends[part] : ends[part + 1]]
            if len(known):
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                hit = known[at] == wanted
                found[ends[part] : ends[part + 1]][hit] = at[hit] + self.first_word[part]
        return found[where]

    def of_words(self, arrays: list[np.ndarray], numbers: np.ndarray) -> np.ndarray:
        """Values of word numbers from arrays with one entry per word; 0 for unknown words."""
        out = np.zeros((len(numbers), *arrays[0].shape[1:]))
        parts = np.searchsorted(self.first_word, numbers, side="right") - 1
        order = np.argsort(parts, kind="stable")
        ends = np.searchsorted(parts[order], np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(ends)):
            rows = order[ends[part] : ends[part + 1]]
            if len(arrays[part]):
                out[rows] = arrays[part][numbers[rows] - self.first_word[part]]
        return out

    def pairs(self, texts: list[bytes]) -> np.ndarray:
        """Pairs of adjacent words as one number each: the context's, then the word's."""
        words = self.numbers(word_hashes(texts)).astype(np.uint64)
        end = self.numbers(np.array([xxhash.xxh3_64_intdigest(END)], np.uint64)).astype(np.uint64)
        return np.concatenate([end, words[:-1]]) << np.uint64(32) | words

    @cached_property
    def scorer(self) -> PairScorer:
        return PairScorer(self)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many entries have counts 1 to 4."""
    n = counts_of_counts.astype(float)
    if not n[:3].all():
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    drawn = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *np.clip(drawn, 0.05, [0.95, 1.95, 2.95])])


def counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


class PairScorer:
    """Log-probabilities of texts under a model whose files are complete."""

    def __init__(self, model: PairModel):
        self.model = model
        self.word_counts = model.load("word-counts")
        self.pair_keys = model.load("pairs")
        self.pair_counts = model.load("pair-counts")
        empty = np.zeros((0, 5))
        self.contexts = [a if len(a) else empty for a in model.load("contexts")]
        self.pair_discounts = discounts(np.sum([a for a in model.load("pair-stats") if len(a)] or [np.zeros(4)], axis=0))
        stats = np.sum([a for a in model.load("word-stats") if len(a)] or [np.zeros(7)], axis=0)
        self.n_pairs = float(stats[6])
        self.word_discounts = discounts(stats[:4])
        kept = stats[[0, 1, 5]] @ self.word_discounts[1:] / max(self.n_pairs, 1.0) if self.n_pairs else 1.0
        self.unseen = kept / (model.n_words + 1)

    def count_pairs(self, keys: np.ndarray) -> np.ndarray:
        distinct, where = np.unique(keys, return_inverse=True)
        parts = part_of(distinct * _SPREAD, self.model.parts)
        order = np.argsort(parts, kind="stable")
        ends = np.searchsorted(parts[order], np.arange(self.model.parts + 1))
        found = np.zeros(len(distinct))
        for part in np.flatnonzero(np.diff(ends)):
            rows, known = order[ends[part] : ends[part + 1]], self.pair_keys[part]
            if len(known):
                at = np.minimum(np.searchsorted(known, distinct[rows]), len(known) - 1)
                found[rows] = np.where(known[at] == distinct[rows], self.pair_counts[part][at], 0)
        return found[where]

    def chances(self, keys: np.ndarray) -> np.ndarray:
        """The probability of the word of each pair after its context."""
        context, word = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(2**32 - 1)).astype(np.int64)
        seen_after = self.model.of_words(self.contexts, word)[:, 4]
        lower = np.maximum(seen_after - self.word_discounts[np.minimum(seen_after, 3).astype(int)], 0)
        lower = lower / max(self.n_pairs, 1.0) + self.unseen
        total, *followers = self.model.of_words(self.contexts, context)[:, :4].T
        pair = self.count_pairs(keys)
        taken = np.maximum(pair - self.pair_discounts[np.minimum(pair, 3).astype(int)], 0)
        freed = np.stack(followers, axis=1) @ self.pair_discounts[1:]
        return np.where(total > 0, (taken + freed * lower) / np.maximum(total, 1), lower)

    def score(self, texts: list[bytes]) -> list[np.ndarray]:
        """For each text: words with its end, known ones, base score and model score."""
        keys = self.model.pairs(texts)
        counts = self.model.of_words(self.word_counts, (keys & np.uint64(2**32 - 1)).astype(np.int64))
        base = np.log10((counts + 1) / (self.model.train_tokens + self.model.n_words + 1))
        lengths = np.array([len(t.split()) + 1 for t in texts])
        starts = np.cumsum(lengths) - lengths
        each = ((counts > 0).astype(np.int64), base, np.log10(self.chances(keys)))
        return [lengths, *(np.add.reduceat(v, starts) for v in each)]


def _summed_blobs(
    texts: DataFrame, keys_of: Callable[[list[bytes]], np.ndarray], parts_of: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Count keys within every task and hand them over by part."""

    def emit(pending: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(pending)
        keys, counts = summed(keys, np.ones(len(keys), np.uint64))
        parts = parts_of(keys)
        order = np.argsort(parts, kind="stable")
        present, starts = np.unique(parts[order], return_index=True)
        rows = np.split(order, starts[1:])
        blobs = [[pack(np.diff(keys[r], prepend=np.uint64(0))) for r in rows], [pack(counts[r]) for r in rows]]
        return pa.RecordBatch.from_arrays(
            [pa.array(present, pa.int32()), *(pa.array(b, pa.binary()) for b in blobs)], ["part", "keys", "counts"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                pending.append(keys_of([t or b"" for t in batch.column(0).to_pylist()]))
            if sum(map(len, pending)) >= WORDS_AT_ONCE:
                yield emit(pending)
                pending = []
        if pending:
            yield emit(pending)

    return texts.select(F.col("text").cast("binary")).mapInArrow(count, _BLOBS)


def _merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.cumsum(unpack(b), dtype=np.uint64) for b in group["keys"].to_pylist()]
    return summed(np.concatenate(keys), np.concatenate([unpack(b) for b in group["counts"].to_pylist()]))


def train_pairs(texts: DataFrame) -> PairModel:
    """Count the words and pairs of ``text`` and write the model under the session's checkpoint folder.

    That folder must be mounted on all machines, because workers map its files.
    """
    spark = texts.sparkSession
    limit_batches(spark)
    folder = work_path(spark, "word-pairs").removeprefix("file://").removeprefix("file:")
    if "://" in folder:
        raise ValueError(f"{folder} cannot be mapped into memory; spark.checkpoint.dir must be a mounted folder")
    os.makedirs(folder)
    model = PairModel(folder, max(1, min(MAX_PARTS, shuffle_partitions(spark))))

    def write_words(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        words, counts = _merged(group)
        model.save("words", part, words)
        model.save("word-counts", part, counts)
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(words)], "tokens": [int(counts.sum())]})

    counted = _summed_blobs(texts, word_hashes, lambda hashes: part_of(hashes, model.parts))
    sizes = {r.part: r for r in
             counted.groupBy("part").applyInArrow(write_words, "part int, words long, tokens long").collect()}
    model.words_in_part = [sizes[p].words if p in sizes else 0 for p in range(model.parts)]
    model.train_tokens = sum(r.tokens for r in sizes.values())
    if model.n_words >= 2**32 - 1:
        raise ValueError("word numbers must fit into 32 bits")

    def write_pairs(group: pa.Table) -> pa.Table:
        """Write pairs, and hand over for each word what these pairs say about it."""
        part = group["part"][0].as_py()
        pairs, counts = _merged(group)
        model.save("pairs", part, pairs)
        model.save("pair-counts", part, counts.astype(np.min_scalar_type(int(counts.max()))))
        model.save("pair-stats", part, counts_of_counts(counts))
        # Per word: occurrences as context, followers seen once, twice, more often, and different contexts.
        after = np.stack([counts, counts == 1, counts == 2, counts > 2, np.zeros_like(counts)], axis=1).astype(np.uint64)
        before = np.zeros_like(after)
        before[:, 4] = 1
        words, values = summed(np.concatenate([pairs >> np.uint64(32), pairs & np.uint64(2**32 - 1)]),
                               np.concatenate([after, before]))
        ends = np.searchsorted(words, model.first_word.astype(np.uint64))
        rows = [(int(p), slice(ends[p], ends[p + 1])) for p in np.flatnonzero(np.diff(ends))]
        return pa.table({
            "part": pa.array([p for p, _ in rows], pa.int32()),
            "keys": pa.array([pack(np.diff(words[r], prepend=np.uint64(0))) for _, r in rows], pa.binary()),
            "counts": pa.array([pack(values[r].T.ravel()) for _, r in rows], pa.binary()),
        })

    def write_contexts(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        values = np.zeros((model.words_in_part[part], 5), np.uint64)
        for keys, counts in zip(group["keys"].to_pylist(), group["counts"].to_pylist()):
            at = np.cumsum(unpack(keys), dtype=np.uint64).astype(np.int64) - model.first_word[part]
            values[at] += unpack(counts).reshape(5, -1).T
        contexts = values[:, 4]
        more = [np.count_nonzero(contexts), np.count_nonzero(contexts > 2), contexts.sum()]
        model.save("contexts", part, values.astype(np.min_scalar_type(int(values.max()))))
        model.save("word-stats", part, np.concatenate([counts_of_counts(contexts), more]).astype(np.int64))
        return pa.table({"part": pa.array([part], pa.int32())})

    pairs = _summed_blobs(texts, model.pairs, lambda keys: part_of(keys * _SPREAD, model.parts))
    by_word = pairs.groupBy("part").applyInArrow(write_pairs, _BLOBS)
    by_word.groupBy("part").applyInArrow(write_contexts, "part int").collect()
    return model


def score_texts(docs: DataFrame, model: PairModel) -> DataFrame:
    """One row per document: ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are lower-cased words and the end of the text, so NULL and empty
    texts have one.  ``base_score`` is the log10 probability under word
    frequencies with add-one smoothing, ``score`` under the pair model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs, lambda texts: shared.value.scorer.score(texts),
        "n_tokens long, n_known long, base_score double, score double",
    )
