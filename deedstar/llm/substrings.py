"""Remove passages that occur earlier in the corpus, word window by word window.

A window is a run of ``WINDOW_WORDS`` consecutive words.  Most windows occur once,
and only repeated ones are worth a shuffle.  A count-min sketch tells them apart:
every partition counts its windows in cells, the partitions' cells are merged, and
a window whose cells were hit once at most has no second occurrence.  Two windows
with the same words share the ten-word sequence with the smallest hash in them, so
the sketch counts one such anchor for about six windows.  It has a fixed size; the
more text it has counted, the more windows pass it without need.

Windows that may be repeated are then grouped exactly, by 128 bits of hash.  Each
group gives its earliest occurrence, which stays; these are sent back to their
documents, where all other repeated windows are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedstar.llm.texts import limit_batches

WINDOW_WORDS = 20
ANCHOR_WORDS = 10
# The sketch has two rows of 2^27 cells; merged, one bit a cell says whether it was hit twice: 32 MB.
CELL_BITS = 27
ROW_FACTORS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]
# Cells are merged in stripes, so that no task holds the whole sketch.
STRIPE_BITS = 23
STRIPES = len(ROW_FACTORS) << (CELL_BITS - STRIPE_BITS)
# Anchors that a task gathers before it passes their cells on.
ANCHORS_AT_ONCE = 2_000_000

_KEY_FACTORS = [0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD]
_POSITION = np.uint64((1 << 28) - 1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words."""
    runs = hashes[: len(hashes) - length + 1]
    for i in range(1, length):
        runs = runs * np.uint64(factor) + hashes[i : len(hashes) - length + 1 + i]
    return runs ^ (runs >> np.uint64(32))


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the anchors of a text in order, and for every window the index of its anchor.

    A window's anchor is the leftmost of its ten-word sequences with the smallest
    hash.  It lies at the same place in all windows with the same words, and two
    windows with the same words never share one occurrence of it.
    """
    sequences = run_hashes(hashes, ANCHOR_WORDS, ROW_FACTORS[0])
    placed = (sequences & ~_POSITION) | np.arange(len(sequences), dtype=np.uint64)
    windows = len(hashes) - WINDOW_WORDS + 1
    least = placed[:windows].copy()
    for i in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        np.minimum(least, placed[i : i + windows], out=least)
    places = (least & _POSITION).astype(np.int64)
    new = np.diff(places, prepend=-1) != 0
    return sequences[places[new]], np.cumsum(new) - 1


def sketch_cells(values: np.ndarray, row: int) -> np.ndarray:
    return (values * np.uint64(ROW_FACTORS[row]) >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def _partition_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells that a partition's anchors hit, by stripe; a cell hit more than once is named twice."""

    def stripes(gathered: list[np.ndarray]) -> pa.RecordBatch:
        values, numbers, hit = np.concatenate(gathered), [], []
        for row in range(len(ROW_FACTORS)):
            cells = np.sort(sketch_cells(values, row))
            third = np.zeros(len(cells), dtype=bool)
            third[2:] = cells[2:] == cells[:-2]
            cells = cells[~third]
            edges = np.searchsorted(cells, np.arange((1 << (CELL_BITS - STRIPE_BITS)) + 1, dtype=np.uint64) << STRIPE_BITS)
            for i, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
                numbers.append((row << (CELL_BITS - STRIPE_BITS)) + i)
                hit.append((cells[start:end] & ((1 << STRIPE_BITS) - 1)).tobytes())
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(hit, pa.binary())], ["stripe", "cells"])

    gathered, size = [], 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            words = (text or b"").split()
            if len(words) >= WINDOW_WORDS:
                gathered.append(anchors(word_hashes(words))[0])
                size += len(gathered[-1])
        if size > ANCHORS_AT_ONCE:
            yield stripes(gathered)
            gathered, size = [], 0
    if gathered:
        yield stripes(gathered)


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stripe, one bit a cell: whether all partitions together hit it at least twice."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, hit in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            cells = np.frombuffer(hit, np.uint32)
            if stripe not in once:
                once[stripe], twice[stripe] = np.zeros((2, 1 << STRIPE_BITS), dtype=bool)
            twice[stripe][cells[once[stripe][cells]]] = True
            twice[stripe][cells[1:][cells[1:] == cells[:-1]]] = True
            once[stripe][cells] = True
    for stripe, cells in twice.items():
        bits = pa.array([np.packbits(cells, bitorder="little").tobytes()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([stripe], pa.int32()), bits], ["stripe", "bits"])


def count_windows(texts: DataFrame) -> np.ndarray:
    """The merged sketch of a column of texts: ``STRIPES`` rows of bits, of the same size for any corpus."""
    parts = texts.mapInArrow(_partition_sketch, "stripe int, cells binary").repartition(STRIPES, "stripe")
    sketch = np.zeros((STRIPES, (1 << STRIPE_BITS) // 8), dtype=np.uint8)
    for row in parts.mapInArrow(_merge_sketches, "stripe int, bits binary").collect():
        sketch[row["stripe"]] = np.frombuffer(row["bits"], np.uint8)
    return sketch.reshape(len(ROW_FACTORS), -1)


def repeated_windows(hashes: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """The starts of all windows that may occur more than once in the corpus."""
    if len(hashes) < WINDOW_WORDS:
        return np.zeros(0, dtype=np.int64)
    values, anchor = anchors(hashes)
    repeated = np.ones(len(values), dtype=bool)
    for row in range(len(ROW_FACTORS)):
        cells = sketch_cells(values, row)
        repeated &= (sketch[row][cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
    return np.flatnonzero(repeated[anchor])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay, joined by blanks.

    A word is removed if a window over it also starts earlier: in a document with
    a smaller id, or further up in the same one.  Words are runs of characters
    other than ASCII white space.  NULL and blank texts have no words; texts
    shorter than a window stay whole.  Documents without an id come last.  Of
    documents that share an id, any fixed order decides; rows that share id and
    text are one document, and each gets its result.
    """
    limit_batches(docs.sparkSession)
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.hash("text").alias("text_hash"))
    rows = docs.select(document.alias("doc"), F.col("text").cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(count_windows(rows.select("text")))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                hashes = word_hashes((text or b"").split())
                starts = repeated_windows(hashes, shared.value)
                if len(starts):
                    keys = [run_hashes(hashes ^ (hashes >> np.uint64(7 * i)), WINDOW_WORDS, factor)[starts].view(np.int64)
                            for i, factor in enumerate(_KEY_FACTORS)]
                    found.append((np.full(len(starts), row), starts.astype(np.int32), *keys))
            if found:
                row, *columns = map(np.concatenate, zip(*found))
                arrays = [batch.column(0).take(pa.array(row)), *map(pa.array, columns)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc", "start", "key1", "key2"])

    doc_type = rows.schema["doc"].dataType.simpleString()
    windows = rows.mapInArrow(candidates, f"doc {doc_type}, start int, key1 long, key2 long")
    first = windows.groupBy("key1", "key2").agg(F.min(F.struct("doc", "start")).alias("first"))
    first = first.groupBy("first.doc").agg(F.collect_list("first.start").alias("first_starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, first_starts in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = (text or b"").split()
                starts = repeated_windows(word_hashes(words), shared.value)
                if first_starts.is_valid:
                    starts = np.setdiff1d(starts, first_starts.values.to_numpy(), assume_unique=True)
                steps = np.zeros(len(words) + 1, dtype=np.int64)
                steps[starts] += 1
                steps[starts + WINDOW_WORDS] -= 1
                stays = np.cumsum(steps[:-1]) == 0
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                texts.append(b" ".join(word for word, stay in zip(words, stays) if stay))
            kept = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(removed), kept],
                                             ["doc_id", "n_words", "n_removed", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    joined = rows.join(first, "doc", "left").select("doc.doc_id", "text", "first_starts")
    kept = joined.mapInArrow(remove, f"doc_id {id_type}, n_words long, n_removed long, text binary")
    return kept.withColumn("text", F.col("text").cast("string"))
