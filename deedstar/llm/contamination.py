"""Find benchmark items inside training documents.

The items form a small inverted index with BM25 weights.  Every document is cut
into overlapping passages, and each passage is a query.  Weights are scaled so
that an item scores 1 against itself; a passage must reach a share of that.

The search is block-max WAND, for all passages of a document together: items
are grouped into small blocks, each word knows its largest weight within every
block, and only blocks whose largest weights add up to the threshold are scored
item by item.  Words that most items share are left out of the sums and
allowed for in the threshold instead.  Items found this way are verified: their
five-word sequences must be in the passage, and so must the answer's words.

Items are indexed in parts of bounded size, each of which reads all documents,
so the index never outgrows a worker.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from deedstar.llm.texts import limit_batches, plain_text
from deedstar.session import reliable_checkpoint

K1, B = 1.2, 0.75
MIN_SCORE = 0.6
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
MIN_ANSWER_OVERLAP = 0.5
ITEMS_PER_BLOCK = 4
# Sums that are held at once: segments of a text times blocks of items.
MAX_SUMS = 4_000_000
# Characters of items that one index holds at most.
INDEX_CHARS = 10_000_000


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """All sequences of five words; a shorter text is one sequence."""
    return {tuple(words[i : i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


@dataclass
class ItemStatistics:
    """What word weights depend on, counted over all items, and not only over those of one index."""

    items: int
    mean_words: float
    frequency: dict[bytes, int]  # of every word in the index, the items that have it


class BenchmarkIndex:
    """BM25 index of items given as (id, question, answer)."""

    def __init__(self, items: list[tuple[object, str, str]], statistics: ItemStatistics):
        self.ids, self.questions, self.answers = [], [], []
        for item_id, question, answer in items:
            self.ids.append(item_id)
            self.questions.append(plain_text((question or "").encode()).split())
            self.answers.append(plain_text((answer or "").encode()).split())
        texts = [q + a for q, a in zip(self.questions, self.answers)]
        self.shingles = [shingles(words) for words in texts]
        self.longest = max(map(len, texts), default=0)
        mean, count, frequency = statistics.mean_words, statistics.items, statistics.frequency
        self.terms = {word: i for i, word in enumerate(frequency)}
        rarity = {w: math.log(1 + (count - n + 0.5) / (n + 0.5)) for w, n in frequency.items()}
        self.weights: list[dict[int, float]] = []  # per item, the weight of each of its terms
        for words in texts:
            length = K1 * (1 - B + B * len(words) / mean)
            raw = {w: rarity[w] * n * (K1 + 1) / (n + length) for w, n in Counter(words).items()}
            self.weights.append({self.terms[w]: x / sum(raw.values()) for w, x in raw.items()})
        self._fill_blocks(list(frequency.values()))

    def _fill_blocks(self, frequency: list[int]) -> None:
        """The largest weight of every term per block of items, without the most common terms.

        The terms left out make up at most half of the threshold in any item,
        so a passage must get the rest, ``needed``, from the others.
        """
        by_term: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for item, weights in enumerate(self.weights):
            for term, weight in weights.items():
                by_term[term].append((item, weight))
        common, most, left_out = np.zeros(len(self.weights)), 0.0, set()
        for term in sorted(by_term, key=lambda t: -frequency[t]):
            for item, weight in by_term[term]:
                common[item] += weight
            if common.max() > MIN_SCORE / 2:
                break
            left_out.add(term)
            most = float(common.max())
        self.needed = MIN_SCORE - most - 1e-9
        self.n_blocks = -(-len(self.weights) // ITEMS_PER_BLOCK)
        blocks, largest, counts = [], [], np.zeros(len(frequency) + 1, dtype=np.int64)
        for term in range(len(frequency)):
            per_block: dict[int, float] = defaultdict(float)
            for item, weight in by_term[term] if term not in left_out else ():
                per_block[item // ITEMS_PER_BLOCK] = max(per_block[item // ITEMS_PER_BLOCK], weight)
            counts[term] = len(per_block)
            blocks += per_block
            largest += per_block.values()
        self.counts, self.offsets = counts, np.cumsum(counts) - counts
        self.blocks, self.largest = np.array(blocks, dtype=np.int64), np.array(largest)

    def candidates(self, terms: np.ndarray, step: int) -> Iterator[tuple[int, int]]:
        """Pairs of passage and block that may reach the threshold; passage ``i`` spans segments ``i`` and ``i + 1``."""
        segments = -(-len(terms) // step)
        at_once = max(1, MAX_SUMS // max(1, self.n_blocks))
        for first in range(0, segments, at_once):
            part = terms[first * step : (first + at_once + 1) * step]
            n = self.counts[part]
            # The postings of each term, one after the other.
            postings = np.arange(n.sum()) + np.repeat(self.offsets[part] - (np.cumsum(n) - n), n)
            segment = np.repeat(np.arange(len(part)) // step, n)
            shape = (min(at_once, segments - first) + 1, self.n_blocks)
            sums = np.bincount(segment * self.n_blocks + self.blocks[postings], self.largest[postings], shape[0] * shape[1])
            sums = sums.reshape(shape)
            for passage, block in np.argwhere(sums[:-1] + sums[1:] >= self.needed).tolist():
                yield first + passage, block

    def overlap(self, item: int, passage: list[bytes]) -> float:
        """The share of the item's five-word sequences in the passage; 0 if its answer is missing."""
        answer = set(self.answers[item])
        if len(answer & set(passage)) < MIN_ANSWER_OVERLAP * len(answer):
            return 0.0
        wanted = self.shingles[item]
        size = min(SHINGLE_WORDS, len(next(iter(wanted))))
        present = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)}
        return len(wanted & present) / len(wanted)

    def leaks(self, text: bytes) -> dict[int, tuple[float, float]]:
        """Items found in a text, with the best score and overlap of its passages."""
        words = plain_text(text).split()
        if not words or not self.ids:
            return {}
        get, unknown = self.terms.get, len(self.terms)
        terms = np.fromiter(map(get, words, repeat(unknown)), np.int64, len(words))
        # Every run of words as long as the longest item lies within one passage.
        step = self.longest
        found: dict[int, tuple[float, float]] = {}
        for passage, block in self.candidates(terms, step):
            span = slice(passage * step, (passage + 2) * step)
            query = set(terms[span].tolist())
            for item in range(block * ITEMS_PER_BLOCK, min((block + 1) * ITEMS_PER_BLOCK, len(self.ids))):
                score = sum(weight for term, weight in self.weights[item].items() if term in query)
                if score >= MIN_SCORE:
                    overlap = self.overlap(item, words[span])
                    if overlap >= MIN_OVERLAP:
                        found[item] = max(found.get(item, (0.0, 0.0)), (score, overlap))
        return found


@F.pandas_udf(ArrayType(StringType()))
def _item_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: plain_text(text.encode()).decode().split())


def _index_blocks(items: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes over blocks of items, each within ``INDEX_CHARS``; items without words are left out.

    Words are weighted by all items, so the number of blocks changes no score.
    """
    text = F.concat_ws(" ", "question", "answer")
    chars = items.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = math.ceil(2 * chars / INDEX_CHARS) if chars > INDEX_CHARS else 1
    block = F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)).alias("block")
    worded = reliable_checkpoint(items.select("item_id", "question", "answer", block, _item_words(text).alias("words")))
    worded = worded.where(F.size("words") > 0)
    count, mean = worded.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    words = worded.select("block", F.explode(F.array_distinct("words")).alias("word"))
    frequency = words.groupBy("word").agg(F.count(F.lit(1)).alias("items"), F.collect_set("block").alias("blocks"))
    frequency = reliable_checkpoint(frequency) if blocks > 1 else frequency
    for i in range(blocks):
        rows = worded.where(F.col("block") == i).select("item_id", "question", "answer").collect()
        own = frequency.where(F.array_contains("blocks", F.lit(i).cast("long"))).select("word", "items").collect()
        statistics = ItemStatistics(count, mean or 0.0, {word.encode(): n for word, n in sorted(map(tuple, own))})
        yield BenchmarkIndex([tuple(r) for r in rows], statistics)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id``, ``item_id``, ``score``, ``overlap``.

    ``items`` has ``item_id``, ``question`` and ``answer``; either text may be
    NULL, and items without words are never found.  Case and ASCII punctuation
    are ignored.  NULL and empty documents contain nothing; repeated documents
    are reported each.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("binary"))
    doc_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    found = None
    for index in _index_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                hits = [
                    (row, index.ids[item], *values)
                    for row, text in enumerate(batch.column(1).to_pylist()) if text
                    for item, values in index.leaks(text).items()
                ]
                if hits:
                    row, item_ids, scores, overlaps = map(list, zip(*hits))
                    columns = [batch.column(0).take(pa.array(row)), *map(pa.array, (item_ids, scores, overlaps))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "overlap"])

        part = rows.mapInArrow(search, f"doc_id {doc_type}, item_id {item_type}, score double, overlap double")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, judged where they lie, without a join."""
    limit_batches(docs.sparkSession)

    def leaks(shared: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def found(texts: pd.Series) -> pd.Series:
            return texts.map(lambda text: bool(text) and bool(shared.value.leaks(text)))

        return found(F.col("text").cast("binary"))

    for index in _index_blocks(items):
        docs = docs.where(~leaks(docs.sparkSession.sparkContext.broadcast(index)))
    return docs
