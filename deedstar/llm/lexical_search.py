"""Rank all documents for text queries by their words, with exact integer scores.

A term's weight grows with its rarity; within a document a term counts the more,
the more often it occurs and the shorter the document is.  One pass counts the
documents that hold each query term, a second one ranks.

Documents are ranked in blocks.  Within a block every query term has a bitmap of
the documents that hold it, and the bitmaps of a query's terms give each document a
mask of the terms that it matches.  Documents with the same mask form a group.
What a group can score at most follows from the mask alone, so groups are scored
from the highest such bound downwards, and the search of a block ends where the
bound falls below the last of the best documents found so far.

Queries are read in parts of bounded size; each part reads all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedstar.llm.texts import limit_batches

TOP = 10
# Documents that are ranked together.
BLOCK_DOCUMENTS = 4096
# Characters of queries that are searched in one pass over the documents.
QUERY_CHARS = 10_000_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = bytes(
    ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else 32 if c < 128 else c for c in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


class Queries:
    """The terms of a set of queries, numbered, with the terms of each query and how often it has them."""

    def __init__(self, rows: list[tuple[object, bytes | None]]):
        self.ids = [query_id for query_id, _ in rows]
        self.numbers: dict[bytes, int] = {}
        self.terms: list[tuple[np.ndarray, np.ndarray]] = []
        for _, text in rows:
            counts = Counter(terms_of(text))
            numbers = [self.numbers.setdefault(term, len(self.numbers)) for term in counts]
            self.terms.append((np.array(numbers, dtype=np.int64), np.array(list(counts.values()), dtype=np.int64)))

    def matches(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms per text, and the query terms in texts: the text, the term, and how often, ordered by term."""
        sizes, found = [], []
        for row, text in enumerate(texts):
            words = terms_of(text)
            sizes.append(len(words))
            known = np.fromiter((n for n in map(self.numbers.get, words) if n is not None), np.int64)
            found.append(known * len(texts) + row)
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        return np.array(sizes, dtype=np.int64), keys % len(texts), keys // len(texts), counts


class Corpus:
    """What scores need to know of all documents: their number, their terms, and the weight of each query term."""

    def __init__(self, documents: int, terms: int, holding: np.ndarray):
        self.documents, self.terms = documents, terms
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()],
                                dtype=np.int64)

    def scores(self, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What one occurrence of a query term adds to the score of a document with ``sizes`` terms that has it ``counts`` times."""
        length = 25 + 75 * sizes * self.documents // self.terms
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length))


def corpus_statistics(docs: DataFrame, queries: Queries) -> Corpus:
    """Counts over all documents; only totals per query term reach the driver."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        holding = np.zeros(len(shared.value.numbers), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                sizes, _, found, _ = shared.value.matches(batch.column(1).to_pylist())
                documents, terms = documents + int((sizes > 0).sum()), terms + int(sizes.sum())
                holding += np.bincount(found, minlength=len(holding))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held, [-1, -2])), pa.array(np.append(holding[held], [documents, terms]))], ["term", "n"]
        )

    counted = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {row["term"]: row["n"] for row in counted.collect()}
    holding = np.array([totals.get(term, 0) for term in range(len(queries.numbers))], dtype=np.int64)
    return Corpus(totals.get(-1, 0), max(1, totals.get(-2, 0)), holding)


class Best:
    """The best documents of one query so far, highest score first, equal scores by id, NULL last."""

    def __init__(self, top: int):
        self.top = top
        self.found: list[tuple[int, bool, object]] = []

    @property
    def needed(self) -> int:
        """The least score that can still enter."""
        return -self.found[-1][0] if len(self.found) == self.top else 1

    def add(self, scores: np.ndarray, documents: np.ndarray, ids: list) -> None:
        enough = scores >= self.needed
        named = [(score, ids[i]) for score, i in zip(scores[enough].tolist(), documents[enough].tolist())]
        found = self.found + [(-score, doc_id is None, doc_id) for score, doc_id in named]
        self.found = sorted(found, key=lambda hit: (hit[0], hit[1], 0 if hit[1] else hit[2]))[: self.top]


def search_block(ids: list, postings: list[tuple[np.ndarray, np.ndarray]], repeats: np.ndarray, best: Best) -> None:
    """Add the best documents of a block to ``best``.

    ``postings`` has, for every term of the query, the documents that hold it and
    what one occurrence adds to their scores; ``repeats`` says how often the query
    has the term.
    """
    words = -(-len(postings) // 64)
    masks = np.zeros((words, len(ids)), dtype=np.uint64)
    for i, (holders, _) in enumerate(postings):
        masks[i // 64, holders] |= np.uint64(1 << (i % 64))
    matched = np.flatnonzero(masks.any(axis=0))
    if not len(matched):
        return
    order = matched[np.lexsort(masks[:, matched])]
    new = np.append(True, (masks[:, order[1:]] != masks[:, order[:-1]]).any(axis=0))
    groups = np.flatnonzero(new)
    distinct = masks[:, order[groups]]
    bounds = np.zeros(len(groups), dtype=np.int64)
    for i, (holders, added) in enumerate(postings):
        if len(holders):
            has = distinct[i // 64] >> np.uint64(i % 64) & np.uint64(1)
            bounds += has.astype(np.int64) * (added.max() * repeats[i])
    ends = np.append(groups[1:], len(order))
    by_bound = np.argsort(-bounds, kind="stable")
    scores = np.zeros(len(ids), dtype=np.int64)
    at = 0
    while at < len(by_bound) and bounds[by_bound[at]] >= best.needed:
        # Groups are small, so some of them are scored together.
        some = by_bound[at : at + 64]
        some = some[bounds[some] >= best.needed]
        members = np.concatenate([order[groups[g] : ends[g]] for g in some])
        scores[members] = 0
        inside = np.zeros(len(ids), dtype=bool)
        inside[members] = True
        for (holders, added), n in zip(postings, repeats.tolist()):
            chosen = inside[holders]
            scores[holders[chosen]] += added[chosen] * n
        best.add(scores[members], members, ids)
        at += 64


def _search_part(docs: DataFrame, queries: Queries, id_type: str, top: int) -> DataFrame:
    corpus = corpus_statistics(docs, queries)
    shared = docs.sparkSession.sparkContext.broadcast((queries, corpus))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus = shared.value
        best = [Best(top) for _ in queries.ids]

        def rank(ids: list, texts: list) -> None:
            sizes, rows, terms, counts = queries.matches(texts)
            added = corpus.scores(sizes[rows], terms, counts)
            edges = np.searchsorted(terms, np.arange(len(queries.numbers) + 1))
            for (own, repeats), found in zip(queries.terms, best):
                postings = [(rows[edges[t] : edges[t + 1]], added[edges[t] : edges[t + 1]]) for t in own]
                if postings:
                    search_block(ids, postings, repeats, found)

        ids, texts = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            texts += batch.column(1).to_pylist()
            if len(ids) >= BLOCK_DOCUMENTS:
                rank(ids, texts)
                ids, texts = [], []
        if ids:
            rank(ids, texts)
        hits = [(i, doc_id, -score) for i, found in enumerate(best) for score, _, doc_id in found.found]
        if hits:
            query, doc_ids, scores = map(list, zip(*hits))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int32()), pa.array(doc_ids, batch.schema.field(0).type), pa.array(scores, pa.int64())],
                ["query", "doc_id", "score"],
            )

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    hits = docs.mapInArrow(search, f"query int, doc_id {doc_type}, score long")
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {id_type}")
    # Every task names a few hits a query.  Two steps keep the last one small for any number of tasks.
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    some = Window.partitionBy("query", F.pmod(F.hash("doc_id"), F.lit(256))).orderBy(*order)
    ranked = hits.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).join(names, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of every item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``items`` has ``item_id`` and ``text``, the query.  Only scores above 0 count;
    equal scores rank by ``doc_id``, NULL last.  Every row is a document and every
    item a query of its own, repeated ones too.  NULL and empty texts have no terms:
    such documents are never found, and such items find nothing.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    wanted = items.select("item_id", F.col("text").cast("binary").alias("text"))
    chars = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(2 * chars / QUERY_CHARS) if chars > QUERY_CHARS else 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    id_type = items.schema["item_id"].dataType.simpleString()
    found = None
    for i in range(parts):
        queries = Queries([tuple(row) for row in wanted.where(part == i).collect()])
        ranked = _search_part(rows, queries, id_type, top)
        found = ranked if found is None else found.unionByName(ranked)
    return found
