"""Repeated passages, the manifest and lexical search against brute-force versions, on small invented rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deedstar.llm import lexical_search, merkle, queries, substrings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n, vocabulary=300):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: shared passages, copies, loops, and NULL, empty, blank, short and very long texts."""
    shared = [prose(900 + i, n) for i, n in enumerate([19, 20, 21, 60, 300])]
    rng = random.Random(7)
    texts = []
    for i in range(150):
        parts = [prose(i, rng.randrange(0, 90)), *rng.sample(shared, rng.randrange(0, 3)), prose(1000 + i, rng.randrange(0, 40))]
        texts.append("\n ".join(parts))
    texts += [None, "", " \t\n", "one", "a b " * 30, "same " * 500, texts[3], texts[3], prose(5, 60_000), "x" * 300_000,
              "Ünïcödé 漢字 w1 W1, w2"]
    langs = ["en", "de", None, "é", "fr"]
    docs = [(i * 3 + 1, text, langs[min(i % 7, 4)], None if i % 5 == 0 else f"s{i % 3}", None if i % 11 == 0 else i)
            for i, text in enumerate(texts)]
    rng.shuffle(docs)
    return docs


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    items = [(i, prose(i, 12) + " w1 w1") for i in range(30)] + [(30, None), (31, ""), (32, "unheard of"), (33, prose(5, 200))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_repeated_passages_match_brute_force(spark, folder, rows):
    docs = sorted((doc_id, (text or "").split()) for doc_id, text, *_ in rows)
    seen, expected = set(), {}
    for doc_id, words in docs:
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[doc_id] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    result = queries.unrepeated_documents(spark, folder)
    assert result.dtypes == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")]
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == expected
    assert sum(n for _, n, _ in expected.values()) > 5000


def test_repeated_ids_and_missing_ids_keep_one_copy(spark):
    passage = prose(1, 40)
    docs = spark.createDataFrame([(None, passage), (2, passage), (2, "before " + passage), (2, passage)], "doc_id long, text string")
    docs = docs.select("*", *[F.lit(1).alias(c) for c in ("doc", "start", "first", "first_starts", "n_words")])
    kept = Counter((r.doc_id, r.n_removed) for r in substrings.remove_repeats(docs).collect())
    assert kept[None, 40] == 1 and sum(kept.values()) == 4
    # Rows with the same id and text are one document; either it or the longer text comes first.
    assert kept in (Counter({(None, 40): 1, (2, 0): 2, (2, 40): 1}), Counter({(None, 40): 1, (2, 0): 1, (2, 40): 2}))
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """The root over nodes, and for each of them the siblings on the way up as (left, right) pairs."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at - at % fanout
            proofs[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + fanout])))
            place[i] = at // fanout
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def manifest(leaves, fanout):
    """Brute force over {tree: [(doc_id, leaf, changed)]}: {doc_id: (leaf, subroot, root, proof, folded root)}."""
    names = sorted(leaves, key=lambda t: b"" if t is None else b"1" + t.encode())
    subroots, below = {}, {}
    for tree in names:
        subroots[tree], below[tree] = climb([leaf for _, leaf, _ in sorted(leaves[tree])], fanout)
    root, above = climb([subroots[tree] for tree in names], fanout)
    out = {}
    for tree, over in zip(names, above):
        for (doc_id, leaf, changed), path in zip(sorted(leaves[tree]), below[tree]):
            folded = changed
            for left, right in path + over:
                folded = digest(left, folded, right)
            out[doc_id] = (leaf, subroots[tree], root, "".join(a + b for a, b in path + over), folded)
    return out


def test_manifest_matches_brute_force(spark, folder, rows):
    def leaf(doc_id, text, lang, source, n_chars):
        values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])

    leaves = defaultdict(list)
    for row in rows:
        tampered = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
        leaves[row[2]].append((row[0], leaf(*row), leaf(*row[:4], row[4] + 1) if tampered else leaf(*row)))
    expected = {doc_id: (*values[:3], digest(values[3]), values[4], values[4] == values[2])
                for doc_id, values in manifest(leaves, 2).items()}
    result = queries.document_manifest(spark, folder)
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = {r[0]: tuple(r)[1:] for r in result.collect()}
    assert got == expected
    assert 5 < sum(not values[-1] for values in got.values()) < 60


@pytest.mark.parametrize("fanout,levels,sizes", [(2, 1, [1, 1]), (2, 2, [9, 1, 4, 5]), (3, 1, [10, 3, 28]), (4, 2, [1])])
def test_manifest_of_any_shape(spark, fanout, levels, sizes):
    leaves = {f"t{t}": [(100 * t + i, digest(f"{t},{i}"), digest(f"new {t},{i}")) for i in range(n)] for t, n in enumerate(sizes)}
    table = spark.createDataFrame([(t, *leaf) for t, own in leaves.items() for leaf in own],
                                  "tree string, doc_id long, leaf string, changed string")
    got = {r.doc_id: (r.leaf, r.subroot, r.root, "".join(r.proof), r.folded_root)
           for r in merkle.prove_rows(table, fanout, levels).collect()}
    assert got == manifest(leaves, fanout)
    assert merkle.prove_rows(table.limit(0), fanout, levels).count() == 0


def ranking(docs, items, top):
    def terms(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)

    found = {doc_id: Counter(terms(text)) for doc_id, text, *_ in docs}
    n_docs, total = sum(bool(c) for c in found.values()), sum(c.total() for c in found.values())
    holding = Counter(term for counts in found.values() for term in counts)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in found.items():
            m, score = 25 + 75 * counts.total() * n_docs // total, 0
            for term in terms(text):
                weight, tf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1))), counts[term]
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            scores.append((-score, doc_id))
        out += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:top]) if score]
    return sorted(out)


def test_search_matches_brute_force(spark, folder, rows, monkeypatch):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    result = queries.benchmark_neighbors(spark, folder)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, result.collect())) == ranking(rows, items, 10)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 500)  # several parts
    assert sorted(map(tuple, queries.benchmark_neighbors(spark, folder).collect())) == ranking(rows, items, 10)


def test_search_ends_early_and_keeps_ties():
    """Documents with the same score rank by id, also when their groups come in another order."""
    texts = [b"rare common"] * 3 + [b"common"] * 50 + [b"common rare"] * 9
    ids = list(range(len(texts)))[::-1]
    wanted = lexical_search.Queries([(1, b"rare common")])
    sizes, at, terms, counts = wanted.matches(texts)
    corpus = lexical_search.Corpus(len(texts), int(sizes.sum()), lexical_search.np.array([12, 62]))
    added = corpus.scores(sizes[at], terms, counts)
    best = lexical_search.Best(10)
    postings = [(at[terms == t], added[terms == t]) for t in wanted.terms[0][0]]
    lexical_search.search_block(ids, postings, wanted.terms[0][1], best)
    assert [doc_id for _, _, doc_id in best.found] == [*range(9), ids[2]]


def test_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "w1"), (1, "w1"), (1, "w1"), (2, None)], "doc_id long, text string").withColumn("score", F.lit(0))
    items = spark.createDataFrame([(7, "W1!"), (7, "W1!"), (None, "w1")], "item_id long, text string").withColumn("rank", F.lit(0))
    got = lexical_search.rank_documents(docs, items).collect()
    assert Counter((r.item_id, r["rank"], r.doc_id) for r in got) == Counter(
        {(7, 1, 1): 2, (7, 2, 1): 2, (7, 3, None): 2, (None, 1, 1): 1, (None, 2, 1): 1, (None, 3, None): 1})
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
