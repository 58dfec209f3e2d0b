"""The corpus pipeline and the jobs over landed tables, on a small invented corpus with known copies, leaks and insults."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from deedstar.llm import queries

LANGS = ["en", "de", "fr", "es"]
# Invented insults stand for toxic words.
INSULTS = ["grumblefink", "snotwaggle", "dratweasel"]
# An invented benchmark item: a question, and its answer as the last sentence.
QUESTION = "Which lantern did the harbour pilot of Quillmouth carry across the frozen estuary during the long winter of storms?"
ANSWER = "The green lantern with seven copper panes."
SHARDS = {f"shard-{i:05d}" for i in range(64)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, lang=0):
    """Invented prose; every language has words of its own letters."""
    rng = random.Random(seed)
    return " ".join("".join(chr(97 + 5 * lang + int(d)) for d in f"{rng.randrange(900):03d}") for _ in range(n))


@pytest.fixture(scope="module")
def docs():
    """Rows (doc_id, text, lang, source, n_chars) by id; every fourth of the first 600 is toxic."""
    texts = {}
    for i in range(600):
        words = prose(i, 80, i // 4 % 4).split()
        if i % 4 == 0:
            for at in random.Random(i).sample(range(80), 5):
                words[at] = INSULTS[at % 3]
        texts[i] = " ".join(words)
    texts[1000] = texts[1]
    texts[1001] = texts[2].upper()
    texts[1002] = f"{prose(7001, 60)} {QUESTION} {ANSWER} {prose(7002, 60)}"
    texts.update({1003: None, 1004: "", 1005: "a #tag b\n" * 40})
    return {i: (i, t, LANGS[i // 4 % 4] if i < 1000 else "en", "web", len(t or "")) for i, t in texts.items()}


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landed"))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(list(docs.values()), schema).repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(500)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, f"{QUESTION} {ANSWER}"), (2, "Who wound the clock of Brackenfold? Nobody ever did so.")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_pipeline_removes_what_it_should_and_nothing_else(spark, docs, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    rows = result.collect()
    copies = Counter(r.doc_id for r in rows)
    kept = set(copies)
    # One of each pair of copies stays, and one of the two documents without words.
    for pair in ({1, 1000}, {2, 1001}, {1003, 1004}):
        assert len(kept & pair) == 1
    once = {1, 1000, 2, 1001, 1003, 1004}
    assert kept - once == {i for i in range(600) if i % 4} - once | {1005}
    assert all((r.doc_id, r.text, r.lang, r.source, r.n_chars) == docs[r.doc_id] for r in rows)
    assert {r.shard for r in rows} <= SHARDS
    # All languages have equally many words; English is to have half of them.
    uses = {lang: sum(n for i, n in copies.items() if i < 600 and docs[i][2] == lang) for lang in LANGS}
    assert uses["en"] > uses["de"] >= uses["fr"] >= uses["es"]


def test_base_rules_of_quality_match_brute_force(spark, docs, folder):
    for r in queries.quality_rules(spark, folder).collect():
        text = docs[r.doc_id][1] or ""
        words = WORD.findall(text)
        starts = defaultdict(list)
        for i in range(len(words) - 2):
            starts[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for found in starts.values() if len(found) > 1 for i in found for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_predictions_name_their_fold_and_threshold(spark, docs, folder):
    toxic = queries.document_toxicity(spark, folder)
    assert toxic.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = toxic.collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    assert all(r.held_out == (fold(r.doc_id, 3) == 1) and r.predicted == int(r.score >= 0.7) for r in rows)
    assert {r.doc_id for r in rows if r.predicted} == {i for i in range(600) if i % 4 == 0}

    languages = queries.document_languages(spark, folder)
    assert languages.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    rows = {r.doc_id: r for r in languages.collect()}
    assert sorted(rows) == sorted(docs)
    assert all(r.held_out == (fold(i, 3) == 1) and 0 <= r.score <= 1 for i, r in rows.items())
    assert rows[1003].lang_pred == rows[1004].lang_pred == "und"
    assert sum(rows[i].lang_pred == docs[i][2] for i in range(600)) > 590


def test_likelihood_base_score_matches_brute_force(spark, docs, folder):
    def tokens(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]

    known = Counter(t for i, d in docs.items() if fold(i, 7) != 2 for t in tokens(d[1]))
    total, size = sum(known.values()), len(known)
    rows = queries.document_likelihood(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        mine = tokens(docs[r.doc_id][1])
        base = sum(math.log10((known[t] + 1) / (total + size + 1)) for t in mine)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            fold(r.doc_id, 7) == 2, len(mine), sum(t in known for t in mine), total
        )
        assert r.base_score == pytest.approx(base, rel=1e-6) and r.score < 0


def test_groups_leaks_and_shards_of_all_documents(spark, docs, folder):
    groups = {r.doc_id: r for r in queries.document_groups(spark, folder).collect()}
    assert sorted(groups) == sorted(docs)
    assert groups[1000].component_id == 1 and groups[1001].component_id == 2
    assert groups[1003].fingerprint == groups[1004].fingerprint == "0" * 16 and groups[1004].component_id == 1003
    leaks = queries.benchmark_leaks(spark, folder).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(1002, 1)}
    shards = queries.document_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in shards) == sorted(docs) and {r.shard for r in shards} <= SHARDS
