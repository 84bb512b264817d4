"""Lexical search and spelling variants against brute force.  All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import lexical_search
from candlewick.llm.lexical_search import best_documents
from candlewick.llm.spelling_variants import Acceptor, spelling_variants

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, text string, score string, word string, item string"


def fold(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def sentences(seed, n, words):
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 4))) for _ in range(80)]
    return [" ".join(pick.choice(vocabulary[: pick.choice((8, 80))]) for _ in range(pick.randint(0, words))) for _ in range(n)]


def ranking(documents, items, most):
    """Every document scored for every item, as (item, rank, doc_id, score)."""
    counts = [(doc, Counter(TERM.findall(fold(text)))) for doc, text in documents]
    n, total = sum(bool(held) for _, held in counts), sum(sum(held.values()) for _, held in counts)
    holding = Counter(term for _, held in counts for term in held)
    out = set()
    for item, text in items:
        scores = []
        for doc, held in counts:
            norm = 10 + 90 * sum(held.values()) * n // total if total else 10
            weigh = lambda term: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
            score = sum(weigh(term) * (10**9 * held[term] // (1000 * held[term] + 8 * norm)) for term in set(TERM.findall(fold(text))))
            if score and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return out


@pytest.fixture(scope="module")
def corpus():
    texts = sentences(1, 300, 40)
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "a" * 100_000 + " abc"), (903, " ".join(texts)), (None, texts[5]), (904, texts[5]), (905, "Ab AB ab -- É é")]
    return [*rows, *((1000 + i, texts[7]) for i in range(40))]


@pytest.mark.parametrize(("most", "block_bytes"), [(10, 8 << 20), (3, 200)])
def test_search_ranks_as_brute_force(spark, corpus, monkeypatch, most, block_bytes):
    monkeypatch.setattr(lexical_search, "TREE_TERMS", 500)
    items = [*enumerate(sentences(1, 12, 8)), (50, "AB é"), (51, None), (52, ""), (53, "nowhere else"), (None, "abc")]
    documents = spark.createDataFrame([(doc, text, "x", "y", "z") for doc, text in corpus], COLUMNS).repartition(5)
    queries = spark.createDataFrame([(*items[0], 1), *((*item, 2) for item in items)], "item_id long, text string, doc_id int")
    found = [tuple(row) for row in best_documents(documents, queries, most, block_bytes).collect()]
    assert len(found) == len(set(found))
    assert set(found) == ranking(corpus, items, most)


def test_search_of_empty_tables(spark, corpus):
    documents = spark.createDataFrame(corpus, "doc_id long, text string")
    queries = spark.createDataFrame([("x", "abc")], "item_id string, text string")
    assert best_documents(documents, queries.where("false")).count() == 0
    assert best_documents(documents.where("false"), queries).count() == 0
    assert best_documents(documents, queries).schema["item_id"].dataType.simpleString() == "string"


def test_document_tree_has_every_document_once():
    pick = random.Random(3)
    vectors = [sorted(pick.sample(range(6), pick.randint(0, 5))) for _ in range(200)]
    terms = np.array([term for vector in vectors for term in vector])
    tree = lexical_search.DocumentTree(np.arange(200), np.ones(200, int), np.array([len(x) for x in vectors]), terms, terms + 1)
    seen, stack = [], [(0, 200)]
    while stack:
        low, high = stack.pop()
        if high - low == 1:
            seen.append(int(tree.ids[low]))
            assert tree.terms[tree.first[low] : tree.first[high]].tolist() == vectors[seen[-1]]
            continue
        starts = tree.children(low, high)
        assert starts[0] == low and starts[-1] == high and len(starts) > 2
        stack.extend(zip(starts, starts[1:]))
    assert sorted(seen) == list(range(200))


def edits(a, b):
    """Whether two words are exactly one added, left out or replaced letter apart."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_acceptor_pairs_words_one_edit_apart():
    pick = random.Random(4)
    for _ in range(60):
        words = sorted({"".join(pick.choice("abé") for _ in range(pick.randint(0, 5))) for _ in range(40)})
        found = [frozenset(pair) for pair in Acceptor(words).one_edit_apart()]
        assert len(found) == len(set(found))
        assert set(found) == {frozenset((a, b)) for a in words for b in words if edits(a, b)}


def test_acceptor_shares_equal_endings():
    assert len(Acceptor(sorted(a + "ending" for a in "abcdefgh")).arcs) == 8


def test_variants_equal_brute_force(spark):
    pick = random.Random(6)
    words = ["".join(pick.choice("abÀé") for _ in range(pick.randint(4, 8))) for _ in range(250)]
    long = "a" * 30_000 + "x" + "b" * 30_000
    texts = [" ".join(pick.choice(words[: pick.choice((20, 250))]) for _ in range(200)) for _ in range(40)]
    texts += [None, "", "BÀÀÀB-bÀÀÀB1bÀÀÀb", *[long, long.replace("x", "y")] * 3, *[long] * 6, "xwordĀxword xword", "Ésprit ésprit", "zzaaa " * 3 + "zzaab " * 7 + "zzaeb " * 20]
    counts = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]{5,}", fold(text)))
    counts = {word: n for word, n in counts.items() if n >= 3}
    want = {}
    for word, n in counts.items():
        near = [other for other in counts if abs(len(other) - len(word)) < 2 and other != word and (len(word) < 100 or len(other) > 100) and edits(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        want[word] = best if best and counts[best] >= 2 * n else None, n, len(near)
    documents = spark.createDataFrame([(text, 1) for text in texts], "text string, n int").repartition(4)
    rows = spelling_variants(documents).collect()
    assert len(rows) == len(counts)
    assert {row["word"]: (row["form"], row["n"], row["n_near"]) for row in rows} == want
    for row in rows:
        root = row["word"]
        while want[root][0]:
            root = want[root][0]
        assert row["root"] == root
        assert row["form_n"] == (counts[row["form"]] if row["form"] else None)
    assert any(want[row["form"]][0] for row in rows if row["form"])
    assert spelling_variants(documents.where(F.lit(False))).count() == 0


def test_variants_need_rising_counts(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("a",)], "text string"), times=1)
