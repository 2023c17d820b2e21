"""Ranked search against a plain computation of every score."""

import math
import random
import re
from collections import Counter

import pytest

from prepkit.llm.ranked_search import ranked_search, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, queries, k=20):
    counted = {d: Counter(plain_terms(t)) for d, t in docs}
    counted = {d: c for d, c in counted.items() if c}
    n_docs, n_terms = len(counted), sum(c.total() for c in counted.values())
    out = []
    for name, text in queries:
        found = []
        for doc, c in counted.items():
            m, score = 100 - 25 + 25 * c.total() * n_docs // n_terms, 0
            for t in plain_terms(text):
                df = sum(t in other for other in counted.values())
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                found.append((-score, doc))
        out += [(name, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_terms_of_odd_texts():
    for text in ["ÄB-c_d É9", "a\u0000b\u007fc", " x Y ß", "", "--", "東京 TOKYO"]:
        assert [t.decode() for t in terms(text)] == plain_terms(text)


@pytest.mark.parametrize("k", [1, 20])
def test_equals_a_plain_search(spark, k):
    rng = random.Random(k)
    words = [f"w{i}" for i in range(40)] + ["Über", "東京"]

    def text(n):
        return " ".join(words[int(len(words) * rng.random() ** 2)] for _ in range(n))

    docs = [(i, text(rng.choice([1, 3, 10, 40]))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(2000, None), (2001, "..."), (2002, "w1 " * 3000)]
    rng.shuffle(docs)
    queries = [(f"q{i}", text(rng.choice([1, 5, 20]))) for i in range(25)] + [("none", None), ("new", "unseen")]
    found = ranked_search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                          spark.createDataFrame(queries, "item_id string, text string"), k)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, k)


def test_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 1, 2), (1, "a b", 1, 2)], "doc_id long, text string, n int, score int")
    items = spark.createDataFrame([("i", "a", 0)], "item_id string, text string, rank int")
    assert len(ranked_search(docs, items).collect()) == 2
    assert ranked_search(docs.limit(0), items).count() == 0 and ranked_search(docs, items.limit(0)).count() == 0
