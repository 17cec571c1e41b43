"""Spelling variants against comparing every word with every other."""

import random
from collections import Counter

import pytest

from sheetwise.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words, least_length, least_count):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


@pytest.mark.parametrize("alphabet", ["ab", "abcé𝒳"])
def test_variants_equal_brute_force(spark, alphabet):
    rng = random.Random(1)
    words = ["".join(rng.choice(alphabet) for _ in range(rng.choice([2, 3, 4, 5, 6]))) for _ in range(400)]
    words = [w for w in words for _ in range(int(rng.paretovariate(0.7)) % 300 + 1)] + [None, ""]
    words += ["x" * 90] * 3 + ["x" * 91] * 9 + ["x" * 45 + "y" + "x" * 45] * 40
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    got = spelling.group_spellings(table, least_length=3, least_count=2).collect()
    want = brute_force(words, 3, 2)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r.form and r.root != r.form for r in got)


def test_words_of_texts(spark):
    texts = [None, "", "Über-über ÀB1c d", "\n", "12 ½"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    assert [tuple(r) for r in spelling.words_in(docs).orderBy("doc_id", "word").collect()] == [(2, "c"), (2, "d"), (2, "Àb"), (2, "Über"), (2, "über")]
    assert spelling.document_spellings(docs).count() == 0 and spelling.document_spellings(docs.limit(0)).count() == 0
    docs = spark.createDataFrame([("Great great greet, GREAT great grt great",)] * 3, "text string")
    assert {(r.word, r.form) for r in spelling.document_spellings(docs).collect()} == {("great", None), ("greet", "great")}
