"""Corpus operators on small made-up texts, against brute force where there is one."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetwise.llm import decontamination, language_id, license_scan, line_dedup, toxicity, url_filter

DOCS = "doc_id bigint, text string, n_words string"  # n_words clashes with a result
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def docs(spark, *texts, schema=DOCS):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], schema)


def test_license_phrases_and_statements(spark):
    long = "word " * 50_000 + "Under the MIT License. under the mit  license"
    texts = [
        None, "", "no licence here", "UNDER-the MIT license!", long, "Apache License, Version 2.0", "CC BY-NC 4.0 and under the MIT license",
        "This work is licensed under the GNU General Public License, version 3.",
        "licensed under the GNU General Public licence", "apache license version 3", "under the mit license" ,"under the mit license",
    ]
    rows = license_scan.scan_licenses(docs(spark, *texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ws = words(text)
        places = [
            (i, t.label)
            for t in license_scan.PHRASES
            for i in range(len(ws))
            if ws[i : i + len(t.text.split())] == t.text.split()
        ]
        assert row.n_words == len(ws)
        assert sorted((m.start, m.label) for m in row.license_matches if m.exact) == sorted(places)
    assert [m.label for m in rows[7].license_matches] == ["gpl-3"]
    assert not rows[8].license_matches
    assert license_scan.scan_licenses(docs(spark).limit(0)).count() == 0


def windows(ws, size=10):
    if not ws:
        return set()
    return {tuple(ws[i : i + size]) for i in range(max(1, len(ws) - size + 1))}


@pytest.mark.parametrize("block", [500_000, 20])
def test_overlaps_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 12, 30]))) for i in range(12)] + [(12, None), (13, ""), (1, "a b c a b"), (14, "É x")]
    texts = [text(rng.choice([2, 8, 60])) for _ in range(40)] + [None, "", "é x", "É,X", items[4][1]]
    found = decontamination.find_overlaps(docs(spark, *texts), spark.createDataFrame(items, "item_id bigint, text string"))
    for row in found.collect():
        ws, hit, hits = words(texts[row.doc_id]), set(), set()
        for item, body in items:
            for w in windows(words(body)):
                for i in range(len(ws) - len(w) + 1):
                    if tuple(ws[i : i + len(w)]) == w:
                        hit |= set(range(i, i + len(w)))
                        hits.add(item)
        got = {i for a, b in row.leaked_spans for i in range(a, b + 1)}
        assert (row.n_words, got, set(row.leaked_items)) == (len(ws), hit, hits)


def test_leaks_are_cut_and_covered_documents_dropped(spark):
    item = "one two three four five six seven eight nine ten eleven"
    own = "Before it, " * 12
    texts = [own + item.title() + "! After.", item, own, None, "", f"one two {item} three four five six seven eight nine ten eleven" + own]
    rows = decontamination.decontaminate(docs(spark, *texts), spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    kept = {r.doc_id: r.text for r in rows.collect()}
    assert kept == {0: own + "! After.", 2: own, 3: None, 4: "", 5: kept[5]}
    assert not windows(words(kept[5])) & windows(words(item))


def test_lines_shared_by_documents_are_dropped(spark):
    menu, footer = "Home | News | Contact us", "  All rights reserved, ÉCOLE  "
    texts = [f"{menu}\na\n{footer}", f"{menu.upper()}\n{menu}\nb", f"c\n \t{menu}\r", footer.lower(), footer + "\n", None, "", "short\nshort", menu]
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs(spark, *texts)).collect()}
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        assert (got[i].kept_text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert got[0].n_dropped == 1 and got[1].n_dropped == 2 and got[8].n_dropped == 0
    assert line_dedup.drop_shared_lines(docs(spark).limit(0)).count() == 0


def test_url_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        "http://A.Example.ORG/en/15?x=1": ("a.example.org", "/en/15", "example.org/en/1", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
        "https://x.com/FR/": ("x.com", "/FR/", None, "allow"),
        "https://x.com/fr/#/de/": ("x.com", "/fr/", "com/fr/", "allow"),
        "https://casino-win.x.com/en/": ("casino-win.x.com", "/en/", None, "block"),
        "https://casino-win.x.com/fr/": ("casino-win.x.com", "/fr/", "com/fr/", "allow"),
        "a://b://example.org/es/": ("b:", "//example.org/es/", None, "allow"),
        "": ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "x") for u in [*cases, None]], "url string, host string")
    rows = url_filter.judge_urls(df).collect()
    assert len(rows) == len(cases) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url], r.url


def test_languages_are_learnt(spark):
    rng = random.Random(5)
    made_up = {"aa": ["the", "thing", "was", "over", "there"], "bb": ["der", "nicht", "schon", "über", "und"]}
    rows = [(i, " ".join(rng.choices(made_up[lang], k=40)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    train = spark.createDataFrame([*rows, (None, "x", "aa"), (99, None, "aa"), (98, "x", None)], "doc_id bigint, text string, lang string")
    classifier = language_id.CompressionClassifier(language_id.sample_texts(train))
    texts = [" ".join(rng.choices(made_up[lang], k=30)).upper() for lang in ("aa", "bb")] + [None, "", "12 !? 3"]
    got = language_id.identify_language(docs(spark, *texts), classifier).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got) and got[0].sure and not got[2].sure


def test_leaks_from_several_blocks_of_items_count_together(spark, monkeypatch):
    a, b, rest = ([f"{c}{i}" for i in range(n)] for c, n in (("a", 12), ("b", 12), ("r", 60)))
    items = spark.createDataFrame([(1, " ".join(a)), (2, " ".join(b))], "item_id int, text string").coalesce(1)
    table = docs(
        spark,
        " ".join(a + rest[:16] + b),  # 30 % from each item
        " ".join(a[:6] + b + a[6:] + rest),  # the first item closes up once the second is cut
        " ".join(rest),
        None,
    )
    whole = decontamination.decontaminate(table, items).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 15)
    cut = decontamination.decontaminate(table, items)
    assert cut.columns == table.columns and cut.orderBy("doc_id").collect() == whole
    assert [(r.doc_id, (r.text or "").split(), r.n_words) for r in whole] == [(1, rest, "x"), (2, rest, "x"), (3, [], "x")]


def test_toxic_words_and_their_forms_are_learnt(spark):
    rng = random.Random(7)
    plain = [f"w{i}x" for i in range(300)]
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        # Made-up insults with changing endings.
        insults = [f"insult{rng.randrange(40)}" for _ in range(rng.choice([1, 5]))] if toxic else []
        rows.append((i, " ".join(rng.choices(plain, k=60) + insults), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = table.where("doc_id < 400").select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (5, None)], "a bigint, b int"))
    model = toxicity.train(table.select("doc_id", "text"), labels)
    got = toxicity.score_toxicity(table.where("doc_id >= 400").withColumnRenamed("toxic", "truth"), model).collect()
    assert all(r.toxic == bool(r.truth) for r in got)
    assert model.thresholds == tuple(sorted(model.thresholds)) and len(model.thresholds) == 2
    mild, severe = toxicity.score_toxicity(docs(spark, "w1x insult3", "insult1 insult2 insult5 insult6 insult9"), model).orderBy("doc_id").collect()
    assert mild.severity < severe.severity
    assert [r.toxic for r in toxicity.score_toxicity(docs(spark, None, ""), model).collect()] == [False, False]
    assert toxicity.train(table, labels.where("toxic = 0")).weights == {}


def test_severity_counts_toxic_features_only():
    # Feature 0 stands in toxic rows, feature 1 mostly in clean ones; row 2 is long.
    toxic = np.array([True, True, True, False, False])
    cells = [(0, 0, 3.0), (1, 0, 1.0), (2, 0, 1.0), (2, 1, 90.0), (3, 1, 5.0), (4, 1, 2.0)]
    evidence = toxicity.toxic_evidence(toxic, tuple(np.array(c) for c in zip(*cells, strict=True)))
    assert evidence.tolist() == [3, 1, 1, 0, 0]
    assert toxicity.severity_grades(toxic, evidence).tolist() == [2, 1, 1, 0, 0]
    nothing = tuple(np.array([], t) for t in (int, int, float))
    assert toxicity.toxic_evidence(toxic, nothing).tolist() == [0] * 5


def test_toxic_words_of_a_language_with_few_labels_are_learnt(spark):
    rng = random.Random(3)
    rows = []
    for i in range(500):
        # Made-up words: one row in ten is of a rare language with an insult of its own.
        rare, toxic = i % 10 == 0, i % 80 < 10
        plain = [f"{'r' if rare else 'c'}{rng.randrange(200)}x" for _ in range(40)]
        rows.append((i, " ".join(plain + ["schelm" if rare else "rogue"] * toxic), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    got = toxicity.score_toxicity(docs(spark, "r1x r2x schelm r3x", "c1x c2x rogue c3x", "r1x r2x r3x", "c1x c2x c3x"), model)
    assert [r.toxic for r in got.orderBy("doc_id").collect()] == [True, True, False, False]


def test_results_of_the_document_queries(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    found = decontamination.benchmark_overlaps(spark, folder).collect()
    clean = hashlib.sha256(b"").hexdigest()
    assert len(found) == n and all((r.items_sha256 == clean) == (r.n_items == 0) == (not r.contaminated) for r in found)
    assert line_dedup.document_shared_lines(spark, folder).count() == n
    licences = license_scan.document_licenses(spark, folder)
    assert licences.count() == n and licences.where(F.col("score").between(0, 1)).count() == n


def test_fractions_and_raised_digits_are_no_letters():
    classifier = language_id.CompressionClassifier({"en": [b"the house and the garden"], "de": [b"das haus und der garten"]})
    assert [classifier.classify(text)[0] for text in ("", "½ ² 12 _", "Ⅷ!")] == ["und"] * 3
    assert classifier.classify("½ the house")[0] == "en"
