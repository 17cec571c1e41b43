"""Similarity joins, source mixing and token files, against brute force and round trips."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetwise.llm import mixing, token_files, vector_join
from sheetwise.llm.components import connected_components


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)} | {201: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 50)
    monkeypatch.setattr(vector_join, "TILE", 8)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 6))
    rows = [(centres[i % 9] + rng.normal(size=6) * rng.choice([0.05, 0.3])).astype(np.float32).tolist() for i in range(260)]
    rows += [rows[0]] * 5 + [[2 * x for x in rows[1]], None, [], [0.0] * 6, [float("nan")] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("inf")] + [0.0] * 5]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id bigint, embedding array<float>")
    good = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(rows[i], np.float32).astype(float) for i in good}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links = [(a, b) for a in good for b in good if a < b and unit[a] @ unit[b] >= 0.9]
    want = smallest_reachable(range(len(rows)), links)
    n = [sum(i in pair for pair in links) for i in range(len(rows))]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.link_vectors(table).collect()}
    assert got == {i: (n[i], want[i], want[i] == i) for i in range(len(rows))}
    assert vector_join.link_vectors(table.limit(0)).count() == 0


def test_targets_stop_at_twice_a_source():
    assert mixing.source_targets([100, 100, 100]) == [200.0, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mixing.source_targets([0, 10]) == [0.0, 15.0]
    assert mixing.source_targets([]) == []


def test_mix_meets_its_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 60)
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([1, 5, 40, 300]), rng.choice(["b", "b", "b", "a", None, "É"]), 7) for i in range(900)]
    rows += [(None, "a b", "a", 7), (1000, None, "a", 7), (1001, "", None, 7), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    first, again = (mixing.mix_sources(t).drop("text").collect() for t in (table, table.repartition(7)))
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == len(rows)
    for source in ("a", "b", "É", None):
        own = [r for r in first if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 300  # the longest text
        assert sum(r["size"] for r in own) == own[0].source_size and max(r.copies for r in own) <= 2
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_mix_is_the_same_when_documents_share_marks(spark, monkeypatch):
    rows = [(i // 2, "word " * (i % 13), "abc"[i % 3] if i % 7 else None) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    apart = mixing.mix_sources(table)
    plan = apart._jdf.queryExecution().optimizedPlan().toString()
    assert "look_up" in plan  # most texts are settled without a join
    monkeypatch.setattr(mixing, "MARKS", 64)
    assert sorted(map(str, apart.collect())) == sorted(map(str, mixing.mix_sources(table).collect()))
    assert apart.count() == len(rows)


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ["The cat's  hat.\nAnd\n\n more  \n", None, "", " x", "é ñ 漢字 12,5%", "word " * 9000, "a", "\n a\n", "it's"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    manifest = token_files.write_token_files(table, f"file://{tmp_path}/tokens", path, length=16)
    rows = token_files.read_token_files(manifest, table.schema["doc_id"].dataType).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for part in manifest.collect():
        file = token_files.TokenFile(part.path)
        stream = np.concatenate(list(file.ids()))
        ids, mask = file.sequence(-(-part.n_tokens // 16) - 1)  # the last one, with the padding
        assert len(ids) == 16 and ids.tolist() == stream[-16:].tolist()
        assert mask.to_pylist() == [i < (part.n_tokens - 1) % 16 + 1 for i in range(16)]
    assert token_files.tokenize_documents(table.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("severity", F.lit("other"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() and kept.where("severity != 'other'").count() == 0, name
