"""Token alignment against character-by-character brute force."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

from sheetwise.llm import token_alignment
from sheetwise.llm.word_tokens import byte_level_alphabet
from tests.llm.test_word_tokens import made_up_texts


def brute_force(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = byte_level_alphabet()
    found = []
    for text in texts:
        a = b = []
        if text:
            a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        ends = [list(accumulate(len(t) for _, t in side)) for side in (a, b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [
            [[i for (i, _), e in zip(side, es, strict=True) if low < e <= high] for side, es in zip((a, b), ends, strict=True)]
            for low, high in zip([0, *cuts], cuts, strict=False)
        ]
        spans = [[(e - len(t), e) for (_, t), e in zip(side, es, strict=True)] for side, es in zip((a, b), ends, strict=True)]
        overlapping = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]] if len(a) < 300 else None
        found.append((a, b, groups, overlapping))
    return found


def test_alignment_equals_brute_force(spark):
    texts = [*(t for t in made_up_texts(300) if len(t or "") < 5000), "long " * 800, "<|endoftext|> is text", "naïve Überraschung 漢字 🙂"]
    rows = [(i, t, "x") for i, t in enumerate([*texts, texts[3]])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, N_A string").repartition(3)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    want = brute_force(t for _, t, _ in rows)
    links = [[(g[0][-1], g[1][-1]) for g in groups] for _, _, groups, _ in want]
    counts = Counter(pair for doc in links for pair in doc)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))

    for row in token_alignment.align_tokens(docs, *paths).collect():
        a, b, groups, overlapping = want[row.doc_id]
        assert row.first_ids == [i for i, _ in a] and row.second_ids == [i for i, _ in b]
        assert [*zip(row.first_in_group, row.second_in_group, strict=True)] == [(len(x), len(y)) for x, y in groups]
        if overlapping is not None:
            assert [*zip(row.first_overlaps, row.second_overlaps, strict=True)] == overlapping

    for row in token_alignment.summarize_alignment(docs, *paths).collect():
        a, b, groups, _ = want[row.doc_id]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        own = links[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(own))
        assert row.n_best == sum(counts[p] == best[p[1]] for p in own) and row.count_sum == sum(counts[p] for p in own)
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_no_documents(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    for align in (token_alignment.summarize_alignment, token_alignment.align_tokens):
        assert align(docs.limit(0), *paths).count() == 0
    rows = token_alignment.summarize_alignment(docs, *paths).drop("doc_id").collect()
    assert [sorted(map(str, r)) for r in rows] == [["", "0", "0", "0", "0", "0", "0"]] * 2
