"""Encoding by distinct words gives the ids of encoding whole texts."""

import os
import random

import pyarrow as pa
import pytest

from sheetwise.llm.word_tokens import byte_level_encoder, piece_encoder

PARTS = ["the", "cat's", "it's", "É1a", "12,5%", "漢字", "\n", "\n\n", "\t", " ", "　", "▁", "_x▁y", "<|endoftext|>",
         "<s>", "<0x41>", "\x00", "'", "'s", "!?", "½", "a\n", "\nb", "https://a.b/c?d=1", "", " ", "  "]


def made_up_texts(n=3000):
    rng = random.Random(5)
    sign = lambda: rng.choice([" ", " ", " ", "", "  "])
    texts = ["".join(rng.choice(PARTS) + sign() for _ in range(rng.choice([1, 2, 5, 30]))) for _ in range(n)]
    return [*texts, None, "", " ", "word " * 20_000 + "end", *PARTS]


def by_text(encoder, texts):
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    ends = sizes.cumsum()
    assert len(ids) == sizes.sum() and len(sizes) == len(texts)
    return [ids[end - size : end].tolist() for end, size in zip(ends, sizes, strict=True)]


@pytest.mark.parametrize("special_text", [True, False])
def test_byte_level_ids_equal_plain_encoding(special_text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = not special_text
    encoder, texts = byte_level_encoder(path, special_text), made_up_texts()
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert by_text(encoder, texts) == want
    assert (50256 in {i for ids in want for i in ids}) == special_text
    joined = [b"".join(encoder.token_bytes[i] for i in ids) for ids in want]
    assert joined == [(t or "").encode() for t in texts]


def test_piece_ids_equal_plain_encoding():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    encoder, texts = piece_encoder(path), [t or "" for t in made_up_texts()]
    assert by_text(encoder, [f" {t}" for t in texts]) == [plain.encode(t) for t in texts]


def test_many_distinct_words_after_an_empty_beginning():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["".join(random.Random(i).choices("abcdeé\n", k=i % 9 + 1)).strip() or "x" for i in range(30_000)]
    texts = [" ".join(texts[i : i + 7]) for i in range(0, len(texts), 7)]
    assert by_text(piece_encoder(path), [f" {t}" for t in texts]) == plain.encode(texts)


def test_no_texts():
    encoder = byte_level_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert by_text(encoder, []) == [] and by_text(encoder, [None]) == [[]]
