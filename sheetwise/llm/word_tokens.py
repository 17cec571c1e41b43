"""Encode texts through their distinct words.

Subword tokenizers never merge across a single space between two other
characters, so a text's tokens are those of its words, each with the space before
it.  A batch of texts repeats most of its words; each distinct one is encoded once
and its ids are copied to all its places.  Nothing is kept between batches, so
memory is bounded by the batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_A_TEXT = 200  # distinct words encoded as one text
TEXTS_A_CALL = 50

WHITE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

#: A space beside white space or at the end of a text may belong to a longer token.
TOUCHING_SPACES = f"{WHITE} | {WHITE}| $"


def take_ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``values[starts[i] : starts[i] + sizes[i]]``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@dataclass(frozen=True)
class Words:
    """Texts as numbers of distinct strings, which joined in order give the texts."""

    spaced: list[str]  # words that follow a space, without it
    others: list[str]  # beginnings of texts, and texts that must stay whole; numbered after the words
    place: np.ndarray  # the number of each string of each text
    first: np.ndarray  # where in ``place`` each text begins


def distinct_words(texts: pa.Array, uncut: str = TOUCHING_SPACES) -> Words:
    """Cut texts at their spaces; null counts as empty.  Those that match ``uncut`` stay whole."""
    texts = texts.fill_null("")
    whole = pc.match_substring_regex(texts, uncut)
    split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    first = split.offsets.to_numpy()[:-1].astype(np.int64)
    spaced = np.ones(len(split.values), bool)
    spaced[first] = False  # what stands before the first space has no space before it
    words = split.values.filter(pa.array(spaced)).dictionary_encode()
    others = pc.if_else(whole, texts, pc.list_element(split, 0)).dictionary_encode()
    place = np.empty(len(spaced), np.int64)
    place[spaced] = words.indices.to_numpy()
    place[first] = others.indices.to_numpy() + np.int64(len(words.dictionary))
    return Words(words.dictionary.to_pylist(), others.dictionary.to_pylist(), place, first)


def sums_by_text(values: np.ndarray, words: Words) -> np.ndarray:
    """Per text the sum over its strings."""
    return np.add.reduceat(values[words.place], words.first) if len(words.first) else np.empty(0, np.int64)


class WordEncoder:
    """A tokenizer that encodes the distinct words of a batch.

    ``encode`` gives the ids of each text, ``token_bytes`` the bytes of each id.
    Texts that hold one of the ``specials``, strings that need their surroundings,
    are encoded whole.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes], specials=()):
        self.encode_texts = encode
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.lengths = np.array([len(t) for t in token_bytes])
        self.opens_word = np.array([t.startswith(b" ") for t in token_bytes])
        self.uncut = "|".join([TOUCHING_SPACES, *map(re.escape, specials)])

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text."""
        found = self.encode_texts(texts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the distinct strings in a row, and how many each has."""
        parts = [(np.empty(0, np.int32), np.empty(0, np.int64))]
        step = WORDS_A_TEXT * TEXTS_A_CALL
        for at in range(0, len(words.spaced), step):
            some = words.spaced[at : at + step]
            joined = [" " + " ".join(some[i : i + WORDS_A_TEXT]) for i in range(0, len(some), WORDS_A_TEXT)]
            ids, _ = self._ids(joined)
            parts.append((ids, np.diff(np.flatnonzero(self.opens_word[ids]), append=len(ids))))
        parts.append(self._ids(words.others))
        ids, sizes = zip(*parts, strict=True)
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        words = distinct_words(texts, self.uncut)
        ids, sizes = self.encode_words(words)
        starts = np.cumsum(sizes) - sizes
        return take_ranges(ids, starts[words.place], sizes[words.place]), sums_by_text(sizes, words)


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or (b >= 0xA1 and b != 0xAD)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@cache
def byte_level_encoder(path: str, special_text: bool = True) -> WordEncoder:
    """Byte-level BPE from a ``tokenizers`` file.

    Loaded once in each worker.  With ``special_text``, the strings of special tokens in a text become these
    tokens; otherwise they are ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special_text
    alphabet = byte_level_alphabet()
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    token_bytes = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        token_bytes[i] = token.encode() if token in added else bytes(map(alphabet.__getitem__, token))

    def encode(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return WordEncoder(encode, token_bytes, sorted(added) if special_text else ())


@cache
def piece_encoder(path: str) -> WordEncoder:
    """A ``sentencepiece`` model that puts a space before each text.

    Its encoder expects texts with that space and hands them on without it.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    token_bytes = [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in zip(ids, model.id_to_piece(list(ids)), strict=True)
    ]

    def encode(texts: list[str]) -> list[list[int]]:
        return model.encode([t[1:] for t in texts], num_threads=1)

    return WordEncoder(encode, token_bytes, ["▁"])  # to the model, this sign is a space
