"""Align the tokens that two tokenizers give to the same texts.

Tokens are placed by their bytes.  For each batch, two as-of merges keyed by
document look up which token of the other side covers the start of each token.
Their union holds every overlapping pair, as in each pair one token starts
inside the other or with it.  Overlapping tokens that end together close a group:
the smallest runs of tokens on both sides that stand for the same bytes.

Both tokenizers cut before a space between two words, so a text is merged as its
words, each distinct one once in a batch.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.llm.common import read_table, with_row_columns
from sheetwise.llm.word_tokens import WordEncoder, byte_level_encoder, distinct_words, piece_encoder, sums_by_text, take_ranges
from sheetwise.session import materialize

PIECE_BYTES = 2 << 20  # text aligned at once


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin, and where the last one ends."""
    return np.r_[0, np.cumsum(sizes)]


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The values cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(bounds(sizes).astype(np.int32), pa.array(values, kind))


def joined(table: pa.Array, numbers: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The numbered entries of a table of texts in one buffer, and their bounds in it."""
    taken = table.take(pa.array(numbers))
    return memoryview(taken.buffers()[2] or b""), np.frombuffer(taken.buffers()[1], np.int64, len(numbers) + 1)


def faithful(encoder: WordEncoder, ids: np.ndarray, sizes: np.ndarray, texts: list[str]) -> np.ndarray:
    """Which texts are exactly the joined bytes of their tokens."""
    data, places = joined(encoder.token_bytes, ids)
    ends = places[bounds(sizes)].tolist()
    data = bytes(data)
    return np.array([data[a:b] == t.encode() for a, b, t in zip(ends, ends[1:], texts, strict=False)], bool)


def overlaps(first: pd.DataFrame, second: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the overlapping tokens of both sides, pair by pair in text order.

    Each frame lists one side's tokens with ``doc``, ``start`` and their number
    in a column named for the side.  Starts rise through the whole frame.
    """
    covering = pd.merge_asof(first, second, on="start", by="doc")["second"].to_numpy()
    covered = pd.merge_asof(second, first, on="start", by="doc")["first"].to_numpy()
    later = np.flatnonzero(second["start"].to_numpy() != first["start"].to_numpy()[covered])  # the others are known
    n = len(second) + 1
    codes = np.concatenate([np.arange(len(first)) * n + covering, covered[later] * n + later])
    codes.sort()
    return np.divmod(codes, n)


class Alignment:
    """The aligned tokens of a batch of texts, per distinct word.

    ``ids`` and ``sizes`` hold the tokens of each side in a row and how many each
    word has, ``pairs`` the overlapping ones and ``n_pairs`` how many each word
    has; ``last`` marks the pairs that close a group.
    """

    def __init__(self, texts: pa.Array, encoders: tuple[WordEncoder, WordEncoder]):
        texts = texts.fill_null("")
        spaced = pc.binary_join_element_wise(" ", texts, "")
        self.words = words = distinct_words(spaced, "|".join(e.uncut for e in encoders))
        written = [*(f" {w}" for w in words.spaced), *words.others]
        found = [e.encode_words(words) for e in encoders]
        changed = np.zeros(len(written), bool)
        for encoder, tokens in zip(encoders, found, strict=True):
            changed |= ~faithful(encoder, *tokens, written)
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        self.usable = (sums_by_text(changed.astype(np.int64), words) == 0) & ~empty
        self.ids = [ids[np.repeat(~changed, sizes)] for ids, sizes in found]
        self.sizes = [np.where(changed, 0, sizes) for _, sizes in found]

        ends = [np.cumsum(e.lengths[ids]) for e, ids in zip(encoders, self.ids, strict=True)]
        self.owners = [np.repeat(np.arange(len(written)), sizes) for sizes in self.sizes]
        frames = [
            pd.DataFrame({"doc": owner, "start": np.r_[0, end[:-1]][: len(end)], side: np.arange(len(end))})
            for side, owner, end in zip(("first", "second"), self.owners, ends, strict=True)
        ]
        self.pairs = overlaps(*frames)
        self.last = ends[0][self.pairs[0]] == ends[1][self.pairs[1]]
        self.n_pairs = self.per_word(self.pairs[0])
        self.ends = [p[self.last] for p in self.pairs]
        self.n_groups = self.per_word(self.ends[0])

    def per_word(self, first_tokens: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners[0][first_tokens], minlength=len(self.sizes[0]))

    def count(self, sizes: np.ndarray) -> np.ndarray:
        """Per text the sum over its words; nothing for texts that can't be aligned."""
        return np.where(self.usable, sums_by_text(sizes, self.words), 0)

    def spread(self, values: np.ndarray, sizes: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.ListArray:
        """Per text the values of its words, one word after the other."""
        place = self.words.place
        shown = np.repeat(self.usable, np.diff(self.words.first, append=len(place)))
        place = place[shown]
        return lists(take_ranges(values, (np.cumsum(sizes) - sizes)[place], sizes[place]), self.count(sizes), kind)

    def places(self, side: int) -> pa.ListArray:
        """Per text the places of its overlapping tokens of one side."""
        before = np.cumsum(self.sizes[side]) - self.sizes[side]
        in_word = self.pairs[side] - np.repeat(before, self.n_pairs)
        words, spread = self.words, self.spread(in_word, self.n_pairs)
        earlier = np.cumsum(self.sizes[side][words.place]) - self.sizes[side][words.place]
        spans = np.diff(words.first, append=len(words.place))
        earlier -= np.repeat(earlier[words.first], spans)
        shown = np.repeat(self.usable, spans)
        shift = np.repeat(earlier[shown], self.n_pairs[words.place[shown]])
        return lists(spread.values.to_numpy() + shift, self.count(self.n_pairs), pa.int32())

    def written_groups(self) -> pa.Array:
        """Each word's groups, written like ``1,2|7;3|8,9;``."""
        sizes = [np.diff(e, prepend=-1) for e in self.ends]
        before = np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])  # tokens of the other side so far
        n = 1 + max(int(ids.max(initial=0)) for ids in self.ids)
        labels = pa.array([f"{i}{end}" for end in ",|;" for i in range(n)], pa.large_string())
        order = np.empty(len(self.ids[0]) + len(self.ids[1]), np.int64)
        for side in (0, 1):
            label = self.ids[side].astype(np.int64)
            label[self.ends[side]] += n * (side + 1)
            order[np.arange(len(label)) + np.repeat(before[side], sizes[side])] = label
        data, places = joined(labels, order)
        ends = places[bounds(self.sizes[0] + self.sizes[1])]
        return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data))

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written without the last semicolon."""
        data, places = joined(self.written_groups(), self.words.place)
        spans = zip(places[self.words.first], places[np.r_[self.words.first[1:], len(places) - 1]], self.usable, strict=True)
        return [hashlib.sha256(data[a : b - 1]).hexdigest() if ok else "" for a, b, ok in spans]


def _encoders(first: str, second: str) -> tuple[WordEncoder, WordEncoder]:
    return byte_level_encoder(first, special_text=False), piece_encoder(second)


INTS = T.ArrayType(T.IntegerType(), False)


def align_tokens(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """``docs`` with the tokens of each text by both tokenizers, and how they match.

    ``first`` is a byte-level ``tokenizers`` file, ``second`` a ``sentencepiece``
    model; all executors must be able to read them.  Both see the text with a space
    before it.  Results: ``first_ids`` and ``second_ids``; ``first_overlaps`` and
    ``second_overlaps``, the places (from 0) of overlapping tokens, pair by pair;
    ``first_in_group`` and ``second_in_group``, how many tokens of each side each
    group holds.

    Null and empty texts, and those that a tokenizer changes, have empty lists.
    Repeated rows get the same result; input columns called like a result are
    replaced.
    """
    names = [f"{side}_{what}" for what in ("ids", "overlaps", "in_group") for side in ("first", "second")]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = Alignment(batch.column(text), _encoders(first, second))
        return [
            *map(found.spread, found.ids, found.sizes),
            *map(found.places, (0, 1)),
            *(found.spread(np.diff(e, prepend=-1), found.n_groups) for e in found.ends),
        ]

    return with_row_columns(docs, [T.StructField(n, INTS) for n in names], compute, (text, PIECE_BYTES))


def summarize_alignment(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """``docs`` with counts and a digest of each text's groups instead of its tokens.

    As :func:`align_tokens`; ``text`` is left out.  A link is a pair of tokens that
    end together.  ``n_best`` counts the links that are the most frequent one of
    their second token in all documents, ``count_sum`` adds up the frequencies of
    a document's links.
    """
    numbers = [T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")]
    digest = T.StructField("groups_sha256", T.StringType())
    links = T.StructField("links", T.ArrayType(T.LongType(), False))

    def align(batch: pa.RecordBatch) -> list:
        found = Alignment(batch.column(text), _encoders(first, second))
        ends = [ids[e].astype(np.int64) for ids, e in zip(found.ids, found.ends, strict=True)]
        linked = found.spread(ends[1] << 32 | ends[0], found.n_groups, pa.int64())
        n_groups = found.count(found.n_groups)
        return [*map(found.count, found.sizes), n_groups, n_groups, found.digests(), linked]

    aligned = with_row_columns(docs, [*numbers, digest, links], align, (text, PIECE_BYTES)).drop(text)
    aligned = materialize(aligned, "aligned-tokens")
    pairs, counts = pair_counts(aligned)
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    highest = np.maximum.reduceat(counts, starts) if len(pairs) else counts
    best = (counts == np.repeat(highest, np.diff(starts, append=len(pairs)))).astype(np.int64)

    def look_up(batch: pa.RecordBatch) -> list[np.ndarray]:
        column = batch.column("links")
        place = np.searchsorted(pairs, column.flatten().to_numpy())
        ends = bounds(pc.list_value_length(column).to_numpy())
        return [np.diff(bounds(x[place])[ends]) for x in (best, counts)]

    sums = [T.StructField(n, T.LongType()) for n in ("n_best", "count_sum")]
    return with_row_columns(aligned, sums, look_up, ("links", PIECE_BYTES)).drop("links")


def pair_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each pair of ids is linked in all documents, in order of the pairs.

    Of two tokens that end together, one is the end of the other.  So the number
    of pairs is bounded by the bytes of both vocabularies, whatever the corpus.
    """
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    table = counts.toArrow().sort_by("pair")
    return table["pair"].to_numpy(), table["n"].to_numpy()


def document_alignments(
    spark: SparkSession, folder: str, first: str = "byte_bpe_50k.json", second: str = "piece_bpe_32k.model"
) -> DataFrame:
    """How two vocabularies in the folder TOKENIZER_DIR cut every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return summarize_alignment(docs, *(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (first, second)))
