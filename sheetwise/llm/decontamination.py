"""Remove test items from training texts with a generalised suffix automaton.

The automaton of all items accepts every run of words that stands in any of
them.  A document streams through it word by word; the automaton's state and
the length of the current match tell which windows of which items end there.
Cost per word does not depend on the number of items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.llm.common import read_table, sorted_ids_digest, split_words, texts_of, with_row_columns
from sheetwise.session import materialize

WINDOW = 10  # words of an item that count as a leak when they stand in a document
MAX_COVERAGE = 0.5  # share of leaked words from which a document is dropped whole
BLOCK_WORDS = 500_000  # item words in one automaton; more items make more passes

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class SuffixAutomaton:
    """All word runs of a set of items, with the items that each window stands in."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # The state of a run's last `window` words: the ancestor whose runs have that length.
        self.window_state = list(range(len(self.length)))
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for v in order:
            if self.length[self.link[v]] >= window:
                self.window_state[v] = self.window_state[self.link[v]]
        self.items: dict[int, set] = {}
        ends: dict[int, set] = {}
        for item, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.items.setdefault(self.window_state[state], set()).add(item)
            if 0 < len(words) < window:
                ends.setdefault(state, set()).add((len(words), item))
        # Items shorter than a window that end with a state's runs.
        self.short: dict[int, set] = {}
        for v in order if ends else ():
            if both := ends.get(v, set()) | self.short.get(self.link[v], set()):
                self.short[v] = both

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, p: int, q: int, word: bytes) -> int:
        """A state for the runs of ``q`` that continue ``p`` and no longer ones."""
        clone = self._add(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p != -1 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            exact = self.length[known] == self.length[last] + 1
            return known if exact else self._split(last, known, word)
        state, p = self._add(self.length[last] + 1, 0, {}), last
        while p != -1 and word not in self.next[p]:
            self.next[p][word] = state
            p = self.link[p]
        if p != -1:
            q = self.next[p][word]
            self.link[state] = q if self.length[q] == self.length[p] + 1 else self._split(p, q, word)
        return state

    def overlaps(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Spans [first, last] of words inside any window, and the items hit."""
        follow, link, length = self.next, self.link, self.length
        spans: list[list[int]] = []
        found: set = set()
        state = matched = 0
        root = follow[0]
        for i, word in enumerate(words):
            following = follow[state].get(word)
            while following is None and state:
                state = link[state]
                matched = length[state]
                following = follow[state].get(word) if state else root.get(word)
            if following is None:
                continue
            state = following
            matched += 1
            start = i + 1
            if matched >= self.window:
                start = i - self.window + 1
                found |= self.items[self.window_state[state]]
            for n, item in self.short.get(state, ()):
                if n <= matched:
                    start = min(start, i - n + 1)
                    found.add(item)
            if start <= i:
                while spans and start <= spans[-1][1] + 1:
                    start = min(start, spans.pop()[0])
                spans.append([start, i])
        return spans, found


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for row in items.select(item_id, text).toLocalIterator():
        words = split_words((row[1] or "").encode())
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield block


def merge_spans(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _automata(items: DataFrame, window: int, item_id: str, text: str) -> list[Broadcast]:
    broadcast = items.sparkSession.sparkContext.broadcast
    return [broadcast(SuffixAutomaton(b, window)) for b in item_blocks(items, item_id, text)]


def find_overlaps(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words``, ``leaked_spans`` and ``leaked_items``.

    A span holds the first and last word (from 0) of a stretch that lies inside
    windows of items.  An item shorter than the window counts as one window; an
    item or document that is null or has no words overlaps with nothing.
    Repeated rows are judged alike; repeated items count once per id; input
    columns called like a result are replaced.
    """
    return _with_overlaps(docs, _automata(items, window, item_id, text), items.schema[item_id].dataType, text)


def _with_overlaps(docs: DataFrame, automata: list[Broadcast], id_type: T.DataType, text: str) -> DataFrame:
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("leaked_spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("leaked_items", T.ArrayType(id_type)),
    ]
    nothing = docs.withColumns(
        {f.name: F.array().cast(f.dataType) for f in fields[1:]} | {"n_words": F.lit(0).cast("long")}
    )

    def one_block(found: DataFrame, automaton) -> DataFrame:
        def compute(batch: pa.RecordBatch) -> list[list]:
            out: list[list] = [[], [], []]
            before = zip(batch.column("leaked_spans").to_pylist(), batch.column("leaked_items").to_pylist(), strict=True)
            for doc, (spans, items) in zip(texts_of(batch.column(text)), before, strict=True):
                words = split_words(doc)
                more, hit = automaton.value.overlaps(words)
                for column, value in zip(out, (len(words), merge_spans(spans + more), [*{*items, *hit}]), strict=True):
                    column.append(value)
            return out

        return with_row_columns(found, fields, compute)

    return reduce(one_block, automata, nothing)


def cut_words(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the words of the spans and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : places[first][0]])
        at = places[last][1]
    return b"".join([*kept, text[at:]])


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    max_coverage: float = MAX_COVERAGE,
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` with every leaked span cut out of its text.

    Documents whose leaked words exceed ``max_coverage`` of all their words are
    dropped.  Cutting repeats until no window is left, as the rest of a text may
    close up to one.  Clean rows, null and empty texts pass unchanged.
    """
    names = docs.columns
    automata = _automata(items, window, item_id, text)
    if len(automata) > 1:
        return _decontaminate_by_blocks(docs, automata, max_coverage, items.schema[item_id].dataType, text)
    automaton = automata[0]

    def run(batches):
        for batch in batches:
            texts, keep = batch.column(text).cast(pa.binary()).to_pylist(), []
            for i, doc in enumerate(texts):
                words = split_words(doc or b"")
                n, leaked = len(words), 0
                while spans := automaton.value.overlaps(words)[0]:
                    leaked += sum(last - first + 1 for first, last in spans)
                    doc = cut_words(doc, spans)
                    words = split_words(doc)
                texts[i] = doc
                keep.append(leaked <= max_coverage * n)
            columns = [
                pa.array(texts, pa.binary()).cast(pa.string()) if name == text else batch.column(name)
                for name in names
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _decontaminate_by_blocks(
    docs: DataFrame, automata: list[Broadcast], max_coverage: float, id_type: T.DataType, text: str
) -> DataFrame:
    """Cut what any block finds at once, and search the cut texts in all blocks again."""

    def cut(batch: pa.RecordBatch) -> list[list]:
        spans = batch.column("leaked_spans").to_pylist()
        return [[cut_words(t, s).decode() for t, s in zip(texts_of(batch.column(text)), spans, strict=True)]]

    # The other columns go into one, so that no result replaces them.
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    packed = F.struct(F.lit(None).cast("int").alias("_"), *others).alias("other_columns")
    rest = docs.select(packed, text, F.lit(None).cast("long").alias("all_words"), F.lit(0).cast("long").alias("cut_words"))
    columns, finished = rest.columns, []
    while not finished or not rest.isEmpty():
        found = materialize(_with_overlaps(rest, automata, id_type, text), "leaked-passages")
        found = found.withColumn("all_words", F.coalesce("all_words", "n_words"))
        finished.append(found.where(F.size("leaked_spans") == 0).select(columns))
        n_leaked = F.aggregate("leaked_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0] + 1)
        leaky = found.where(F.size("leaked_spans") > 0).withColumn("cut_words", F.col("cut_words") + n_leaked)
        rest = with_row_columns(leaky, [T.StructField(text, T.StringType())], cut).select(columns)
    kept = reduce(DataFrame.union, finished).where(F.col("cut_words") <= max_coverage * F.col("all_words"))
    return kept.select(*(F.col(c) if c == text else F.col("other_columns")[c].alias(c) for c in docs.columns))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_overlaps(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("leaked_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        sorted_ids_digest(F.col("leaked_items")).alias("items_sha256"),
        (F.size("leaked_spans") > 0).alias("contaminated"),
    )
