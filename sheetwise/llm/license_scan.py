"""Find licence statements in files with a positional index of rare words.

1. How rare each licence word is gets measured over the whole corpus (its
   document frequency).
2. The index posts every template under its rarest words, with their position
   in the template.
3. A file's licence words, rarest first, fetch templates; a posting at template
   position p met at file position f votes for a start at f - p.  Where enough
   rare words of a template agree on a start, its mandatory phrases are checked.

Files without an indexed word, nearly all, are done after one set lookup.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.llm.common import read_table, split_words, texts_of, with_row_columns


@dataclass(frozen=True)
class Template:
    """A statement of a licence.

    An exact template is a phrase that must stand word for word.  Any other may
    be reworded slightly: its rare words may drift by ``slack`` words, and only
    the ``required`` phrases must stand word for word near by.
    """

    label: str
    text: str
    required: tuple[str, ...] = ()
    exact: bool = False
    slack: int = 6


#: Phrases that name a licence on their own.
PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

#: Opening statements of common licences and notices.
STATEMENTS = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", ("permission is hereby granted free of charge", "without restriction")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("distribute this software for any purpose with or without fee",)),
    Template("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Template("gpl-2", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("gnu general public license as published by the free software foundation",)),
    Template("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", ("gnu lesser general public license",)),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike license", ("creative commons attribution sharealike",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)

RARE_WORDS = 4  # words of a template that are indexed; short phrases use half their words
AGREEING = 0.75  # share of them that must agree on a start

MATCH = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("exact", T.BooleanType()),
        T.StructField("start", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def document_frequency(docs: DataFrame, words: set[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many documents each of ``words`` stands (counted in the tasks)."""

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for doc in texts_of(batch.column(0)):
                found.update(words.intersection(split_words(doc)))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())}
        )

    counts = docs.select(text).mapInArrow(count, "word binary, n bigint")
    return {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class RareWordIndex:
    """Templates posted under their rarest words, with the words' positions."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[bytes, int]):
        self.templates = templates
        self.words = [t.text.encode().split() for t in templates]
        self.required = [
            [p.encode().split() for p in (t.required or (t.text,))] for t in templates
        ]
        self.rarity = {w: -math.log1p(frequency.get(w, 0)) for ws in self.words for w in ws}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for k, words in enumerate(self.words):
            positions = sorted(range(len(words)), key=lambda i: (-self.rarity[words[i]], words[i], i))
            chosen = positions[: min(RARE_WORDS, max(1, len(words) // 2))]
            for i in chosen:
                self.postings[words[i]].append((k, i))
            self.needed.append(len(chosen) if templates[k].exact else math.ceil(AGREEING * len(chosen)))
        self.indexed = frozenset(self.postings)

    def matches(self, words: list[bytes]) -> list[tuple[str, bool, int, float]]:
        """(label, exact, start, score) of each place where a template stands."""
        found = self.indexed.intersection(words)
        if not found:
            return []
        places = defaultdict(list)
        for i, word in enumerate(words):
            if word in found:
                places[word].append(i)
        votes = defaultdict(list)
        for word in sorted(found, key=lambda w: (-self.rarity[w], w)):
            for k, position in self.postings[word]:
                votes[k].extend((i - position, position) for i in places[word])
        out = []
        for k, starts in votes.items():
            template, slack = self.templates[k], 0 if self.templates[k].exact else self.templates[k].slack
            starts.sort()
            group: list[tuple[int, int]] = []
            for vote in [*starts, (math.inf, 0)]:
                if group and vote[0] - group[0][0] > slack:
                    if len({p for _, p in group}) >= self.needed[k]:
                        score = self._verify(k, words, group[0][0], slack)
                        if score:
                            out.append((template.label, template.exact, max(0, group[0][0]), score))
                    group = []
                group.append(vote)
        return sorted(out)

    def _verify(self, k: int, words: list[bytes], start: int, slack: int) -> float:
        """Share of the template's words near ``start``; 0 without a required phrase."""
        template = self.words[k]
        if start < -slack:
            return 0.0
        near = words[max(0, start - slack) : start + len(template) + 2 * slack]
        for phrase in self.required[k]:
            n = len(phrase)
            if not any(near[i : i + n] == phrase for i in range(len(near) - n + 1)):
                return 0.0
        return len(set(template).intersection(near)) / len(set(template))


def scan_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = PHRASES + STATEMENTS, text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words`` and ``license_matches`` (label, exact, start, score).

    Starts count words from 0.  A null or empty text has no words and no
    matches; repeated rows are judged alike; input columns called like a result
    are replaced.
    """
    vocabulary = {w for t in templates for w in t.text.encode().split()}
    index = RareWordIndex(templates, document_frequency(docs, vocabulary, text))

    def compute(batch: pa.RecordBatch) -> list[list]:
        n_words, found = [], []
        for doc in texts_of(batch.column(text)):
            words = split_words(doc)
            n_words.append(len(words))
            found.append([dict(zip(MATCH.names, m, strict=True)) for m in index.matches(words)])
        return [n_words, found]

    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("license_matches", T.ArrayType(MATCH)),
    ]
    return with_row_columns(docs, fields, compute)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document, with where the naming phrases stand."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = scan_licenses(docs).withColumn("phrases", F.filter("license_matches", lambda m: m.exact))
    starts = F.transform("phrases", lambda m: m.start)

    def labels(matches: str) -> F.Column:
        names = F.transform(matches, lambda m: m.label)
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("license_matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("license_matches", lambda m: m.score)), F.lit(0.0)).alias("score"),
    )
