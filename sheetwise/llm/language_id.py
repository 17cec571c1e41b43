"""Tell a text's language by compression.

For each language, sample texts become a raw-content dictionary for zstandard.
A text compresses best with the dictionary of its own language, as that holds
its words and endings.  Long texts are compressed in pieces: a long text soon
refers to itself more than to the dictionary, which would blur the difference.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.llm.common import read_table, with_row_columns

SAMPLES = 200  # texts per language in a dictionary, chosen by a hash of their id
SAMPLE_BYTES = 400  # bytes taken from each of them
PIECE_BYTES = 1024
LEVEL = 6
NARROW = 0.01  # lead over the second language, as a share, below which a guess is unsure
UNDETERMINED = "und"

#: ASCII signs and digits say nothing about the language.
SIGNS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalpha())


def letters_of(text: str) -> bytes:
    """The text in lower case without ASCII signs and digits."""
    return text.lower().encode().translate(None, SIGNS)


def sample_texts(docs: DataFrame, per_language: int = SAMPLES) -> dict[str, list[bytes]]:
    """At most ``per_language`` texts of each language; ids alone are ranked."""
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = docs.where("lang is not null and doc_id is not null and text is not null")
    chosen = usable.select("doc_id", "lang").withColumn("rank", F.row_number().over(by_hash))
    chosen = chosen.where(F.col("rank") <= per_language).select("doc_id", "rank")
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
    # Texts differ in what stands where; a stretch from the middle is ordinary prose.
    start = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_BYTES) / 2)).cast("int")
    rows = texts.select("lang", "rank", F.substring("text", start, F.lit(SAMPLE_BYTES)).alias("text")).collect()
    out: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.rank, r.text)):
        out.setdefault(row.lang, []).append(letters_of(row.text))
    return out


class CompressionClassifier:
    """One zstandard dictionary per language; built in each worker when first used."""

    def __init__(self, samples: dict[str, list[bytes]]):
        self.languages = sorted(samples)
        self.content = [b" ".join(samples[lang]) for lang in self.languages]
        self.compressors = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"compressors": None}

    def _compressors(self) -> list:
        if self.compressors is None:
            import zstandard as zstd

            self.compressors = []
            for content in self.content:
                dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(level=LEVEL)
                made = zstd.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False)
                self.compressors.append(made.compress)
        return self.compressors

    def classify(self, text: str) -> tuple[str, float]:
        """Language and its lead over the second best, as a share of the size."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        text = letters_of(text)
        parts = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        sizes = sorted(
            (sum(len(compress(p)) for p in parts), lang)
            for compress, lang in zip(self._compressors(), self.languages, strict=True)
        )
        second = sizes[1][0] if len(sizes) > 1 else len(text) + sizes[0][0]
        return sizes[0][1], (second - sizes[0][0]) / second


def identify_language(docs: DataFrame, classifier: CompressionClassifier, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``sure``.

    ``score`` (0 to 1) is the lead over the second best language; a guess with a
    narrow lead is not ``sure`` and should be rejected where a wrong language
    does harm.  A null text or one without letters is ``und``.  Of equal sizes
    the first language in alphabetical order wins.  Repeated rows get the same
    result; input columns called like a result are replaced.
    """
    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("sure", T.BooleanType()),
    ]

    def compute(batch: pa.RecordBatch) -> list[list]:
        found = [classifier.classify(t or "") for t in batch.column(text).to_pylist()]
        return [[lang for lang, _ in found], [s for _, s in found], [s >= NARROW for _, s in found]]

    return with_row_columns(docs, fields, compute)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the three quarters not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    classifier = CompressionClassifier(sample_texts(docs.where(~held_out)))
    found = identify_language(docs.select("doc_id", "text"), classifier)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")
