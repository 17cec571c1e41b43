"""Helpers shared by the corpus operators: word splitting and row-wise columns.

Texts are handled as UTF-8 bytes.  ``bytes.translate`` lower-cases A-Z only and
turns every separator into a space, so splitting runs at C speed and leaves
letters outside ASCII as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Digits, letters and everything outside ASCII belong to a word.
WORD_BYTES = bytes(
    (b + 32 if 0x41 <= b <= 0x5A else b)
    if b >= 0x80 or 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A
    else 0x20
    for b in range(256)
)


MARKS = 1 << 26  # bits in which keys are looked up


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def split_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


def texts_of(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts (or lists of numbers) of a piece stay near ``most_bytes``.

    A single longer text makes a piece of its own, so temporary arrays are
    bounded by the longest text and not by the batch.
    """
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), values.type.value_type.bit_width // 8)
    else:
        sizes = pc.binary_length(values)
    sizes = sizes.fill_null(0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def with_row_columns(
    df: DataFrame,
    fields: list[T.StructField],
    compute: Callable[[pa.RecordBatch], list[list]],
    cut: tuple[str, int] | None = None,
) -> DataFrame:
    """Add columns computed from whole Arrow batches.

    ``compute`` returns one list of values per field.  As with ``withColumn``,
    an input column of the same name (in any case) is replaced.  With ``cut``, a
    column and a number of bytes, it gets a batch in :func:`pieces`.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = T.StructType([*kept, *fields])
    arrow = to_arrow_schema(T.StructType(fields))
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if cut is None else (piece for b in batches for piece in pieces(b, *cut)):
            made = [pa.array(v, type=f.type) for v, f in zip(compute(batch), arrow, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), *made], names=[*names, *arrow.names]
            )

    return df.mapInArrow(run, schema)


def sorted_ids_digest(ids: F.Column) -> F.Column:
    """SHA-256 of ids sorted as strings and joined by commas."""
    texts = F.array_sort(F.transform(ids, lambda x: x.cast("string")))
    return F.sha2(F.array_join(texts, ",").cast("binary"), 256)


def marked_by(rows: DataFrame, key: Column, bits: int = MARKS) -> Callable[[Column], Column]:
    """A condition on whole numbers that holds for every ``key`` in ``rows``.

    It may hold for others too: all keys share a number of bits, and at most 8 MB go to
    every executor however many there are.  So a join can leave out most texts before
    they are shuffled, and settle the others exactly.  ``rows`` are read twice.
    """
    bits = min(bits, max(1 << 20, 1 << (64 * rows.count()).bit_length()))
    place = lambda number: F.coalesce(F.pmod(number, F.lit(bits)), F.lit(0)).cast("long")
    bit = place(key)
    words = rows.select(F.floor(bit / 32).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int")).alias("bits"))
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    marks = np.zeros(-(-bits // 32), np.uint32)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(marks)

    def look_up(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1)

    look_up.__annotations__ = {"places": pa.Array, "return": pa.Array}  # as types, not as text
    marked = F.arrow_udf(look_up, "boolean").asNondeterministic()  # so that it is computed once
    return lambda number: marked(place(number))
