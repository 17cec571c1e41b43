"""Write token ids as Arrow files of equal-length sequences, and read them back.

Documents are put in order of their id across files.  In a file their ids follow
each other, each document closed by an end id, cut into sequences of one length
(a fixed-size list); a boolean mask of the same shape is false on the padding at
the end of the last sequence.  Any sequence of a memory-mapped file is read at
its place without a copy.  A second small file lists the documents and their
numbers of ids.

A task writes files under a name of its own, and only the files of tasks that
ended well stand in the returned manifest.  So a retried task leaves nothing
wrong behind.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sheetwise.llm.common import pieces, read_table
from sheetwise.llm.word_tokens import byte_level_encoder
from sheetwise.session import materialize, work_dir

SEQUENCE = 2048  # ids in a sequence
SEQUENCES = 256  # sequences in an Arrow batch
END_ID = 0  # closes every document
PIECE_BYTES = 16 << 20  # text encoded at once


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


class SequenceWriter:
    """Cuts a stream of packed ids into Arrow batches of equal-length sequences."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.dtype, self.length, self.rest, self.total = dtype, length, [], 0
        ids = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting = 0
        self.batch = length * SEQUENCES * dtype.itemsize

    def write(self, packed: bytes) -> None:
        self.rest.append(packed)
        self.waiting += len(packed)
        self.total += len(packed) // self.dtype.itemsize
        if self.waiting >= self.batch:
            stream = b"".join(self.rest)
            whole = len(stream) - len(stream) % self.batch
            for at in range(0, whole, self.batch):
                self._put(np.frombuffer(stream, self.dtype, SEQUENCES * self.length, at), SEQUENCES * self.length)
            self.rest, self.waiting = [stream[whole:]], len(stream) - whole

    def _put(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        ids = np.frombuffer(b"".join(self.rest), self.dtype)
        if len(ids):
            self._put(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()


MANIFEST = "part int, path string, n_tokens bigint, n_docs bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    length: int = SEQUENCE,
    end_id: int = END_ID,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode ``docs`` into files below ``folder``; one manifest row per file.

    ``tokenizer`` is the path of a tokenizer file that all executors can read.
    Null and empty texts give their end id alone.  Documents with the same id
    stand side by side; those without an id come first.  No rows make no file.
    """
    id_type = to_arrow_schema(T.StructType([docs.schema[doc_id]])).field(0).type
    ordered = docs.select(doc_id, text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        words = byte_level_encoder(tokenizer)
        dtype = np.dtype("<u2" if len(words.token_bytes) <= 1 << 16 else "<u4")
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        part, n_docs = TaskContext.get().partitionId(), 0
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        index_schema = pa.schema([("doc_id", id_type), ("n_tokens", pa.int64())])
        with (
            system.open_output_stream(f"{root}/{name}.arrow") as ids_file,
            system.open_output_stream(f"{root}/{name}.docs.arrow") as docs_file,
            pa.ipc.new_file(docs_file, index_schema) as index,
        ):
            writer = SequenceWriter(ids_file, dtype, length)
            for batch in chain([first], batches):
                for rows in pieces(batch, text, PIECE_BYTES):
                    ids, sizes = words.encode(rows.column(text))
                    writer.write(np.insert(ids, np.cumsum(sizes), end_id).astype(dtype).tobytes())
                    sizes = pa.array(sizes + 1, pa.int64())
                    index.write_batch(pa.record_batch([rows.column(doc_id), sizes], schema=index_schema))
                    n_docs += rows.num_rows
            writer.close()
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array([part], pa.int32()),
                "path": [f"{folder.rstrip('/')}/{name}"],
                "n_tokens": [writer.total],
                "n_docs": [n_docs],
            }
        )

    return materialize(ordered.mapInArrow(run, MANIFEST), "token-manifest")


class TokenFile:
    """Random access to the sequences and documents of one file."""

    def __init__(self, path: str):
        system, name = open_folder(path)
        local = isinstance(system, fs.LocalFileSystem)
        opened = pa.memory_map if local else system.open_input_file
        self.file = pa.ipc.open_file(opened(f"{name}.arrow"))
        self.index = pa.ipc.open_file(opened(f"{name}.docs.arrow"))
        self.length = self.file.schema.field("ids").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``i``; the ids are a view of the file."""
        batch = self.file.get_batch(i // SEQUENCES)
        at = i % SEQUENCES
        return batch.column("ids")[at].values.to_numpy(), batch.column("mask")[at].values

    def ids(self) -> Iterator[np.ndarray]:
        """The ids of all batches, padding included."""
        for i in range(self.file.num_record_batches):
            yield self.file.get_batch(i).column("ids").flatten().to_numpy()

    def documents(self) -> Iterator[tuple[object, np.ndarray]]:
        """Each document's id and token ids, in file order."""
        stream = self.ids()
        rest = np.empty(0, np.uint16)
        for i in range(self.index.num_record_batches):
            rows = self.index.get_batch(i).to_pydict()
            for doc_id, n in zip(rows["doc_id"], rows["n_tokens"], strict=True):
                parts, missing = [rest[:n]], n - len(rest)
                rest = rest[n:]
                while missing > 0:
                    more = next(stream)
                    parts.append(more[:missing])
                    rest, missing = more[missing:], missing - len(more)
                yield doc_id, np.concatenate(parts) if len(parts) > 1 else parts[0]


def read_token_files(manifest: DataFrame, doc_id: T.DataType) -> DataFrame:
    """One row per document in the files: its place among all ids and a checksum.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    schema = T.StructType(
        [
            T.StructField("doc_id", doc_id),
            T.StructField("start", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )
    arrow = to_arrow_schema(schema)

    def rows(path: str, start: int) -> Iterator[tuple]:
        for doc, ids in TokenFile(path).documents():
            yield doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())
            start += len(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = rows(path, start)
                while some := list(islice(found, 10_000)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), arrow, strict=True)], schema=arrow
                    )

    n_files = max(1, manifest.count())
    return files.repartition(n_files, "path").mapInArrow(run, schema)


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to token files in the shared folder and list what they hold.

    The tokenizer file defaults to the byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{work_dir(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"
    return read_token_files(write_token_files(docs, folder, tokenizer), docs.schema["doc_id"].dataType)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, places and checksums of all documents, read from their token files."""
    return tokenize_documents(read_table(spark, folder, "documents"))
