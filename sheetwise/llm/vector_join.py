"""Find near-duplicate embeddings with an epsilon grid order join.

Two unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c).
Vectors are projected on their leading principal directions and sorted by the
epsilon-wide grid cells they fall in.  The sequence is cut into blocks; only
blocks that may lie within epsilon in every direction meet.  A meeting splits
both intervals in halves again and again, skips the halves that are provably
distant, and compares the rest with exact products in double precision.

The directions are fitted on a bounded sample; they decide what is skipped early,
never what is linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.common import read_table
from sheetwise.llm.components import connected_components
from sheetwise.llm.groups import Forest
from sheetwise.operators.numbering import number_rows
from sheetwise.session import materialize

COSINE = 0.9
DIRECTIONS = 4  # leading principal directions that make the grid
SAMPLE = 10_000  # vectors on which they are fitted
BLOCK = 4_096  # vectors of an interval that meets others in one task
TILE = 512  # vectors that are compared without a further split


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors are padded with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(sizes), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    rows /= np.abs(rows).max(1, keepdims=True)  # squares of huge values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fitted(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))[:, :width]


class GridOrder:
    """The leading principal directions of a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, cosine: float):
        self.epsilon = float(np.sqrt(2 - 2 * cosine))
        spread = np.cov(sample.T).reshape(sample.shape[1], -1) if len(sample) > 1 else np.eye(sample.shape[1])
        self.directions = np.linalg.eigh(spread)[1][:, ::-1][:, :DIRECTIONS]

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates in units of epsilon: within a distance of 1 or no link."""
        return fitted(rows, len(self.directions)) @ self.directions / self.epsilon


class Meeting:
    """Compares two intervals of the sequence (or one with itself)."""

    def __init__(self, rows: np.ndarray, places: np.ndarray, copies: np.ndarray, cosine: float):
        self.rows, self.places, self.copies, self.cosine = rows, places, copies, cosine
        self.links = np.zeros(len(rows), np.int64)
        self.forest = Forest(len(rows))

    def join(self, a: slice, b: slice) -> None:
        """Link the vectors of ``a`` with those of ``b``, each pair once."""
        x, y = self.places[a], self.places[b]
        if not len(x) or not len(y):
            return
        gap = np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0))
        if gap.max() > 1 + 1e-9:
            return
        if len(x) <= TILE and len(y) <= TILE:
            self._compare(a, b)
        elif a == b:
            left, right = self._halves(a)
            for pair in ((left, left), (left, right), (right, right)):
                self.join(*pair)
        elif len(x) >= len(y):
            for half in self._halves(a):
                self.join(half, b)
        else:
            for half in self._halves(b):
                self.join(a, half)

    @staticmethod
    def _halves(s: slice) -> tuple[slice, slice]:
        middle = (s.start + s.stop) // 2
        return slice(s.start, middle), slice(middle, s.stop)

    def _compare(self, a: slice, b: slice) -> None:
        near = self.rows[a] @ self.rows[b].T >= self.cosine
        if a == b:
            np.fill_diagonal(near, False)
        self.links[a] += near @ self.copies[b]
        if a != b:
            self.links[b] += self.copies[a] @ near
        i, j = np.nonzero(near)
        self.forest.link(a.start + i, b.start + j)


def usable(vector: str) -> F.Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def meeting_blocks(ordered: DataFrame) -> DataFrame:
    """Pairs of blocks (left <= right) that may hold vectors within epsilon."""
    limits = ordered.groupBy("block").agg(F.min("places").alias("from"), *(
        f(F.col("places")[k]).alias(f"{n}{k}") for k in range(DIRECTIONS) for n, f in (("lo", F.min), ("hi", F.max))
    )).drop("from")
    # Every cell of the first direction that a block or its neighbourhood covers.
    cells = lambda lo, hi: F.explode(F.sequence(F.floor(lo), F.floor(hi))).alias("cell")
    left = limits.select(*(F.col(c).alias(f"l_{c}") for c in limits.columns), cells(F.col("lo0"), F.col("hi0")))
    right = limits.select(*(F.col(c).alias(f"r_{c}") for c in limits.columns), cells(F.col("lo0") - 1, F.col("hi0") + 1))
    near = F.lit(True)
    for k in range(DIRECTIONS):
        near &= (F.col(f"l_lo{k}") <= F.col(f"r_hi{k}") + 1.001) & (F.col(f"r_lo{k}") <= F.col(f"l_hi{k}") + 1.001)
    pairs = left.join(right, "cell").where(near)
    return pairs.select(F.least("l_block", "r_block").alias("left"), F.greatest("l_block", "r_block").alias("right")).distinct()


def link_vectors(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors``.

    Two rows are linked if the cosine of their vectors is at least ``cosine``;
    the component is the smallest id reachable by links, and its vector is kept.
    A vector that is null, zero or holds a null or non-finite component links
    with nothing.  A shorter vector counts as padded with zeros.  Repeated rows
    link with each other like any equal vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.when(usable(vector), F.col(vector)).alias("vector"))
    same = ["h1", "h2"]
    rows = rows.withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")})
    good = rows.where("vector is not null")
    distinct = good.groupBy(same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = materialize(distinct.where("first is not null"), "distinct-vectors")

    sample = distinct.orderBy(*same).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    grid = spark.sparkContext.broadcast(GridOrder(unit_vectors(sample), cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = grid.value.places(unit_vectors(batch.column("vector")))
                places = np.pad(places, ((0, 0), (0, DIRECTIONS - places.shape[1])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("first"), batch.column("copies"), batch.column("vector"), pa.array(list(places))],
                    names=["first", "copies", "vector", "places"],
                )

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.mapInArrow(place, f"first bigint, copies bigint, vector {kind}, places array<double>")
    cells = [f"cell{k}" for k in range(DIRECTIONS)]
    placed = placed.withColumns({c: F.floor(F.col("places")[k]) for k, c in enumerate(cells)})
    ordered = number_rows(placed, [*cells, "first"], "place").withColumn("block", F.floor((F.col("place") - 1) / BLOCK)).drop(*cells)
    pairs = materialize(meeting_blocks(ordered), "vector-blocks")
    both = pairs.select(F.col("left").alias("block"), "left", "right").union(
        pairs.where("left < right").select("right", "left", "right")
    )

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        ids = table["first"].to_numpy()
        block = table["block"].to_numpy()
        meeting = Meeting(
            unit_vectors(table["vector"].combine_chunks()),
            np.array(table["places"].combine_chunks().flatten()).reshape(len(ids), -1),
            table["copies"].to_numpy(),
            cosine,
        )
        cut = int(np.searchsorted(block, block[-1]))
        if cut:
            meeting.join(slice(0, cut), slice(cut, len(ids)))
        else:
            meeting.join(slice(0, len(ids)), slice(0, len(ids)))
        found = meeting.links > 0
        return pa.table({"first": ids[found], "links": meeting.links[found], "root": ids[meeting.forest.roots()[found]]})

    met = ordered.join(both, "block").groupBy("left", "right").applyInArrow(meet, "first bigint, links bigint, root bigint")
    met = materialize(met, "vector-links")
    groups = connected_components(met.select(F.col("first").alias("a"), F.col("root").alias("b")))
    links = met.groupBy("first").agg(F.sum("links").alias("links"))
    known = (
        distinct.select(*same, "first", "copies")
        .join(links, "first", "left")
        .join(groups, F.col("first") == F.col("vertex"), "left")
        .select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    found = rows.select("vec_id", *(F.when(F.col("vector").isNotNull(), F.col(h)).alias(h) for h in same)).join(known, same, "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
