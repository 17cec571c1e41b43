"""Mix sources to target weights by balanced sampling (the cube method).

Each document of a source is to be taken at the same rate.  The whole part of
the rate is taken outright; the rest is a probability.  The cube method moves
these probabilities step by step to 0 or 1 along directions that change neither
the number of documents nor their total size, until a few fractions are left.

Sources are cut into blocks, which move on their own.  Their left-over fractions,
two a block at most, meet in new blocks, until one block per source is left.
There the last fractions are rounded, and single documents flipped where that
brings the total nearer to its target.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.llm.common import MARKS, marked_by, read_table
from sheetwise.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)  # repeated over the sources in order
SHARE = 1.5  # size of the mix, as a share of all documents
MOST_COPIES = 2.0  # times a source may be taken
BLOCK = 2_000  # documents whose probabilities move together
EPSILON = 1e-9


def source_targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> list[float]:
    """Size to take of each source; what exceeds ``most`` times a source is reshared."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, open_ones, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_ones:
        total = sum(weight[i] for i in open_ones)
        part = {i: left * weight[i] / total for i in open_ones}
        full = {i for i in open_ones if part[i] > most * sizes[i]}
        for i in full or open_ones:
            targets[i] = most * sizes[i] if full else part[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ones -= full
    return targets


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their sum by size.

    Three fractions always leave a direction that keeps both sums, so at most
    two are left.
    """
    chance = chance.copy()
    held: list[int] = []
    for i in np.argsort(-size, kind="stable"):
        if not EPSILON < chance[i] < 1 - EPSILON:
            chance[i] = round(chance[i])
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = (float(size[k]) for k in held)
        way = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
        now = [float(chance[k]) for k in held]
        forth = min(((1 - p) / u if u > 0 else -p / u) for p, u in zip(now, way, strict=True) if u)
        back = min((p / u if u > 0 else (p - 1) / u) for p, u in zip(now, way, strict=True) if u)
        step = forth if rng.random() * (forth + back) < back else -back
        for k, p, u in zip(held, now, way, strict=True):
            moved = p + step * u
            chance[k] = round(moved) if min(abs(moved), abs(1 - moved)) < EPSILON else moved
        held = [k for k in held if 0 < chance[k] < 1]
    return chance


def land(chance: np.ndarray, size: np.ndarray, goal: float) -> np.ndarray:
    """Round the last fractions, then flip single documents while that brings
    the total size nearer to ``goal``."""
    taken = chance.round()
    error = goal - float(taken @ size)
    change = np.where(taken > 0, -size, size)
    while len(size):
        i = int(np.argmin(np.abs(error - change)))
        if abs(error - change[i]) >= abs(error):
            break
        error -= change[i]
        taken[i], change[i] = 1 - taken[i], -change[i]
    return taken


def move_block(rows: pd.DataFrame) -> pd.DataFrame:
    """One block's flight, and its landing if its source has no other block."""
    rows = rows.sort_values(["_id", "_size"], kind="stable").reset_index(drop=True)
    rng = np.random.default_rng([int(rows["_rank"][0]), int(rows["_block"][0]), int(rows["_level"][0])])
    size = rows["_size"].to_numpy() * rows["_rows"].to_numpy()
    before = rows["_chance"].to_numpy()
    chance = flight(before, size, rng)
    if rows["_blocks"][0] == 1:
        open_ones = (before > 0) & (before < 1)
        chance[open_ones] = land(chance[open_ones], size[open_ones], float(before[open_ones] @ size[open_ones]))
    return rows.assign(_chance=chance)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (0, 1, 2 ...).

    Size is the number of words.  Sources are ordered by code point, null last,
    and get the repeating ``weights``.  Rows that agree in id, source and size
    are taken together.  A null or empty text has size 0 and counts as a
    document.  The same input gives the same mix.  Input columns called like a
    result are replaced.
    """
    spark = docs.sparkSession
    texts, words = docs, F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs = texts.withColumn("size", words)
    units = docs.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"))
    units = materialize(units.agg(F.count("*").alias("_rows")), "mix-units")
    sources = units.groupBy("_source").agg(F.sum(F.col("_size") * F.col("_rows")).alias("size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r["_source"] is None, (r["_source"] or "").encode()))  # one row per source
    targets = source_targets([r["size"] for r in sources], weights, share, most)
    plan = [
        (r["_source"], i, r["size"], t, t / r["size"] if r["size"] else 0.0)
        for i, (r, t) in enumerate(zip(sources, targets, strict=True))
    ]
    plan = spark.createDataFrame(plan, "_source string, _rank int, source_size bigint, target double, _rate double")
    left = {i: r["n"] for i, r in enumerate(sources)}
    rest = units.join(F.broadcast(plan.select("_source", "_rank", "_rate")), units["_source"].eqNullSafe(plan["_source"]))
    rest = rest.select("_id", units["_source"], "_size", "_rows", "_rank", "_rate", (F.col("_rate") % 1).alias("_chance"))
    done = []
    level = 0
    while left:
        blocks = spark.createDataFrame([(i, -(-n // BLOCK)) for i, n in left.items()], "_rank int, _blocks int")
        placed = rest.join(F.broadcast(blocks), "_rank").withColumns(
            {"_level": F.lit(level), "_block": F.pmod(F.xxhash64(F.lit(level), "_id", "_size"), "_blocks").cast("int")}
        )
        moved = materialize(placed.groupBy("_rank", "_block").applyInPandas(move_block, placed.schema), "mix-level")
        open_one = (F.col("_chance") > 0) & (F.col("_chance") < 1)
        done.append(moved.where(~open_one))
        rest = moved.where(open_one).select(rest.columns)
        left = {r["_rank"]: r["count"] for r in rest.groupBy("_rank").count().collect()}
        level += 1
    if not done:
        return docs.withColumns({"source_size": F.lit(0).cast("long"), "target": F.lit(0.0), "copies": F.lit(0).cast("long")})
    chosen = reduce(DataFrame.unionByName, done).select("_id", "_source", "_size", "_chance")
    # A row's place in the mix is one bit.  Where all rows with its mark have the same, no join is needed.
    more, fewer = (marked_by(chosen.where(F.col("_chance") == x), F.xxhash64("_id", "_source"), MARKS)(F.xxhash64("doc_id", "source")) for x in (1, 0))
    placed = texts.withColumns({"_more": more, "_fewer": fewer})
    clear = placed.where("_more != _fewer").withColumn("size", words).select(*docs.columns, F.col("_more").cast("double").alias("_chance"))
    others = placed.where("_more and _fewer").withColumn("size", words).select(docs.columns)
    same = others["doc_id"].eqNullSafe(chosen["_id"]) & others["source"].eqNullSafe(chosen["_source"]) & (others["size"] == chosen["_size"])
    others = others.join(chosen, same).select(*docs.columns, "_chance")
    totals = plan.select(F.col("_source").alias("_of"), F.col("source_size").alias("_total"), F.col("target").alias("_target"), "_rate")
    mixed = clear.union(others).join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("_of")))
    return mixed.withColumns(
        {"source_size": F.col("_total"), "target": F.col("_target"), "copies": (F.floor("_rate") + F.col("_chance")).cast("long")}
    ).drop("_chance", "_rate", "_of", "_total", "_target")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
