"""Near-duplicate embeddings by NN-descent.

The neighbour graph starts from a forest of random hyperplane trees: vectors in one leaf are
compared with each other.  Rounds of descent then compare the neighbours of each vector with one
another, since two vectors near a third are likely near each other, until a round finds no new
link.  A neighbour list that is full of links is enlarged by as many vectors that aren't, so that
a dense cluster still sees its surroundings.  Finally a sample that holds enough vectors with few
links is compared with all vectors; if links were missed, the search starts over with twice the
trees.

Links inside leaves are counted where they are found, by the first tree whose leaf a pair shares,
so a cluster of near copies never becomes a table of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.llm.frames import checkpointed, whole_groups
from meterlake.llm.simhash import Forest

TREES = 6
# Vectors that a leaf holds on average, and how many of a larger one a task compares at once.
LEAF, PART = 400, 3000
# Entries of a neighbour list, and as many again where it is full of links.
NEIGHBOURS = 6
# Vectors first compared with all others to measure recall, and the recall asked for.
AUDITED, RECALL = 400, 0.99
# Linked vectors with at most FEW links that the sample must hold, and vectors compared in one pass.
ENOUGH, FEW, PASS = 100, 10, 12_800
# Cosines computed at once.
COSINES = 4_000_000

_NEAR = "array<struct<cosine:double,id:long>>"
# Vectors that an audit of recall compares with all others at most.
MOST = 20_000


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length, scaled to length one in double precision."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each usable vector once: id (smallest vec_id), copies and vector.

    Null and zero vectors, and those with a null or non-finite component, are left out, as are
    rows without a vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    return vectors.where(usable).groupBy(F.col("embedding").alias("vector")).agg(
        F.min(F.col("vec_id").cast("long")).alias("id"), F.count(F.lit(1)).alias("copies"))


def _with_leaves(distinct: DataFrame, trees: int, depth: int) -> DataFrame:
    """``distinct`` with the leaf of each vector in each tree.  Vectors of different lengths
    never share a leaf."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == size))
                planes = np.random.default_rng(size).standard_normal((trees * depth, size))
                sides = (_unit(rows.column(2)) @ planes.T >= 0).reshape(len(rows), trees, depth)
                leaves = sides @ (1 << np.arange(depth, dtype=np.int64)) + (size << 32)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(list(leaves), pa.list_(pa.int64()))], ["id", "copies", "vector", "leaves"])

    return distinct.select("id", "copies", F.col("vector").cast("array<double>")).mapInArrow(
        descend, "id long, copies long, vector array<double>, leaves array<long>")


def _rows(table: pa.Table | pa.StructArray) -> tuple[np.ndarray, ...]:
    """id, copies, unit vectors and leaves of rows."""
    get = table.column if isinstance(table, pa.Table) else table.field
    leaves = get("leaves")
    leaves = leaves.combine_chunks() if isinstance(leaves, pa.ChunkedArray) else leaves
    return (get("id").to_numpy(), get("copies").to_numpy(), _unit(get("vector")),
            leaves.flatten().to_numpy().reshape(len(leaves), -1))


def _leaf_links(placed: DataFrame, threshold: float) -> DataFrame:
    """Compare within leaves: for each vector and leaf the links counted there, with copies and
    without (linked), a vector it is linked to by them (its hub), and its nearest neighbours."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 4):
            tree, first, second = (table.column(c)[0].as_py() for c in ("tree", "first", "second"))
            ids, copies, units, leaves = _rows(table)
            side = table.column("side").to_numpy()
            links, linked, forest, near = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), Forest(len(ids)), [[] for _ in ids]
            rows = np.flatnonzero(side == first)
            others = rows if first == second else np.flatnonzero(side == second)
            for at in range(0, len(rows), 500):
                some = rows[at:at + 500]
                cosines = units[some] @ units[others].T
                cosines[some[:, None] == others] = -2
                _nearest(cosines, ids[others], some, near, threshold)
                if first != second:
                    _nearest(cosines.T, ids[some], others, near, threshold)
                a, b = np.nonzero(cosines >= threshold)
                a, b = some[a], others[b]
                new = ~(leaves[a, :tree] == leaves[b, :tree]).any(axis=1)  # no earlier tree has the pair
                if first == second:
                    new &= a < b
                a, b = a[new], b[new]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                linked += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
                forest.link(a, b)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(links), pa.array(linked), pa.array(ids[forest.root]),
                 pa.array(near, pa.list_(pa.struct({"cosine": pa.float64(), "id": pa.int64()})))], ["id", "links", "linked", "hub", "near"])

    leaf = placed.select("id", "copies", "vector", "leaves", F.posexplode("leaves").alias("tree", "leaf"))
    sizes = placed.select(F.posexplode("leaves").alias("_t", "_l")).groupBy("_t", "_l").agg(
        F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    cut = leaf.join(sizes, (F.col("tree") == F.col("_t")) & (F.col("leaf") == F.col("_l"))).withColumn(
        "side", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keys = ["tree", "leaf", "first", "second"]
    dealt = met.select("tree", "leaf", F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"),
                       "side", "id", "copies", "vector", "leaves")
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, f"id long, links long, linked long, hub long, near {_NEAR}")


def _nearest(cosines: np.ndarray, ids: np.ndarray, rows: np.ndarray, near: list[list], threshold: float) -> None:
    """Add to each row's list its nearest vectors: links, and others, up to NEIGHBOURS of each."""
    for kind in (cosines, np.where(cosines >= threshold, -2, cosines)):
        k = min(NEIGHBOURS, kind.shape[1])
        best = np.argpartition(-kind, k - 1, axis=1)[:, :k]
        for row, which, found in zip(rows, best, np.take_along_axis(kind, best, 1)):
            near[row] += [{"cosine": c, "id": i} for c, i in zip(found.tolist(), ids[which].tolist()) if c > -2]


def _lists(found: DataFrame, threshold: float) -> DataFrame:
    """One list for each vector: its nearest neighbours, enlarged if they are all links."""
    best = F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))), asc=False)
    near = F.slice(F.col("best"), 1, NEIGHBOURS)
    more = F.slice(F.filter("best", lambda x: x["cosine"] < threshold), 1, NEIGHBOURS)
    return found.groupBy("id").agg(best.alias("best")).select("id", F.array_union(near, more).alias("near"))


def _descend(lists: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """Compare the neighbours of each vector with one another.

    Returns a row for each compared vector: id, near (the nearest found) and links, those of
    them that no leaf has shown.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"cosine": pa.float64(), "id": pa.int64()}))
        for batch in batches:
            out: tuple[list, list, list] = ([], [], [])
            members = batch.column(0)
            for at in range(len(members)):
                ids, _, units, leaves = _rows(members[at].values)
                cosines = units @ units.T
                np.fill_diagonal(cosines, -2)
                best = cosines.argmax(axis=1)
                fresh = (cosines >= threshold) & ~(leaves[:, None] == leaves[None]).any(axis=2)
                for row in range(len(ids)):
                    out[0].append(int(ids[row]))
                    out[1].append([{"cosine": float(cosines[row, best[row]]), "id": int(ids[best[row]])}])
                    out[2].append(ids[fresh[row]].tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], kind), pa.array(out[2], pa.list_(pa.int64()))], ["id", "near", "links"])

    pairs = lists.select(F.col("id").alias("centre"), F.explode("near.id").alias("_u"))
    members = pairs.join(placed, F.col("_u") == F.col("id")).groupBy("centre").agg(
        F.collect_list(F.struct("id", "copies", "vector", "leaves")).alias("members"))
    return members.where(F.size("members") > 1).select("members").mapInArrow(compare, f"id long, near {_NEAR}, links array<long>")


def _recall(placed: DataFrame, counted: DataFrame, threshold: float) -> float:
    """The mean share of its links that ``counted`` (id, n) has of a linked vector.

    Equal vectors count once.  Vectors with few links and those in large groups are averaged
    apart, and the lower mean is returned.  The sample grows until it holds enough of the
    former, or ``MOST`` vectors: where so many have so few links, hardly any can be lost.
    """
    slices, done, more = math.ceil(placed.count() / AUDITED), 0, 1
    shares = np.zeros((2, 2))  # number of vectors and sum of shares, for few links and for many
    while done < slices and done * AUDITED < MOST and shares[0, 0] < ENOUGH:
        part = F.pmod(F.xxhash64("id"), F.lit(slices))
        sample = placed.where((part >= done) & (part < done + more)).select("id", "vector").toPandas()
        done, more = done + more, min(done + more, PASS // AUDITED)
        if len(sample):
            exact = _exact_links(placed, sample, threshold).where("exact > 0")
            share = F.least(F.lit(1.0), F.coalesce("n", F.lit(0)) / F.col("exact"))
            for row in exact.join(counted, F.col("_id") == F.col("id"), "left").groupBy(
                    (F.col("exact") > FEW).cast("int").alias("many")).agg(F.count(F.lit(1)).alias("vectors"), F.sum(share).alias("shares")).collect():
                shares[row.many] += row.vectors, row.shares
    return min((found / n for n, found in shares.tolist() if n), default=1.0)


def _exact_links(placed: DataFrame, sample: pd.DataFrame, threshold: float) -> DataFrame:
    """_id and exact, the number of different vectors linked to each vector of ``sample``."""
    known = {}
    for size, rows in sample.groupby(sample["vector"].map(len)):
        known[size] = rows["id"].to_numpy(), _unit(pa.array(rows["vector"].tolist()))
    sent = placed.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = {size: np.zeros(len(ids), np.int64) for size, (ids, _) in sent.value.items()}
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for size, (ids, units) in sent.value.items():
                rows = batch.filter(pa.array(lengths == size))
                step = max(1, COSINES // len(ids))
                for at in range(0, rows.num_rows, step):
                    some = rows.slice(at, step)
                    close = (units @ _unit(some.column(1)).T >= threshold) & (ids[:, None] != some.column(0).to_numpy())
                    exact[size] += close.sum(axis=1)
        for size, (ids, _) in sent.value.items():
            yield pa.RecordBatch.from_pydict({"_id": pa.array(ids), "exact": pa.array(exact[size])})

    return placed.select("id", "vector").mapInArrow(count, "_id long, exact long").groupBy("_id").agg(F.sum("exact").alias("exact"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, trees: int = TREES) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, whatever their other columns say.

    Returns a row for each input row: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id that links reach) and kept (whether that is its own).
    Unusable vectors (see :func:`distinct_vectors`) link with nothing.  Equal vectors link with
    each other, repeated rows included.
    """
    distinct = checkpointed(distinct_vectors(vectors))
    depth = max(0, math.ceil(math.log2(max(1, distinct.count()) / LEAF)))
    trees = trees if depth else 1  # a tree without levels has one leaf
    while True:
        placed = checkpointed(_with_leaves(distinct, trees, depth))
        leaves = checkpointed(_leaf_links(placed, threshold))
        near, pairs, known = leaves.select("id", "near"), None, 0
        while True:
            found = checkpointed(_descend(_lists(near, threshold), placed, threshold))
            new = found.select(F.col("id").alias("a"), F.explode("links").alias("b"))
            pairs = checkpointed((new if pairs is None else new.unionAll(pairs)).distinct())
            near, before, known = near.unionAll(found.select("id", "near")), known, pairs.count()
            if known == before:
                break
        copies = placed.select(F.col("id").alias("_b"), "copies")
        late = pairs.join(copies, F.col("b") == F.col("_b")).select(F.col("a").alias("id"), F.col("copies").alias("links"))
        counted = leaves.select("id", "links").unionAll(late).groupBy("id").agg(F.sum("links").alias("n"))
        different = leaves.select("id", "linked").unionAll(pairs.select(F.col("a").alias("id"), F.lit(1).cast("long").alias("linked")))
        if depth == 0 or _recall(placed, different.groupBy("id").agg(F.sum("linked").alias("n")), threshold) >= RECALL:
            break
        trees *= 2
    grouped = connected_components(leaves.select("id", "hub").unionAll(pairs))
    classes = distinct.join(counted.withColumnRenamed("id", "_c"), F.col("id") == F.col("_c"), "left").join(
        grouped, F.col("id") == F.col("node"), "left").select(
        F.col("vector").alias("_vector"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return rows.join(classes, (F.col("embedding") == F.col("_vector")) & F.col("vec_id").isNotNull(), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"))
