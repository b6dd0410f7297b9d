"""Near-duplicate vectors found on a robustly pruned flat graph.

Vectors link when their labels are equal and their cosine is at least ``least``.

1. Equal vectors become one; its copies are counted.
2. Cells around sampled centres overlap: each vector joins its nearest cells.
   Cells are cut into shards of about SHARD vectors, however large they are.
3. In each shard every vector keeps up to DEGREE neighbours, pruned so that none
   lies much closer to another neighbour than to the vector (robust pruning), and
   those further ones without which some of the shard could not be reached from
   it.  A vector's lists from all its shards are united.
4. Every vector searches the shards of all its cells: greedily from the shard's
   medoid until its BEAM best finds are opened and none better appears, and from every
   vector in range on to its neighbours, until the range holds nothing new.  Cosines
   are computed in double precision, so no link is false.  Two shards of a cell meet
   in one task, which gives every link to both its ends; two vectors that share
   several cells are linked in the first of them only, so each link counts once.
5. An audit compares the link counts of up to AUDITED vectors with brute force
   over all vectors, in total and vector by vector.  While recall is below
   ``recall``, the search is repeated with twice the overlap.  If it is still too
   low beyond MOST_OVERLAP, all vectors of a label are compared in full blocks,
   which misses nothing but takes time with the square of their number.

A task passes on link counts and the links that keep its finds connected, never
all pairs.  Vectors that are null or zero or hold null or non-finite values, and
those without a label, link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.joins import broadcast_if_small
from examlake.llm.common import read, saved
from examlake.llm.components import components, spanning_links

SHARD = 800
DEGREE = 32
TOGETHER = 128                   # vectors that choose their neighbours at the same time
SLACK = 1.2                      # how much closer a neighbour must be to hide another
BEAM = 16                        # a greedy search ends when so many of its best finds are opened
OVERLAP = 3                      # nearest cells that a vector joins at first
CENTRES = 16384                  # most centres of all cells: the broadcast bound
AUDITED = 1000
MOST_OVERLAP = 16


def _unit(vectors) -> np.ndarray:
    matrix = np.stack([np.asarray(v, np.float64) for v in vectors])
    return matrix / np.linalg.norm(matrix / np.abs(matrix).max(axis=1, keepdims=True), axis=1, keepdims=True) \
        / np.abs(matrix).max(axis=1, keepdims=True)


def pruned_neighbours(points: np.ndarray) -> list[np.ndarray]:
    """For each unit vector the rows of its neighbours.

    First up to DEGREE near ones after robust pruning, then every point that lies
    closer to the vector than to all neighbours chosen so far.  So for any target
    a vector either links to it or has a neighbour closer to it: every point can be
    reached from every other, also out of a large group of near copies.
    """
    if len(points) < 2:
        return [np.array([], np.int64) for _ in points]
    far = np.sqrt(np.maximum(0, 2 - 2 * points @ points.T))
    np.fill_diagonal(far, np.inf)
    return [near for at in range(0, len(points), TOGETHER) for near in _neighbours(far[at:at + TOGETHER], far)]


def _neighbours(own: np.ndarray, far: np.ndarray) -> list[np.ndarray]:
    """The neighbours of some vectors, which choose their next one at the same time.

    ``own`` has the distances from these vectors to all points, ``far`` those between all points.
    """
    rows = np.arange(len(own))
    near = np.argsort(own, axis=1, kind="stable")[:, :min(2 * DEGREE, len(far) - 1)]
    length, left = np.take_along_axis(own, near, axis=1), np.ones(near.shape, bool)
    linked, choices = np.zeros(own.shape, bool), []
    while left.any() and len(choices) < DEGREE:
        place = left.argmax(axis=1)                  # where none is left, the first neighbour again
        chosen = near[rows, place]
        left &= SLACK * far[chosen[:, None], near] > length
        left[rows, place] = False
        linked[rows, chosen] = True
        choices.append(chosen)
    # Pairs of a vector and a point that lies no farther from it than from its neighbours.
    row, point = np.nonzero((far[choices[0]] >= own) & ~linked)
    for chosen in choices[1:]:
        still = far[chosen[row], point] >= own[row, point]
        row, point = row[still], point[still]
    nearest_first = np.lexsort((own[row, point], row))
    row, point = row[nearest_first], point[nearest_first]
    while len(row):
        first = np.diff(row, prepend=-1) > 0
        linked[row[first], point[first]] = True
        chosen[row[first]] = point[first]
        still = ~first & (far[chosen[row], point] >= own[row, point])
        row, point = row[still], point[still]
    return [np.flatnonzero(others) for others in linked]


def range_search(queries: np.ndarray, points: np.ndarray, neighbours: list[np.ndarray], least: float) -> np.ndarray:
    """Cosines (queries by points) of all points visited; -2 elsewhere.

    ``neighbours`` has the rows in points that each point links to; links are
    followed both ways.  Most points of a shard are visited, so one matrix product
    gives their cosines for far less than computing them visit by visit.
    """
    graph = np.zeros((len(points), len(points)), bool)
    graph[np.repeat(np.arange(len(points)), [len(n) for n in neighbours]), np.concatenate(neighbours)] = True
    graph = np.packbits(graph | graph.T, axis=1)
    cosines = queries @ points.T
    visited, opened = np.zeros(cosines.shape, bool), np.zeros(cosines.shape, bool)
    visited[:, (points @ points.mean(axis=0)).argmax()] = True
    beam = min(BEAM, len(points))
    while True:
        seen = np.where(visited, cosines, -2)
        best = np.partition(seen, -beam, axis=1)[:, -beam, None]
        todo = (seen >= np.minimum(best, least)) & visited & ~opened
        query, point = np.nonzero(todo)
        if not len(query):
            return seen
        opened |= todo
        first = np.flatnonzero(np.diff(query, prepend=-1))
        reached = np.unpackbits(np.bitwise_or.reduceat(graph[point], first, axis=0), axis=1, count=len(points))
        visited[query[first]] |= reached.astype(bool)


def places_in(nodes: np.ndarray, lists: list[np.ndarray]) -> list[np.ndarray]:
    """For each list the places in the sorted ``nodes`` of its members that are among them."""
    members, ends = np.concatenate(lists), np.cumsum([len(members) for members in lists])[:-1]
    places = np.minimum(np.searchsorted(nodes, members), len(nodes) - 1)
    among = nodes[places] == members
    return [place[known] for place, known in zip(np.split(places, ends), np.split(among, ends))]


def _cells(vectors: DataFrame, overlap: int) -> DataFrame:
    """Each vector with ``cells``, its nearest cells within its label, nearest first."""
    count = vectors.count()
    share = min(OVERLAP / SHARD, CENTRES / max(1, count) / 2)    # a cell and its overlap fill a shard
    draw = F.pmod(F.xxhash64("node", F.lit(41)), F.lit(1 << 30)) / float(1 << 30)
    centres: dict[tuple, list] = {}
    for row in vectors.where(draw < share).orderBy("node").limit(CENTRES).collect():
        centres.setdefault((row.label, len(row.embedding)), []).append(row.embedding)
    shared = vectors.sparkSession.sparkContext.broadcast({k: _unit(v) for k, v in centres.items()})

    @F.pandas_udf("array<int>")
    def nearest(label: pd.Series, embedding: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(label), dtype=object)
        keys = pd.Series(list(zip(label, embedding.map(len))))
        for key, rows in keys.groupby(keys).groups.items():
            if key in shared.value:
                close = np.argsort(-_unit(embedding.iloc[rows]) @ shared.value[key].T, axis=1, kind="stable")
                for row, cells in zip(rows, close[:, :overlap]):
                    out[row] = cells.tolist()
        return out
    return vectors.withColumn("cells", nearest("label", "embedding"))


def _search(vectors: DataFrame, least: float, overlap: int) -> tuple[DataFrame, DataFrame]:
    """Link counts (node, links) and connecting links (a, b) of distinct vectors.

    Without overlap each label is one cell, whose shards are compared in full.
    """
    placed = _cells(vectors, overlap) if overlap else vectors.withColumn("cells", F.array(F.lit(0)))
    placed = saved(placed.withColumn("size", F.size("embedding")))
    cell = ["label", "size", "cell"]
    members = placed.withColumn("cell", F.explode("cells"))
    parts = broadcast_if_small(saved(members.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("parts"))))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    members = members.join(parts, cell).withColumn("part", part)

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        nodes = shard["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "near": [nodes[n] for n in pruned_neighbours(_unit(shard["embedding"]))]})
    lists = (members.groupBy(*cell, "part").applyInPandas(build, "node long, near array<long>")
             .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    members = members.join(lists, "node") if overlap else members.withColumn("near", F.array().cast("array<long>"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    meetings = members.withColumn("other", other).select(
        *cell, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "node", "copies", "embedding", "near", "cells")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        here, low, high = group["cell"].iloc[0], group["low"].iloc[0], group["high"].iloc[0]
        sides = [group[group["part"] == part].sort_values("node") for part in ((low,) if low == high else (low, high))]
        nodes, copies = ([side[name].to_numpy() for side in sides] for name in ("node", "copies"))
        vectors, cells = [_unit(side["embedding"]) for side in sides if len(side)], [np.stack(side["cells"]) for side in sides if len(side)]
        if len(vectors) < len(sides):
            return pd.DataFrame({"node": [], "links": [], "other": []})

        def found(asked: int, points: int) -> np.ndarray:
            if not overlap:
                return vectors[asked] @ vectors[points].T >= least
            neighbours = places_in(nodes[points], list(sides[points]["near"]))
            return range_search(vectors[asked], vectors[points], neighbours, least) >= least
        linked = found(0, -1)
        linked = linked | (linked if low == high else found(-1, 0)).T
        if low == high:
            np.fill_diagonal(linked, False)
        a, b = np.nonzero(linked)
        shared = (cells[0][a][:, :, None] == cells[-1][b][:, None]).any(axis=2)
        first = np.where(shared, cells[0][a], np.iinfo(np.int32).max).min(axis=1) == here
        a, b = a[first], b[first]
        counts = [np.bincount(a, copies[-1][b], len(nodes[0]))]
        if low != high:
            counts.append(np.bincount(b, copies[0][a], len(nodes[1])))
        own, links = np.concatenate(nodes), np.concatenate(counts).astype(np.int64)
        a, b = spanning_links(nodes[0][a], nodes[-1][b])
        return pd.concat([pd.DataFrame({"node": own, "links": links, "other": None}),
                          pd.DataFrame({"node": a, "links": 0, "other": b})]).astype({"other": "Int64"})
    found = saved(meetings.groupBy(*cell, "low", "high").applyInPandas(search, "node long, links long, other long"))
    return (saved(found.where("other IS NULL").groupBy("node").agg(F.sum("links").alias("links"))),
            found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))


def audited_recall(vectors: DataFrame, counts: DataFrame, least: float) -> float:
    """Found links of up to AUDITED vectors against brute force.

    The smaller of two shares: of all their links, where large groups weigh most,
    and the mean share of each linked vector, where a pair weighs as much.
    """
    draw = F.xxhash64("node", F.lit(43))
    asked = vectors.join(counts, "node").orderBy(draw, "node").limit(AUDITED).collect()
    groups: dict[tuple, list] = {}
    for row in asked:
        groups.setdefault((row.label, len(row.embedding)), []).append(row)
    shared = vectors.sparkSession.sparkContext.broadcast(
        {key: (np.array([r.node for r in rows]), _unit([r.embedding for r in rows])) for key, rows in groups.items()})

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby([batch["label"], batch["embedding"].map(len)]):
                if key in shared.value:
                    nodes, points = shared.value[key]
                    linked = (_unit(rows["embedding"]) @ points.T >= least) & (rows["node"].to_numpy()[:, None] != nodes[None])
                    true = rows["copies"].to_numpy() @ linked
                    yield pd.DataFrame({"node": nodes[true > 0], "links": true[true > 0]})
    true = dict(vectors.mapInPandas(links, "node long, links long").groupBy("node").agg(F.sum("links")).collect())
    found = {row.node: row.links for row in asked if row.node in true}
    if not true:
        return 1.0
    return min(1.0, sum(found.values()) / sum(true.values()), float(np.mean([found[node] / true[node] for node in true])))


def near_vectors(rows: DataFrame, least: float = 0.93, recall: float = 0.97) -> DataFrame:
    """Per vector: vec_id, n_links, component_id (smallest vec_id reachable) and kept."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & F.coalesce(
        F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = saved(rows.select(F.col("vec_id").cast("long"), "label", vector.alias("embedding"), usable.alias("usable"))
                 .withColumn("same", F.struct(F.xxhash64("label", "embedding"), F.xxhash64("embedding", F.lit(1)))))
    vectors = saved(rows.where("usable").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding")))
    overlap = OVERLAP
    while True:
        counts, links = _search(vectors, least, overlap)
        if not overlap or audited_recall(vectors, counts, least) >= recall:
            break
        overlap = 2 * overlap if overlap < MOST_OVERLAP else 0
    classes = saved(vectors.select("same", "node", "copies").join(counts, "node").join(components(links), "node", "left")
                    .select("same", (F.col("links") + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "node").alias("component_id")))
    found = rows.where("usable").select("vec_id", "same").join(classes, "same").select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the near-duplicate group of every vector."""
    return near_vectors(read(spark, data_dir, "embeddings"))
