"""Nearest vectors by cosine, searched in learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and the neighbour graph is cut
into parts of equal size with few links between them. A small classifier learns which part a vector
belongs to. Every vector is stored with its most probable part. A query is routed to its most
probable parts, as many as it takes to reach the wanted share of neighbours: few where the vectors
form clusters, most where they hardly do. What lies there is ranked by the exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldspark.llm.rows import arrow_map
from fieldspark.session import cut

BLOCK_ROWS = 20_000  # vectors and queries that a task compares at once


@dataclass(frozen=True)
class Router:
    """One hidden layer; `hidden` and `out` hold weights with the bias as their last row. A query
    visits its most probable parts until their chances add up to `mass`."""

    hidden: np.ndarray
    out: np.ndarray
    mass: float = 1.0

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        scores = _with_one(np.maximum(_with_one(_unit(vectors)) @ self.hidden, 0)) @ self.out
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return np.argmax(self.chances(vectors), axis=1)

    def visited(self, vectors: np.ndarray) -> list[np.ndarray]:
        chances = self.chances(vectors)
        order = np.argsort(-chances, axis=1, kind="stable")
        before = _mass_before(chances, order)
        return [parts[mass < self.mass] for parts, mass in zip(order, before)]


def _mass_before(chances: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each part in `order`, the chances of those before it."""
    sorted_chances = np.take_along_axis(chances, order, axis=1)
    return np.cumsum(sorted_chances, axis=1) - sorted_chances


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))])


def neighbour_graph(unit: np.ndarray, links: int) -> np.ndarray:
    """The `links` nearest others of each row."""
    near = np.empty((len(unit), links), np.int64)
    for at in range(0, len(unit), 500):
        cosine = unit[at : at + 500] @ unit.T
        cosine[np.arange(len(cosine)), np.arange(at, at + len(cosine))] = -2
        near[at : at + 500] = np.argpartition(-cosine, links - 1, axis=1)[:, :links]
    return near


def balanced_parts(near: np.ndarray, parts: int, sweeps: int = 10, slack: float = 1.1) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size with few links between them.

    Parts grow one after another along the links, each to its full size; then nodes move to the part
    that holds most of their neighbours, both ways, as long as there is room.
    """
    nodes = len(near)
    around: list[list[int]] = [list(row) for row in near.tolist()]
    for node, row in enumerate(near.tolist()):
        for other in row:
            around[other].append(node)
    part, left, free = np.full(nodes, -1), nodes, 0
    for number in range(parts):
        goal = -(-left // (parts - number))
        left -= goal
        ties: dict[int, int] = {}
        for _ in range(goal):
            if ties:
                node = max(ties, key=ties.get)
                del ties[node]
            else:
                while part[free] >= 0:
                    free += 1
                node = free
            part[node] = number
            for other in around[node]:
                if part[other] < 0:
                    ties[other] = ties.get(other, 0) + 1
    size, most = np.bincount(part, minlength=parts), int(slack * nodes / parts) + 1
    for _ in range(sweeps):
        moved = 0
        for node in range(nodes):
            votes = np.bincount(part[around[node]], minlength=parts)
            best = int(np.argmax(np.where(size < most, votes, -1)))
            if votes[best] > votes[part[node]]:
                size[part[node]] -= 1
                size[best] += 1
                part[node] = best
                moved += 1
        if not moved:
            break
    return part


def fit_router(vectors: np.ndarray, parts: int, recall: float, links: int = 10, width: int = 128, steps: int = 300,
               seed: int = 0) -> Router:
    """Learn a routing into at most `parts` parts; a part needs 50 sampled vectors.

    A tenth of the sample is not trained on. It tells how much of the chances a query has to visit
    to reach the share `recall` of its neighbours.
    """
    unit = _unit(vectors)
    parts = max(1, min(parts, len(unit) // 50))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), np.zeros((2, 1)))
    near = neighbour_graph(unit, links)
    part = balanced_parts(near, parts)
    # A vector should reach the parts of its neighbours as well as its own.
    wanted = np.eye(parts)[part] + np.stack([np.bincount(row, minlength=parts) for row in part[near]])
    wanted /= wanted.sum(axis=1, keepdims=True)

    random = np.random.default_rng(seed)
    weights = [random.normal(0, 1, (unit.shape[1] + 1, width)), random.normal(0, width**-0.5, (width + 1, parts))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = random.integers(len(unit) // 10, len(unit), 1000)
        x = _with_one(unit[rows])
        inner = x @ weights[0]
        h = _with_one(np.maximum(inner, 0))
        scores = h @ weights[1]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
        slopes = [x.T @ ((error @ weights[1][:-1].T) * (inner > 0)), h.T @ error]
        for w, m, s, slope in zip(weights, mean, square, slopes):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
    router = Router(*weights)
    tested = slice(0, len(unit) // 10)
    chances = router.chances(unit[tested])
    order = np.argsort(-chances, axis=1, kind="stable")
    needed = np.empty_like(chances)
    np.put_along_axis(needed, order, _mass_before(chances, order), axis=1)
    reached = np.take_along_axis(needed, router.home(unit)[near[tested]], axis=1)
    return Router(*weights, mass=float(np.quantile(reached, recall)) + 1e-9)


def _usable(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors that have a cosine: no null, NaN or infinite component, and one that is not zero."""
    value = F.col("vector")
    good = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    return table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).filter(
        F.col("id").isNotNull() & value.isNotNull()).filter(good)


def _matrix(column) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def nearest(queries: DataFrame, table: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
            parts: int = 32, recall: float = 0.95, sample_rows: int = 10_000) -> DataFrame:
    """`query_id, rank, vec_id, score`: the `k` nearest rows of `table` found for each query, itself left out.

    Nearest first, ties to the smaller id. Rows without a usable vector take no part; if lengths differ,
    only vectors of the most frequent length in `table` do. The parts are
    learnt from at most `sample_rows` vectors, drawn by hash, and enough of them are visited to find
    about the share `recall` of the true neighbours; every row is stored. Of equal vectors,
    no more than the k + 1 smallest ids can be among the nearest, so only these are stored, and equal
    queries are searched once. Rows that repeat an id count once.
    """
    usable = _usable(table, id_column, vector_column)
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    of_size = F.size("vector") == (sizes["size"] if sizes else 0)
    usable = usable.filter(of_size).dropDuplicates(["id"])
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    stored = cut(usable.withColumn("nth", nth).filter(F.col("nth") <= k + 1))
    sample = stored.filter("nth = 1").orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toPandas()
    if sample.empty:
        kind = table.schema[id_column].dataType.simpleString()
        return queries.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    router = fit_router(_matrix(sample["vector"]), parts, recall)
    shared = queries.sparkSession.sparkContext.broadcast((router.hidden, router.out, router.mass))

    asked = _usable(queries, id_column, vector_column).filter(of_size).dropDuplicates(["id"])
    same = asked.groupBy("vector").agg(F.min("id").alias("id"))
    kind = table.schema[id_column].dataType.simpleString()

    def routed(rows: DataFrame, query: bool) -> DataFrame:
        def convert():
            own = Router(*shared.value)

            def route(batch: pa.RecordBatch) -> dict:
                vectors = np.stack(batch.column(1).to_numpy(zero_copy_only=False)).astype(np.float64)
                chosen = own.visited(vectors) if query else own.home(vectors)[:, None]
                return {"id": batch.column(0), "vector": batch.column(1), "parts": [c.astype(np.int32) for c in chosen]}

            return route

        vector = table.schema[vector_column].dataType.simpleString()
        return arrow_map(rows.select("id", "vector"), convert, f"id {kind}, vector {vector}, parts array<int>").select(
            "id", "vector", F.explode("parts").alias("part"))

    # A part is searched in blocks: each block of its vectors meets each block of its queries.
    candidates, wanted = cut(routed(stored, query=False)), cut(routed(same, query=True))
    blocks = candidates.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).join(
        wanted.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("query_blocks")), "part")
    side = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    query_side = F.pmod(F.xxhash64("id"), F.col("query_blocks")).alias("query_block")
    left = wanted.join(F.broadcast(blocks), "part").select(
        "part", query_side, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "id", "vector")
    right = candidates.join(F.broadcast(blocks), "part").select(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1)).alias("query_block"), side, "id", "vector")

    def search(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query": [], "vec_id": [], "score": []})
        if asked.empty or found.empty:
            return empty
        found = found.sort_values("id")
        ids, vectors = found["id"].to_numpy(), _unit(_matrix(found["vector"]))
        rows = []
        for at in range(0, len(asked), 200):
            some = asked.iloc[at : at + 200]
            own = _unit(_matrix(some["vector"]))
            cosine = own @ vectors.T
            least = np.partition(cosine, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]
            query, other = np.nonzero(cosine >= least[:, None] - 1e-12)
            # Summed in one order, so that equal vectors get equal scores.
            rows.append(pd.DataFrame({"query": some["id"].to_numpy()[query], "vec_id": ids[other],
                                      "score": np.clip((own[query] * vectors[other]).sum(axis=1), -1, 1)}))
        return pd.concat(rows) if rows else empty

    keys = ["part", "query_block", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, f"query {kind}, vec_id {kind}, score double")
    order = [F.desc("score"), "vec_id"]
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k + 1)
    everyone = asked.join(same.withColumnRenamed("id", "query"), "vector").select(F.col("id").alias("query_id"), "query")
    return (everyone.join(best.drop("rank"), "query").filter("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
