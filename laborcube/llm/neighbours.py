"""Approximate nearest neighbours by inner product, through a neighbour graph.

The graph starts from the best partners within random groups and is improved in rounds: the
neighbours around a node (those it lists and those that list it) are compared with each other, since
a neighbour's neighbour is likely a neighbour. Queries then walk the graph greedily, always
expanding the best nodes found so far. Rounds and steps are Spark joins; only the comparisons within
one node's neighbourhood, which has a bounded size, run in numpy, on vectors rounded to one byte per
dimension. Final scores use the original vectors.

Vectors of different length (norm) get one more dimension that fills them up to one norm; then the
largest inner product is the smallest angle. Beside far longer vectors all others would look alike, so
each class of lengths, which differ by a factor of two at most, has a graph of its own. Queries start
from their own node and from a few nodes of each class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborcube.llm.tables import shuffled, written

#: Members of a random group at the start, and how many such groups each node is in. More than one
#: is needed: links must lead out of a group.
GROUP, GROUPINGS = 400, 3
_PARTNERS = "array<struct<distance:float,id:long>>"


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows that can be compared.

    Null ids, null, empty and zero vectors, those with null or non-finite components and those whose
    number of dimensions isn't the most common one are left out.
    """
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def inner_product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _matrix(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _codes(batches: Iterator[pa.RecordBatch], norm: float) -> Iterator[pa.RecordBatch]:
    """Each vector's class of length, and its code: one byte per dimension, then its length as a share of ``norm`` (float)."""
    for batch in batches:
        rows = _matrix(batch.column("vector"))
        length = np.maximum(np.linalg.norm(rows, axis=1) / norm, 1e-37).astype(np.float32)
        scaled = np.rint(rows / np.abs(rows).max(axis=1, keepdims=True) * 127).astype(np.int8)
        packed = pa.array([r.tobytes() + n.tobytes() for r, n in zip(scaled, length)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.frexp(length)[1], pa.int32()), packed], ["node", "class", "code"])


def _decoded(codes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole-numbered directions, the factor that gives each its length, and the lengths."""
    raw = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    rows = raw[:, :-4].view(np.int8).astype(np.float32)
    length = np.ascontiguousarray(raw[:, -4:]).view(np.float32)[:, 0]
    return rows, length / np.linalg.norm(rows, axis=1), length


def _apart(rows: np.ndarray, factor: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Half the squared distance of all pairs of one class, filling dimension included; the class's longest length counts as 1."""
    factor, length = factor / length, np.frexp(length)[0]
    factor = factor * length
    square = length ** 2
    fill = np.sqrt(np.maximum(1 - square, 0))
    return (np.add.outer(square, square) + np.subtract.outer(fill, fill) ** 2) / 2 - (rows @ rows.T) * np.outer(factor, factor)


def _lists(owners: np.ndarray, distance: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    pairs = pa.StructArray.from_arrays([pa.array(distance, pa.float32()), pa.array(ids, pa.int64())], ["distance", "id"])
    offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.ListArray.from_arrays(offsets, pairs)], ["node", "near"])


def _compare_members(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """For each member of each neighbourhood, its best partners there that beat its worst one."""
    for batch in batches:
        members = batch.column("members")
        edges = members.offsets.to_numpy() - members.offsets[0].as_py()
        flat = members.flatten()
        ids, worst = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 2))
        decoded = _decoded(flat.field(1)) if len(flat) else ()
        owners, distances, partners, counts = [], [], [], []
        for low, high in zip(edges[:-1], edges[1:]):
            own, first = np.unique(ids[low:high], return_index=True)
            if len(own) < 2:
                continue
            apart = _apart(*(part[low:high][first] for part in decoded))
            np.fill_diagonal(apart, np.inf)
            some = min(keep, len(own) - 1)
            best = np.argpartition(apart, some - 1, axis=1)[:, :some]
            found = np.take_along_axis(apart, best, axis=1)
            better = found < worst[low:high][first][:, None]
            owners.append(own[better.any(axis=1)])
            counts.append(better.sum(axis=1)[better.any(axis=1)])
            distances.append(found[better])
            partners.append(own[best][better])
        if owners:
            yield _lists(*map(np.concatenate, (owners, distances, partners, counts)))


def _merged(lists: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` nearest different partners of each node from all its lists."""
    every = F.array_sort(F.array_distinct(F.flatten(F.collect_list("near"))))
    return lists.groupBy("node").agg(F.slice(every, 1, degree).alias("near"))


def _around(graph: DataFrame, degree: int, seed: int) -> DataFrame:
    """``centre`` and ``member``: the nodes a node lists, and up to ``degree`` of those listing it.

    Which ones are taken changes with the ``seed``, so all get their turn over the rounds.
    """
    links = graph.select("node", F.explode("near.id").alias("other"))
    turn = Window.partitionBy("centre").orderBy(F.xxhash64(F.lit(seed), "member"), "member")
    listing = (links.select(F.col("other").alias("centre"), F.col("node").alias("member"))
               .withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= degree).drop("turn"))
    return links.select(F.col("node").alias("centre"), F.col("other").alias("member")).unionAll(listing)


def neighbour_graph(codes: DataFrame, degree: int = 32, rounds: int = 6) -> DataFrame:
    """``node`` and ``near``, its nearest nodes of its class as (distance, id), for rows of ``node``, ``class`` and ``code``."""
    groups = {row["class"]: max(1, row["count"] // GROUP) for row in codes.groupBy("class").count().collect()}
    sizes = F.create_map(*[F.lit(x) for pair in groups.items() for x in pair]) if groups else F.lit(None).cast("map<int,int>")
    draws = F.array(*[F.struct("class", F.lit(i), F.pmod(F.xxhash64(F.lit(i), "node"), F.element_at(sizes, F.col("class")))) for i in range(GROUPINGS)])
    grouped = codes.select(F.explode(draws).alias("centre"), "node", "code", F.lit(9.0).cast("float").alias("worst"))
    graph = None
    for turn in range(rounds + 1):
        if graph is not None:
            worst = F.when(F.size("near") < degree, F.lit(9.0)).otherwise(F.element_at("near.distance", -1)).cast("float")
            known = codes.join(shuffled(graph), "node", "left").select("node", "code", F.coalesce(worst, F.lit(9.0)).cast("float").alias("worst"))
            grouped = _around(graph, degree, turn).join(shuffled(known), F.col("member") == F.col("node")).select("centre", "node", "code", "worst")
        members = grouped.groupBy("centre").agg(F.collect_list(F.struct("node", "code", "worst")).alias("members"))
        keep = degree if graph is None else degree // 4
        found = members.select("members").mapInArrow(partial(_compare_members, keep=keep), f"node long, near {_PARTNERS}")
        graph = written(_merged(found if graph is None else found.unionAll(graph), degree), "graph")
    return graph


def _step(batches: Iterator[pa.RecordBatch], beam: int) -> Iterator[pa.RecordBatch]:
    """Score new candidates against their query and keep the best ``beam`` of all."""
    for batch in batches:
        queries, _, _ = _decoded(batch.column("query_code"))  # a query's own length changes no order
        nodes, pools = [], []
        for i, query in enumerate(queries):
            fresh = batch.column("fresh")[i].values
            pool = {p["id"]: p for p in batch.column("pool")[i].as_py()}
            ids = fresh.field(0).to_numpy(zero_copy_only=False)
            rows, factor, _ = _decoded(fresh.field(1))
            apart = -(rows @ query) * factor
            for at in np.argsort(apart, kind="stable")[: beam * 2].tolist():
                pool.setdefault(int(ids[at]), {"distance": float(apart[at]), "id": int(ids[at]), "open": True})
            nodes.append(batch.column("node")[i].as_py())
            pools.append(sorted(pool.values(), key=lambda p: (p["distance"], p["id"]))[:beam])
        kind = pa.list_(pa.struct([("distance", pa.float32()), ("id", pa.int64()), ("open", pa.bool_())]))
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), batch.column("query_code"), pa.array(pools, kind)],
                                         ["node", "query_code", "pool"])


def walk(queries: DataFrame, codes: DataFrame, graph: DataFrame, degree: int = 32, beam: int = 192) -> DataFrame:
    """Greedy search: ``node`` (the query) and ``found``, the ids of the best nodes it reached.

    ``queries`` has ``node``, where the walk starts, and ``query_code``. Each step expands all open
    nodes among the best ``beam``; a query is done when none is open. Nodes are opened once, so all end.
    The first step also looks at ``degree`` nodes of each class of lengths.
    """
    turn = Window.partitionBy("class").orderBy(F.xxhash64("node"), "node")
    entries = [row.node for row in codes.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= degree).select("node").collect()]
    around = written(_around(graph, degree, 0).groupBy("centre").agg(F.collect_set("member").alias("members")), "around")
    pool = "array<struct<distance:float,id:long,open:boolean>>"
    begin = F.array(F.struct(F.lit(9.0).alias("distance"), F.col("node").alias("id"), F.lit(True).alias("open"))).cast(pool)
    state, done = queries.select("node", "query_code", begin.alias("pool")), []
    while True:
        opened = state.select(F.col("node").alias("query"), F.explode(F.filter("pool", lambda p: p["open"])).alias("p"))
        reached = (opened.select("query", F.col("p.id").alias("centre")).join(shuffled(around), "centre")
                   .groupBy("query").agg(F.flatten(F.collect_list("members")).alias("reached")))
        members = F.coalesce("reached", F.array().cast("array<long>"))
        if not done:
            members = F.concat(members, F.array(*map(F.lit, entries)).cast("array<long>"))
        # Only ids travel until it is known which nodes are new to a query.
        new = (state.join(shuffled(reached), F.col("node") == F.col("query"), "left")
               .select(F.col("node").alias("query"), F.explode(F.array_except(members, "pool.id")).alias("member")))
        fresh = (new.join(shuffled(codes.select(F.col("node").alias("member"), "code")), "member")
                 .groupBy("query").agg(F.collect_list(F.struct("member", "code")).alias("fresh")))
        closed = F.transform("pool", lambda p: F.struct(p["distance"].alias("distance"), p["id"].alias("id"), F.lit(False).alias("open")))
        both = state.join(shuffled(fresh), F.col("node") == F.col("query"), "left")
        ready = both.select("node", "query_code", closed.alias("pool"), F.coalesce(
            "fresh", F.array().cast("array<struct<member:long,code:binary>>")).alias("fresh"))
        moved = ready.where(F.size("fresh") > 0).mapInArrow(partial(_step, beam=beam), f"node long, query_code binary, pool {pool}")
        after = written(moved.unionAll(ready.where(F.size("fresh") == 0).drop("fresh")), "walk")
        open_now = F.exists("pool", lambda p: p["open"])
        done.append(after.where(~open_now))
        state = after.where(open_now)
        if state.isEmpty():
            break
    found = done[0]
    for part in done[1:]:
        found = found.unionAll(part)
    return found.select("node", F.col("pool.id").alias("found"))


def nearest(table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            degree: int = 32, rounds: int = 6, beam: int = 192) -> DataFrame:
    """The ``k`` nearest rows, by largest inner product, of every row that meets ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; a row is never its own
    neighbour, ties go to the smaller id. ``is_query`` is a condition on ``id``. Rows with equal
    vectors are one node of the graph, so copies cost nothing and all count as neighbours. See
    :func:`usable_vectors` for rows that take no part; other columns are ignored, and a table
    without two usable rows gives an empty result.
    """
    rows = written(usable_vectors(table, key, vector), "vectors")
    order = Window.partitionBy("vector").orderBy("id")
    firsts = rows.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= k + 1)
    nodes = written(firsts.groupBy("vector").agg(F.min("id").alias("node"), F.array_sort(F.collect_set("id")).alias("members")), "nodes")
    norm = nodes.agg(F.max(F.sqrt(inner_product(F.col("vector"), F.col("vector"))))).first()[0] or 1.0
    codes = written(nodes.select(F.col("node").alias("id"), "vector").mapInArrow(
        partial(_codes, norm=norm * 1.001), "node long, class int, code binary"), "codes")
    graph = neighbour_graph(codes, degree, rounds)
    asked = rows.where(is_query).join(shuffled(nodes.select("vector", "node")), "vector").select(F.col("id").alias("query_id"), "node", "vector")
    starts = codes.join(shuffled(asked.select("node").distinct()), "node", "left_semi").select("node", F.col("code").alias("query_code"))
    found = walk(starts, codes, graph, degree, beam).select("node", F.explode("found").alias("other"))
    scored = (asked.join(shuffled(found), "node")
              .join(shuffled(nodes.select(F.col("node").alias("other"), F.col("vector").alias("other_vector"), "members")), "other")
              .select("query_id", inner_product(F.col("vector"), F.col("other_vector")).alias("score"), F.explode("members").alias("vec_id"))
              .where("vec_id != query_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
