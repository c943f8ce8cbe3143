"""Nearest neighbours by cosine over balanced posting lists.

Centroids come from a bounded sample that is halved again and again, so their
lists hold about equally many vectors.  A vector near a border is copied to
the lists on both sides.  Both vectors and queries find their centroids
through an in-memory neighbour graph and keep those whose distance is within
a ratio of the nearest one's.  Only vectors and queries of one list meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class IndexSettings:
    """How vectors are listed and searched.

    ``sample`` vectors at most fit the index, with one list per
    ``list_size`` vectors, ``max_lists`` at most.  A vector is in the
    ``copies`` nearest lists at most, a query reads ``probes`` or, of many
    lists, the share ``probe_share`` at most; both only use lists within ``copy_ratio`` or ``probe_ratio`` times the distance
    to the nearest centroid, but a query reads ``least_probes`` lists at least,
    for those that lie right beside a centroid.  Lists longer than ``part_size`` are dealt to
    several tasks.
    """

    sample: int = 32_768
    list_size: int = 1_000
    max_lists: int = 4_096
    copies: int = 4
    copy_ratio: float = 1.1
    probes: int = 64
    # On random 64-dimensional vectors this finds 0.96 to 0.98 of the neighbours at 250 to 4,096 lists.
    probe_share: float = 1 / 8
    least_probes: int = 8
    probe_ratio: float = 1.25
    part_size: int = 20_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    wide = vectors.astype(np.float64)
    # Scaling first keeps squares of extreme components finite.
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt(np.einsum("ij,ij->i", wide, wide))[:, None]


class CentroidGraph:
    """Centroids linked to their nearest others, searched from fixed entries."""

    def __init__(self, centroids: np.ndarray, links: int = 16):
        self.centroids = centroids
        n = len(centroids)
        near = centroids @ centroids.T
        self.links = np.argsort(-near, axis=1, kind="stable")[:, : min(links, n)]
        self.entries = np.unique(np.linspace(0, n - 1, min(n, max(8, int(n ** 0.5)))).astype(np.int64))

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> CentroidGraph:
        """Halve the sample until ``n_lists`` parts are left; their means are the centroids."""
        parts = [sample]
        while len(parts) < n_lists:
            parts.sort(key=len)
            part = parts.pop()
            if len(part) < 2:
                parts.append(part)
                break
            ends = part[[0, len(part) // 2]]
            for _ in range(4):
                side = part @ (ends[0] - ends[1])
                order = np.argsort(side, kind="stable")
                halves = part[order[: len(order) // 2]], part[order[len(order) // 2:]]
                ends = np.stack([halves[1].mean(axis=0), halves[0].mean(axis=0)])
            parts += halves
        means = np.stack([part.mean(axis=0) for part in parts])
        return cls(means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12))

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector, nearest first, and their cosines."""
        width = min(width, len(self.centroids))
        found, cosines = [], []
        for at in range(0, len(vectors), 256):
            block = vectors[at: at + 256]
            if width * self.links.shape[1] >= len(self.centroids):
                # The links of so many centroids are no fewer than all centroids.
                near = np.einsum("nd,cd->nc", block, self.centroids)
                found.append(np.argsort(-near, axis=1, kind="stable")[:, :width])
                cosines.append(np.take_along_axis(near, found[-1], axis=1))
                continue
            beam = np.broadcast_to(self.entries, (len(block), len(self.entries)))
            beam, near = self._best(block, beam, width)
            while True:
                further = np.concatenate([beam, self.links[beam].reshape(len(block), -1)], axis=1)
                best, near = self._best(block, further, width)
                if best.shape == beam.shape and (best == beam).all():
                    break
                beam = best
            found.append(beam)
            cosines.append(near)
        return np.concatenate(found), np.concatenate(cosines)

    def _best(self, block: np.ndarray, centroids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        ordered = np.sort(centroids, axis=1)
        cosines = np.einsum("nd,ncd->nc", block, self.centroids[ordered])
        cosines[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -np.inf
        top = np.argsort(-cosines, axis=1, kind="stable")[:, :width]
        top = top[:, np.isfinite(np.take_along_axis(cosines, top, axis=1)).all(axis=0)]
        return np.take_along_axis(ordered, top, axis=1), np.take_along_axis(cosines, top, axis=1)

    def within_ratio(self, vectors: np.ndarray, width: int, ratio: float, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, list): the ``least`` nearest lists and others within ``ratio`` times the nearest's distance."""
        lists, cosines = self.nearest(vectors, max(width, 16))
        distance = np.sqrt(np.maximum(2 - 2 * cosines[:, :width], 0))
        near = distance <= ratio * distance[:, :1] + 1e-9
        near[:, :least] = True
        rows, places = np.nonzero(near)
        return rows, lists[rows, places]


def usable(vector: Column) -> Column:
    """Whether a vector is finite and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """The ``k`` nearest other vectors found for every row that ``queries`` selects.

    Columns: ``query_id``, ``rank`` from 1, the id column, ``score`` (cosine in
    double precision).  Ties go to the smaller id.  Rows whose id is null or
    whose vector is null, zero, not finite or of another length than most take
    no part.  Equal vectors are searched once: no list holds more than the
    ``k + 1`` smallest ids of a vector, since others can be nobody's nearest.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks"),
    ).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    id_type = vectors.schema[id_col].dataType
    result = T.StructType([
        T.StructField("query_id", id_type), T.StructField("rank", T.IntegerType()),
        T.StructField(id_col, id_type), T.StructField("score", T.DoubleType())])
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    width, total = sizes["n"], sizes["count"]
    rows = rows.filter(F.size("vector") == width).withColumns(
        {"k1": F.xxhash64("vector"), "k2": F.xxhash64(F.lit(1), "vector")})

    sample = (
        rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, settings.sample / total))
        .dropDuplicates(["k1", "k2"]).orderBy("k1", "k2").limit(2 * settings.sample).select("vector").toArrow()["vector"].combine_chunks()
    )
    sample = unit(_matrix(sample)) if len(sample) else np.eye(1, width)
    graph = CentroidGraph.fit(sample, int(np.clip(total // settings.list_size, 1, settings.max_lists)))
    probes = max(settings.probes, int(np.ceil(settings.probe_share * len(graph.centroids))))
    # Parts of each list, from its share of the sample.
    listed = np.bincount(graph.within_ratio(sample, settings.copies, settings.copy_ratio)[1], minlength=len(graph.centroids))
    parts = np.ceil(np.maximum(listed, 1) * (total / len(sample) / settings.part_size)).astype(np.int64)

    found = T.StructType([
        T.StructField("list", T.LongType()), T.StructField("part", T.LongType()), T.StructField("k1", T.LongType()),
        T.StructField("k2", T.LongType()), T.StructField("vector", T.ArrayType(T.DoubleType())),
        T.StructField("ids", T.ArrayType(id_type))])

    def deal(asks: bool):
        reach = (
            (probes, settings.probe_ratio, settings.least_probes) if asks else (settings.copies, settings.copy_ratio))

        def to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 2048):
                    block = batch.slice(start, 2048)
                    row, at = graph.within_ratio(unit(_matrix(block.column("vector"))), *reach)
                    if asks:
                        # A query reads every part of its lists.
                        again = parts[at]
                        part = np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again)
                        row, at = np.repeat(row, again), np.repeat(at, again)
                    else:
                        part = block.column("k2").to_numpy()[row] % parts[at]
                    taken = block.take(pa.array(row))
                    yield pa.record_batch([pa.array(at), pa.array(part), *taken.columns], found.names)

        return to_lists

    newest = Window.partitionBy("k1", "k2").orderBy("id")
    members = (
        rows.select("k1", "k2", "vector", "id").withColumn("place", F.row_number().over(newest)).filter(F.col("place") <= k + 1)
        .groupBy("k1", "k2").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_list("id")).alias("ids"))
    )
    asked = rows.filter("asks")
    distinct = asked.groupBy("k1", "k2").agg(F.first("vector").alias("vector"), F.array().cast(T.ArrayType(id_type)).alias("ids"))
    dealt = members.mapInArrow(deal(False), found).unionByName(distinct.mapInArrow(deal(True), found))

    best = T.StructType([
        T.StructField("k1", T.LongType()), T.StructField("k2", T.LongType()), T.StructField("id", id_type),
        T.StructField("score", T.DoubleType())])

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        counts = table["ids"].combine_chunks().value_lengths().to_numpy()
        lists, asking = table.filter(pa.array(counts > 0)), table.filter(pa.array(counts == 0))
        if not len(lists) or not len(asking):
            return best_of([], [], [])
        owned = lists["ids"].combine_chunks()
        flat, ends = owned.flatten(), np.cumsum(owned.value_lengths().to_numpy())
        held, asked_for = unit(_matrix(lists["vector"].combine_chunks())), unit(_matrix(asking["vector"].combine_chunks()))
        who, which, scores = [], [], []
        for at in range(0, len(asked_for), 256):
            block = asked_for[at: at + 256]
            near = block @ held.T
            # All that tie for the last place, as far as the last digits of a product can tell.
            last = -np.partition(-near, min(k, len(held) - 1), axis=1)[:, min(k, len(held) - 1)]
            query, top = np.nonzero(near >= last[:, None] - 1e-12)
            exact = np.einsum("ij,ij->i", block[query], held[top])
            n = np.minimum(ends[top] - np.concatenate([[0], ends])[top], k + 1)
            ids = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(ends[top] - n, n)
            who.append(np.repeat(query, n) + at)
            which.append(ids)
            scores.append(np.repeat(exact, n))
        return best_of(np.concatenate(who), flat.take(pa.array(np.concatenate(which))), np.concatenate(scores), asking)

    def best_of(who, ids, scores, asking=None) -> pa.Table:
        if asking is None:
            return best_schema().empty_table()
        order = np.lexsort((ids.to_numpy(zero_copy_only=False), -scores, who))
        who, scores = who[order], scores[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        keep = place <= k
        rows_kept = pa.array(who[keep])
        return pa.table({
            "k1": asking["k1"].take(rows_kept), "k2": asking["k2"].take(rows_kept),
            "id": ids.take(pa.array(order[keep])), "score": pa.array(scores[keep])}, schema=best_schema())

    def best_schema() -> pa.Schema:
        from pyspark.sql.pandas.types import to_arrow_schema

        return to_arrow_schema(best)

    near = dealt.groupBy("list", "part").applyInArrow(search, best).groupBy("k1", "k2", "id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asked.select(F.col("id").alias("query_id"), "k1", "k2").join(
            near.withColumn("place", F.row_number().over(Window.partitionBy("k1", "k2").orderBy(F.desc("score"), "id")))
            .filter(F.col("place") <= k + 1).drop("place"), ["k1", "k2"])
        .filter("query_id <> id")
        .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
