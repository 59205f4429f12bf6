"""Near-duplicate embeddings by navigable small-world graphs.

Vectors that may match (same label) are dealt into shards of bounded size and each
shard gets a hierarchical small-world graph.  Every vector then queries every shard
of its label, so each pair of shards is searched from both ends.  The nearest
neighbours of a sample of the queries are also found by brute force; until the graph
finds enough of them, the search beam is widened.  Links are verified in double
precision, and linked vectors are joined into components.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.runtime import stored
from salesmart.sources.tables import read_table

COSINE = 0.98
# Numbers a shard holds at most, 16384 vectors of 64. Each vector queries every shard, so large shards save searches.
SHARD_NUMBERS = 1 << 20
LINKS = 12
LINKING_BEAM = 32
BEAM = 64
EXPANDED = 4
AUDITED = 64
AUDITED_NEIGHBOURS = 10
LEAST_RECALL = 0.9
BLOCK = 512


class SmallWorld:
    """Hierarchical navigable small-world graph over unit vectors, searched for many queries at a time."""

    def __init__(self, vectors: np.ndarray, links: int = LINKS, beam: int = LINKING_BEAM, seed: int = 7):
        self.vectors, self.links = vectors, links
        n = len(vectors)
        levels = (-np.log(np.random.default_rng(seed).uniform(size=n, low=1e-12)) / np.log(links)).astype(int)
        self.order = np.argsort(-levels, kind="stable")  # the entry point has the highest level
        levels = levels[self.order]
        self.vectors = vectors[self.order]
        # A layer holds the first rows of this order, so a row has the same number in all layers.
        self.layers = [
            self._layer(int((levels >= level).sum()), beam) for level in range(min(int(levels[0]), 4) if n else 0, -1, -1)
        ]
        self.stray = self._stray()

    def _stray(self) -> np.ndarray:
        """Rows that no path from the entry point reaches, such as close groups that link only to each other."""
        near, reached = self.layers[-1], np.zeros(len(self.vectors) + 1, bool)  # the last place takes the padding
        reached[-1:] = True
        new = np.arange(min(1, len(near)))
        while len(new):
            reached[new] = True
            new = np.unique(near[new])
            new = new[~reached[new]]
        return np.flatnonzero(~reached)

    def _layer(self, size: int, beam: int) -> np.ndarray:
        """Link rows in blocks: each to the nearest rows found by a search among those before it and in its block."""
        near = np.full((size, 2 * self.links), -1, np.int32)
        for start in range(0, size, BLOCK):
            rows = np.arange(start, min(start + BLOCK, size))
            inside = self.vectors[rows] @ self.vectors[rows].T
            np.fill_diagonal(inside, -2)
            found, close = np.broadcast_to(rows, inside.shape), inside
            if start:
                before, cosine = self._search(near[:start], self.vectors[rows], np.zeros((len(rows), 1), np.int32), beam)
                found, close = np.hstack([before, found]), np.hstack([cosine, close])
            best = np.argsort(-close, axis=1, kind="stable")[:, : self.links]
            near[rows, : best.shape[1]] = np.where(np.take_along_axis(close, best, 1) > -2, np.take_along_axis(found, best, 1), -1)
            self._link_back(near, rows)
        return near

    def _link_back(self, near: np.ndarray, rows: np.ndarray) -> None:
        """Give each chosen neighbour a link back, in place of its farthest link if it has no room."""
        for row in rows:
            for other in near[row, : self.links]:
                if other < 0 or row in near[other]:
                    continue
                free = np.flatnonzero(near[other] < 0)
                if len(free):
                    near[other, free[-1]] = row
                else:
                    slots = near[other, self.links :]
                    slots[np.argmin(self.vectors[slots] @ self.vectors[other])] = row

    def _search(self, near: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search of one layer: for each query the best rows found, nearest first, padded with -1."""
        n, at = len(queries), np.arange(len(queries))
        seen = np.zeros((n, len(near) + 1), bool)  # the last column takes the padding
        rows = np.full((n, beam), -1, np.int32)
        close = np.full((n, beam), -2.0, np.float32)
        first = entry[:, :beam]
        rows[:, : first.shape[1]] = first
        close[:, : first.shape[1]] = np.where(first >= 0, np.einsum("qkd,qd->qk", self.vectors[first], queries), -2)
        seen[at[:, None], first] = True
        open_ = rows >= 0
        while len(active := np.flatnonzero(open_.any(axis=1))):
            next_ = np.argsort(~open_[active], axis=1, kind="stable")[:, :EXPANDED]  # the beam is in order, nearest first
            spread = np.where(np.take_along_axis(open_[active], next_, 1), rows[active[:, None], next_], -1)
            open_[active[:, None], next_] = False
            new = np.where(spread[:, :, None] >= 0, near[spread], -1).reshape(len(active), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            fresh = (new >= 0) & ~seen[active[:, None], new]
            seen[active[:, None], new] = True
            query, place = np.nonzero(fresh)
            cosine = np.full(new.shape, -2, np.float32)
            cosine[query, place] = np.einsum("id,id->i", self.vectors[new[query, place]], queries[active[query]])
            all_rows = np.hstack([rows[active], np.where(fresh, new, -1)])
            all_close = np.hstack([close[active], cosine])
            all_open = np.hstack([open_[active], fresh])
            keep = np.argsort(-all_close, axis=1, kind="stable")[:, :beam]
            rows[active] = np.take_along_axis(all_rows, keep, 1)
            close[active] = np.take_along_axis(all_close, keep, 1)
            open_[active] = np.take_along_axis(all_open, keep, 1)
        return rows, close

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query up to ``beam`` rows of the original order and their cosines, nearest first."""
        if len(queries) > BLOCK:  # a search notes for each query which rows it has seen
            parts = [self.nearest(queries[i : i + BLOCK], beam) for i in range(0, len(queries), BLOCK)]
            rows, close = (np.concatenate(part) for part in zip(*parts, strict=True))
            return rows, close
        entry = np.zeros((len(queries), 1), np.int32)
        for near in self.layers[:-1]:
            entry = self._search(near, queries, entry, 4)[0][:, :1]
        entry = np.where(entry > 0, np.hstack([entry, np.zeros_like(entry)]), np.array([0, -1], np.int32))
        rows, close = self._search(self.layers[-1], queries, entry, beam)
        return np.where(rows >= 0, self.order[rows], -1), close

    def matches(self, queries: np.ndarray, least: float, beam: int = BEAM, own: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) whose cosine may reach ``least``.

        The beam doubles until the search finds LEAST_RECALL of the nearest neighbours
        of a sample of the queries; a beam that would hold the whole shard is a scan
        of it.  A query whose whole beam matches has more matches than the beam holds
        and is answered by a scan too, and rows that the graph does not reach are
        compared with all queries.  With ``own``, the queries are the shard's rows, and
        that each matches itself does not count.
        """
        def scan(some: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            parts = [np.nonzero(queries[some[i : i + BLOCK]] @ self.vectors[rows].T >= least) for i in range(0, len(some), BLOCK)]
            at = np.concatenate([*(some[i * BLOCK + part[0]] for i, part in enumerate(parts)), []]).astype(int)
            return at, self.order[rows[np.concatenate([*(part[1] for part in parts), []]).astype(int)]]

        everyone, shard = np.arange(len(queries)), np.arange(len(self.vectors))
        beam = self.audited_beam(queries, beam, own)
        if beam >= len(shard):
            found = [scan(everyone, shard)]
        else:
            rows, close = self.nearest(queries, beam)
            hit = close >= least
            crowded = np.flatnonzero(hit[:, -1])
            hit[crowded] = False
            query, place = np.nonzero(hit)
            found = [(query, rows[query, place]), scan(crowded, shard), scan(np.setdiff1d(everyone, crowded), self.stray)]
        query, row = (np.concatenate(part) for part in zip(*found, strict=True))
        return (query[query != row], row[query != row]) if own else (query, row)

    def audited_beam(self, queries: np.ndarray, beam: int = BEAM, own: bool = False) -> int:
        """The smallest doubling of ``beam`` that finds LEAST_RECALL of the sample's AUDITED_NEIGHBOURS nearest rows."""
        sample = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int)) if len(queries) else np.arange(0)
        exact = queries[sample] @ self.vectors.T
        if own:
            exact[self.order == sample[:, None]] = -2
        count = min(AUDITED_NEIGHBOURS, len(self.vectors) - own)
        if count < 1 or not len(sample):
            return len(self.vectors)
        farthest = np.partition(exact, -count, axis=1)[:, -count, None] - 1e-6
        while beam < len(self.vectors):
            rows, close = self.nearest(queries[sample], beam)
            found = (close >= farthest) & ~((rows == sample[:, None]) & own)
            if np.minimum(found.sum(axis=1), count).mean() >= LEAST_RECALL * count:
                break
            beam *= 2
        return beam


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each of ``size`` nodes' components under the links a-b."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def shard_links(one: dict, two: dict | None, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two shards, or within one: per linked vector its node, a linked root and its number of links.

    Equal vectors are one node; ``copies`` says how many vectors each stands for.
    """
    other = two or one
    query, row = other["graph"].matches(one["units"].astype(np.float32), least - 1e-4, own=two is None)
    if two is None:  # a pair may be found from either end
        query, row = np.unique(np.sort(np.stack([query, row]), axis=0), axis=1)
    else:
        back, start = one["graph"].matches(two["units"].astype(np.float32), least - 1e-4)
        query, row = np.unique(np.hstack([np.stack([query, row]), np.stack([start, back])]), axis=1)
    sure = np.concatenate([[], *(
        (one["units"][query[i : i + 65536]] * other["units"][row[i : i + 65536]]).sum(axis=1) >= least for i in range(0, len(query), 65536)
    )]).astype(bool)
    query, row = query[sure], row[sure]
    nodes = one["nodes"] if two is None else np.concatenate([one["nodes"], two["nodes"]])
    copies = one["copies"] if two is None else np.concatenate([one["copies"], two["copies"]])
    row = row if two is None else row + len(one["nodes"])
    links = np.bincount(query, copies[row], len(nodes)) + np.bincount(row, copies[query], len(nodes))
    linked = np.flatnonzero(links)
    return nodes[linked], nodes[_roots(len(nodes), query, row)[linked]], links[linked].astype(np.int64)


def linked_vectors(
    spark: SparkSession, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = COSINE
) -> DataFrame:
    """Direct links and component of every vector.

    Vectors link if their labels are equal and not null, they have the same length
    and their cosine is at least ``least``.  A vector that is null, empty or zero, or
    that holds a null or non-finite number, links with nothing.  Returns the key,
    ``n_links``, ``component_id`` (smallest key reachable, its own included) and
    ``kept``, true where the two keys are equal.  Other columns are ignored.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("key").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0) & ~broken
    rows = rows.withColumn("digest", F.when(usable, F.sha2(F.col("vector").cast("string"), 256)))
    nodes = (
        rows.where("digest IS NOT NULL")
        .groupBy("label", "digest")
        .agg(F.min("key").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )
    nodes = stored(spark, nodes, "vectors")
    shards = nodes.groupBy("label", "length").agg(F.ceil(F.count("*") * F.col("length") / SHARD_NUMBERS).alias("shards"))
    dealt = nodes.join(shards, ["label", "length"]).withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))

    def build(group: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        units = _units(flat.reshape(len(table), -1))
        shard = {
            "nodes": table["node"].to_numpy(),
            "copies": table["copies"].to_numpy(),
            "units": units,
            "graph": SmallWorld(units.astype(np.float32)),
        }
        return pa.table({"site": [group[0]], "shard": [group[1]], "graph": pa.array([pickle.dumps(shard)], pa.binary())})

    site = F.concat_ws(":", "length", "label").alias("site")
    graphs = dealt.select(site, "shard", "node", "copies", "vector").groupBy("site", "shard").applyInArrow(build, "site string, shard long, graph binary")
    graphs = stored(spark, graphs, "graphs")
    others = graphs.select("site", F.col("shard").alias("other"), F.col("graph").alias("other_graph"))
    pairs = graphs.select("site", "shard").join(others.select("site", "other"), "site").where("shard <= other")
    pairs = pairs.join(graphs, ["site", "shard"]).join(others, ["site", "other"])

    def link(pair: tuple, table: pa.Table) -> pa.Table:
        one, two = (pickle.loads(table[c][0].as_py()) for c in ("graph", "other_graph"))
        found = shard_links(one, None if pair[1] == pair[2] else two, least)
        return pa.table(dict(zip(("a", "b", "n_links"), found, strict=True)))

    # Grouping by pair hands each call two shards, whatever a partition holds.
    links = pairs.groupBy("site", "shard", "other").applyInArrow(link, "a long, b long, n_links long")
    links = stored(spark, links, "links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(spark, links.select("a", "b")).join(counts, "node")
    nodes = nodes.select("label", "digest", "node", "copies").join(groups, "node", "left")
    component = F.coalesce("component", "node", "key")
    return rows.select("key", "label", "digest").join(nodes, ["label", "digest"], "left").select(
        F.col("key").alias(key),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of every row of ``embeddings``."""
    return linked_vectors(spark, read_table(spark, tables_dir, "embeddings"))
