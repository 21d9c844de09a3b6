"""Near-duplicate embeddings by a robust-pruned neighbour graph.

Every vector goes to the few clusters nearest to it, so the clusters'
shards overlap. Centres that lie close together share one cluster: a large
group of near copies, which has many of them, stays whole. A sample of
vectors is compared with all others, and if too many of its links lie
between shards, vectors go to more of them. In each shard a flat graph is built as in DiskANN
(Subramanya et al., 2019): a vector keeps few neighbours, pruned so that
they lie in different directions. A vector's adjacency lists from all its
shards are united. From a shard's medoid a greedy search walks towards each
of its vectors and, once near enough, expands over everything in range. All
links are verified by cosines in double precision. Each search audits its
recall against brute force on a few members and expands further if it falls
short. Vectors that the found links join are then all compared with each
other.

Equal vectors are one node. A shard with more nodes than fit one task is
dealt into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmood.llm.components import connected_components

#: Nodes of a shard: the mean that centres are chosen for, and the most that one block holds.
SHARD, BLOCK = 1_000, 2_000
#: Cluster centres, at most; they are sent to every worker.
MOST_CENTRES = 4_096
#: Clusters that a vector is assigned to at first.
OVERLAP = 3
#: Vectors that are compared with all others to see whether linked ones share a shard.
SAMPLE = 512
#: Neighbours that a vector keeps, of how many candidates, and how much closer a kept one must be to drop another.
DEGREE, CANDIDATES, SLACK = 24, 64, 1.2
#: Vectors that should keep a link to each vector.
LEAST_KNOWN = 8
#: Nodes that a search keeps in view.
BEAM = 16
#: Members whose links are audited, and the share that must be found.
AUDITED, RECALL = 16, 0.97
#: Range expansion also passes through nodes that are out of range by this much at first.
MARGIN = 0.01
#: Queries that are searched for, and pairs that are looked up, at once.
QUERIES, PAIRS = 512, 1 << 18
#: Stands for the shard of two vectors that share none.
NOWHERE = np.iinfo(np.int64).max


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = np.array(vectors.to_pylist(), np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def robust_prune(units: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Neighbours of the vectors ``own``, -1 where there are fewer than ``degree``.

    ``candidates`` has each one's nearest vectors, nearest first. The
    nearest one left is kept, and all that are much nearer to it than to
    the vector itself are dropped.
    """
    kept = np.full((len(own), degree), -1)
    others, rows = units[candidates], np.arange(len(own))
    near = 1 - np.einsum("ncd,nd->nc", others, units[own])
    left = candidates != own[:, None]
    for step in range(min(degree, candidates.shape[1])):
        at = left.argmax(axis=1)
        some = left[rows, at]
        if not some.any():
            break
        chosen = candidates[rows, at]
        kept[some, step] = chosen[some]
        between = 1 - np.einsum("ncd,nd->nc", others, units[chosen])
        left &= between * SLACK > near
        left[rows, at] = False
    return kept


def build_graph(units: np.ndarray) -> np.ndarray:
    """Adjacency lists of a shard's vectors: pruned neighbours, and links that lead to everyone."""
    kept, near = [], []
    for at in range(0, len(units), 256):
        own = np.arange(at, min(at + 256, len(units)))
        near.append(np.argsort(-(units[own] @ units.T), axis=1, kind="stable")[:, :CANDIDATES])
        kept.append(robust_prune(units, own, near[-1]))
    return np.hstack([np.concatenate(kept), links_back(np.concatenate(kept), np.concatenate(near))])


def links_back(kept: np.ndarray, nearest: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """Links towards vectors that few others keep, as the outer ones of a dense group.

    Each such vector asks its nearest ones in turn; none takes on more
    than ``degree`` of these links.
    """
    count = len(kept)
    known = np.bincount(kept[kept >= 0], minlength=count)
    back, used = np.full((count, degree), -1), np.zeros(count, np.int64)
    for column in nearest.T:
        asking = np.flatnonzero((known < LEAST_KNOWN) & (column != np.arange(count)))
        asking = asking[np.argsort(column[asking], kind="stable")]
        host = column[asking]
        place = used[host] + np.arange(len(host)) - np.searchsorted(host, host)
        taken = place < degree
        back[host[taken], place[taken]] = asking[taken]
        known[asking[taken]] += 1
        np.add.at(used, host[taken], 1)
    return back


def search(
    units: np.ndarray, graph: np.ndarray, linked: np.ndarray, queries: np.ndarray, least: float, margin: float
) -> np.ndarray:
    """Which vectors each query finds from the medoid with a cosine of ``least`` or more: a row per query.

    ``linked`` has a one where ``graph`` links two vectors, in either direction.
    Expansion follows it, also through vectors out of range by up to ``margin``.
    """
    medoid = int((units @ units.mean(axis=0)).argmax())
    count, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((count, len(units) + 1), bool)
    seen[:, [medoid, -1]] = True
    view = np.full((count, BEAM), -1)
    score = np.full((count, BEAM), -np.inf)
    done = np.ones((count, BEAM), bool)
    view[:, 0], done[:, 0] = medoid, False
    score[:, 0] = units[queries] @ units[medoid]
    while not done.all():
        at = np.where(done, -np.inf, score).argmax(axis=1)
        active = ~done[rows, at]
        done[rows, at] = True
        fresh = np.where(active[:, None], graph[view[rows, at]], -1)
        fresh = np.where(seen[rows[:, None], fresh], -1, fresh)
        seen[rows[:, None], fresh] = True
        near = np.where(fresh >= 0, np.einsum("qnd,qd->qn", units[fresh], units[queries]), -np.inf)
        view, score = np.hstack([view, fresh]), np.hstack([score, near])
        done = np.hstack([done, fresh < 0])
        best = np.argsort(-score, axis=1, kind="stable")[:, :BEAM]
        view, score, done = (np.take_along_axis(table, best, axis=1) for table in (view, score, done))
    # All queries expand together: one step leads from their fronts to all neighbours at once.
    front, found = (np.zeros((count, len(units)), bool) for _ in range(2))
    for table, bound in ((front, least - margin), (found, least)):
        ask, to = np.nonzero(score >= bound)
        table[ask, view[ask, to]] = True
    seen = front.copy()
    while front.any():
        through = np.flatnonzero(front.any(axis=0))
        fresh = (front[:, through].astype(np.float32) @ linked[through] > 0) & ~seen
        seen |= fresh
        reached = np.flatnonzero(fresh.any(axis=0))
        near = units[queries] @ units[reached].T
        found[:, reached] |= fresh[:, reached] & (near >= least)
        front = np.zeros_like(front)
        front[:, reached] = fresh[:, reached] & (near >= least - margin)
    return found


def audited_search(units: np.ndarray, graph: np.ndarray, least: float) -> np.ndarray:
    """Pairs found by a search for every vector, as wide as the audited ones need it."""
    count = len(units)
    linked = np.zeros((count, count + 1), np.float32)
    linked[np.arange(count)[:, None], graph] = 1
    linked = np.maximum(linked[:, :-1], linked[:, :-1].T)
    audited = np.unique(np.linspace(0, count - 1, AUDITED).astype(np.int64))
    truth = int((units[audited] @ units.T >= least).sum())
    margin = MARGIN
    while margin < 2 and search(units, graph, linked, audited, least, margin).sum() < RECALL * truth:
        margin *= 2
    parts = [np.arange(at, min(at + QUERIES, count)) for at in range(0, count, QUERIES)]
    found = np.concatenate([search(units, graph, linked, part, least, margin) for part in parts])
    ask, to = np.nonzero(graph >= 0)
    to = graph[ask, to]
    close = np.einsum("nd,nd->n", units[ask], units[to]) >= least
    found[ask[close], to[close]] = True
    for group in _joined(_local_roots(count, np.argwhere(found))):
        found[np.ix_(group, group)] = units[group] @ units[group].T >= least
    found |= found.T
    np.fill_diagonal(found, False)
    return np.argwhere(found)


def _joined(roots: np.ndarray) -> list[np.ndarray]:
    """The rows of each root that has several."""
    order = np.argsort(roots, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(roots[order])) + 1)
    return [group for group in groups if len(group) > 1]


def _local_roots(count: int, pairs: np.ndarray) -> np.ndarray:
    """Smallest row that each row reaches over ``pairs``."""
    roots = np.arange(count)
    while True:
        lower = roots.copy()
        np.minimum.at(lower, pairs[:, 0], roots[pairs[:, 1]])
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def merged_centres(units: np.ndarray, least: float) -> np.ndarray:
    """The cluster of each centre, as the row of its first centre.

    With r the distance of two vectors whose cosine is ``least``, centres up
    to 4 r apart are merged. So if a vector lies within r of a centre, all
    vectors linked to it have their nearest centre in the same cluster.
    """
    return _local_roots(len(units), np.argwhere(units @ units.T >= 1 - 16 * (1 - least) - 1e-9))


def nearest_clusters(units: np.ndarray, centres: np.ndarray, clusters: np.ndarray, least: float, overlap: int) -> list[np.ndarray]:
    """Clusters that each vector is assigned to, nearest first: one where that is sure to be enough, else ``overlap``."""
    order = np.argsort(clusters, kind="stable")
    ids, starts = np.unique(clusters[order], return_index=True)
    likeness = units @ centres[order].T
    likeness = np.maximum.reduceat(likeness, starts, axis=1)
    best = np.argsort(-likeness, axis=1, kind="stable")[:, :overlap]
    sure = likeness.max(axis=1) >= least
    return [ids[row[:1] if alone else row] for row, alone in zip(best, sure)]


def _by_kind(labels: pa.Array, vectors: pa.Array) -> dict[tuple[int, int], list[int]]:
    """Rows of each label and dimension."""
    kinds: dict[tuple[int, int], list[int]] = {}
    for i, kind in enumerate(zip(labels.to_pylist(), pc.list_value_length(vectors).to_pylist())):
        kinds.setdefault(kind, []).append(i)
    return kinds


def with_shards(nodes: DataFrame, least: float) -> DataFrame:
    """``nodes`` with ``centres``: ids of the clusters of its own label and dimension that each is assigned to."""
    wanted = min(MOST_CENTRES, nodes.count() * OVERLAP // SHARD + 1)
    rows = nodes.orderBy("node").limit(wanted).select("label", "vector").toArrow()
    labels, vectors = rows["label"].combine_chunks(), rows["vector"].combine_chunks()
    centres = {}
    for kind, own in _by_kind(labels, vectors).items():
        units = _unit(vectors.take(pa.array(own)))
        centres[kind] = units, np.array(own)[merged_centres(units, least)]
    most = max((len(np.unique(clusters)) for _, clusters in centres.values()), default=1)
    overlap = OVERLAP
    while True:
        placed = nodes.withColumn("centres", _assigned(centres, least, overlap)).checkpoint()
        if overlap >= most or shared_links(placed, least) >= RECALL:
            return placed
        overlap *= 2


def _assigned(centres: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]], least: float, overlap: int) -> Column:
    @F.arrow_udf("array<int>")
    def assign(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        found: list[list[int]] = [[-1]] * len(labels)
        for kind, own in _by_kind(labels, vectors).items():
            if kind in centres:
                for i, best in zip(own, nearest_clusters(_unit(vectors.take(pa.array(own))), *centres[kind], least, overlap)):
                    found[i] = best.tolist()
        return pa.array(found, pa.list_(pa.int32()))

    return assign("label", "vector")


def shared_links(placed: DataFrame, least: float) -> float:
    """Share of a sample's links, to all vectors of their labels, whose two ends have a shard in common.

    The lower one of the share of all links and the mean share of a vector,
    so that neither large nor small groups decide alone.
    """
    sample = placed.orderBy(F.desc("node")).limit(SAMPLE).select("node", "label", "vector", "centres").toArrow().combine_chunks()
    if not len(sample):
        return 1.0
    labels, vectors, centres = (sample[name].combine_chunks() for name in ("label", "vector", "centres"))
    kinds = {kind: (np.array(own), _unit(vectors.take(pa.array(own)))) for kind, own in _by_kind(labels, vectors).items()}
    names, table = sample["node"].to_numpy(), _shard_table(centres)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, shared = np.zeros((2, len(names)), np.int64)
        for batch in batches:
            nodes, own_table = batch["node"].to_numpy(), _shard_table(batch["centres"])
            for kind, own in _by_kind(batch["label"], batch["vector"]).items():
                if kind not in kinds:
                    continue
                asked, units = kinds[kind]
                pairs = np.argwhere(_unit(batch["vector"].take(pa.array(own))) @ units.T >= least)
                pairs = np.column_stack([np.array(own)[pairs[:, 0]], asked[pairs[:, 1]]])
                pairs = pairs[nodes[pairs[:, 0]] != names[pairs[:, 1]]]
                together = first_shared(own_table, table, pairs) != NOWHERE
                links += np.bincount(pairs[:, 1], minlength=len(names))
                shared += np.bincount(pairs[together, 1], minlength=len(names))
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(links[some]), pa.array(shared[some])], ["asked", "links", "shared"])

    counts = placed.select("node", "label", "vector", "centres").mapInArrow(compare, "asked long, links long, shared long")
    counts = counts.groupBy("asked").agg(F.sum("links").alias("links"), F.sum("shared").alias("shared"))
    found = counts.agg(F.sum("shared") / F.sum("links"), F.avg(F.col("shared") / F.col("links"))).first()
    return min(found) if found[0] is not None else 1.0


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_embeddings(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98
) -> DataFrame:
    """Links between vectors of one label whose cosine is ``least`` or more.

    One row per row of ``rows``: ``key``, ``n_links`` (other rows linked
    directly) and ``component_id`` (smallest key reachable, its own
    included). Rows with a null label, or a vector that is null, zero or not
    finite, link with nothing. Nothing below ``least`` is linked; a few links
    may be missed, as with any graph search.
    """
    given = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).cast("long").alias("label"))
    given = given.withColumn("node", F.when(usable(F.col("vector")) & F.col("label").isNotNull(), F.xxhash64("label", "vector")))
    nodes = given.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("key").alias("first")
    ).checkpoint()
    tasks = _tasks(with_shards(nodes, least)).checkpoint()
    shard = ["label", "dims", "shard", "one", "two"]
    lists = tasks.groupBy(*shard).applyInArrow(_adjacent, "node long, near array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    found = tasks.join(united, "node").groupBy(*shard).applyInArrow(_linker(least), "node long, links long, root long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("node", "root"))
    rooted = nodes.join(roots, "node", "left").select("node", "copies", "first", F.coalesce("root", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = rooted.join(lowest, "root").join(links, "node").select("node", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return given.select("key", "node").join(known, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id")
    )


def _tasks(nodes: DataFrame) -> DataFrame:
    """A row for every shard, and pair of blocks in it, that a node takes part in."""
    spread = nodes.select("*", F.size("vector").alias("dims"), F.explode("centres").alias("shard")).drop("first")
    blocks = spread.groupBy("label", "dims", "shard").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own, other = F.pmod("node", "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        spread.join(blocks, ["label", "dims", "shard"])
        .select("*", own.alias("block"), other)
        .withColumn("one", F.least("block", "other"))
        .withColumn("two", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def _adjacent(shard: pa.Table) -> pa.Table:
    nodes = shard["node"].to_numpy()
    graph = build_graph(_unit(shard["vector"]))
    near = [nodes[row[row >= 0]] for row in graph]
    return pa.table({"node": nodes, "near": pa.array(near, pa.list_(pa.int64()))})


def _linker(least: float) -> Callable[[pa.Table], pa.Table]:
    def link(shard: pa.Table) -> pa.Table:
        nodes, copies = shard["node"].to_numpy(), shard["copies"].to_numpy()
        order = np.argsort(nodes)
        near = shard["near"].combine_chunks()
        ids = near.flatten().to_numpy()
        owner = np.repeat(np.arange(len(nodes)), near.value_lengths().to_numpy())
        at = order[np.minimum(np.searchsorted(nodes, ids, sorter=order), len(nodes) - 1)]
        here = nodes[at] == ids
        owner, at = owner[here], at[here]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        graph = np.full((len(nodes), int(place.max(initial=0)) + 1), -1)
        graph[owner, place] = at
        pairs = audited_search(_unit(shard["vector"]), graph, least)
        pairs = pairs[_counted_here(shard, pairs)]
        links = np.bincount(pairs[:, 0], copies[pairs[:, 1]], len(nodes)).astype(np.int64)
        return pa.table({"node": nodes, "links": links, "root": nodes[_local_roots(len(nodes), pairs)]})

    return link


def _shard_table(centres: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row of shards for each vector, filled up with -2."""
    rows = centres.to_pylist()
    width = max(map(len, rows), default=1)
    return np.array([row + [-2] * (width - len(row)) for row in rows]).reshape(-1, width)


def first_shared(left: np.ndarray, right: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Lowest shard that both rows of each pair have, ``NOWHERE`` if there is none."""
    found = np.full(len(pairs), NOWHERE)
    step = max(1, 9 * PAIRS // (left.shape[1] * right.shape[1]))
    for at in range(0, len(pairs), step):
        one, two = left[pairs[at : at + step, 0]], right[pairs[at : at + step, 1]]
        common = (one[:, :, None] == two[:, None, :]).any(axis=2) & (one != -2)
        found[at : at + step] = np.where(common, one, NOWHERE).min(axis=1)
    return found


def _counted_here(shard: pa.Table, pairs: np.ndarray) -> np.ndarray:
    """Two nodes may meet in several shards and tasks; their link counts in one of them."""
    table, block = _shard_table(shard["centres"]), shard["block"].to_numpy()
    together = (shard["one"][0].as_py() == shard["two"][0].as_py()) | (block[pairs[:, 0]] != block[pairs[:, 1]])
    return (first_shared(table, table, pairs) == shard["shard"][0].as_py()) & together
