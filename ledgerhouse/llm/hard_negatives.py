"""Hard negatives for contrastive training, found exactly with a multiway hyperplane tree.

The tree has two levels. A node holds a few split points, and every vector goes to the nearest one. Each leaf is stored
in blocks of bounded size, and a block keeps the range of distances between its vectors and the split points it was
compared with, those of sibling subtrees included. A search asks for scores within a window. Seen from the anchor, such
scores lie in a ring, and by the triangle inequality a block whose distance ranges can't meet the ring holds no answer.
Blocks that remain are searched in full, so results are exact.

Scores are inner products, which are no distances. With one more coordinate, which gives all vectors the length of the
longest, the distance from an anchor depends on the score alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.llm.common import stage

LARGEST = 2**28
SAMPLE_ROWS = 1024
FANOUT = 8
BLOCK_ROWS = 32_768
ANCHORS_AT_ONCE = 1024
CELLS_AT_ONCE = 2**22
NO_LIMIT = 2**62
VECTOR = "vec_id long, label long, vector binary"
FOUND = "anchor_id long, slot int, found_id long, score long"


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector (components times scale, rounded down, as packed 32-bit integers) of usable rows.

    Rows without a label or vector, with a null or non-finite component, or with one beyond 2**28 after scaling, are
    left out. Of rows with the same vec_id, the one with the smallest label and vector counts.
    """
    def convert(batches):
        for batch in batches:
            lists = batch["embedding"]
            at, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype(float)
            with np.errstate(invalid="ignore", over="ignore"):
                whole = np.floor(values * scale)
                bad = np.concatenate([[0], np.cumsum(~(np.abs(whole) <= LARGEST))])
            keep = np.flatnonzero(bad[at[1:]] == bad[at[:-1]])
            whole = np.where(np.abs(whole) <= LARGEST, whole, 0).astype("<i4")
            vectors = [whole[at[i]:at[i + 1]].tobytes() for i in keep]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(keep)), batch["label"].take(pa.array(keep)), pa.array(vectors, pa.binary())],
                ["vec_id", "label", "vector"])

    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             F.col("embedding").cast("array<double>").alias("embedding")).dropna()
    return rows.mapInArrow(convert, VECTOR).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.label", "row.vector")


@dataclass
class Tree:
    """Split points of the root and of its children, and the length that vectors are brought to."""

    width: int
    length2: float
    roots: np.ndarray
    children: list[np.ndarray]

    @property
    def slack(self) -> float:
        """More than the rounding error of any distance computed here."""
        return 1e-5 * (1 + self.length2 ** 0.5)

    def unpack(self, vectors: list[bytes]) -> np.ndarray:
        """Vectors as rows; missing components are zero."""
        rows = np.zeros((len(vectors), self.width))
        for row, data in zip(rows, vectors):
            row[:len(data) // 4] = np.frombuffer(data, "<i4")
        return rows

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """Stored vectors with the coordinate that makes them equally long."""
        return np.column_stack([rows, np.sqrt(np.maximum(0, self.length2 - (rows**2).sum(1)))])

    def leaves(self, lifted: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        root = distances(lifted, self.roots).argmin(1)
        leaf = root * FANOUT
        for r in np.unique(root):
            mine = root == r
            leaf[mine] += distances(lifted[mine], self.children[r]).argmin(1)
        return leaf

    def compared(self, leaf: int) -> np.ndarray:
        """The split points that the vectors of a leaf were compared with."""
        return np.concatenate([self.roots, self.children[leaf // FANOUT]])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T))


def spread_points(points: np.ndarray) -> np.ndarray:
    """Up to FANOUT of the points, each as far as possible from those before it."""
    chosen = [0]
    nearest = distances(points, points[:1])[:, 0]
    while len(chosen) < FANOUT and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
        nearest[chosen] = 0
    return points[chosen]


def plant(vectors: DataFrame) -> Tree | None:
    """A tree whose split points come from SAMPLE_ROWS vectors; every vector is indexed later. None without vectors."""
    def squares(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([float((np.frombuffer(v, "<i4").astype(float)**2).sum())
                                                        for v in batch["vector"].to_pylist()], pa.float64())], ["square"])

    width = vectors.agg(F.max(F.octet_length("vector"))).first()[0]
    if width is None:
        return None
    longest = vectors.select("vector").mapInArrow(squares, "square double").agg(F.max("square")).first()[0]
    tree = Tree(width // 4, longest, np.empty((0, 0)), [])
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()
    points = tree.lift(np.unique(tree.unpack([bytes(r.vector) for r in sample]), axis=0))
    tree.roots = spread_points(points)
    home = distances(points, tree.roots).argmin(1)
    tree.children = [spread_points(points[home == r]) for r in range(len(tree.roots))]
    return tree


@dataclass
class Index:
    """Stored blocks, and per leaf the number of blocks and its distance ranges (at most FANOUT squared leaves)."""

    tree: Tree
    blocks: DataFrame
    counts: dict[int, int]
    near: dict[int, np.ndarray]
    far: dict[int, np.ndarray]


def build_index(vectors: DataFrame, tree: Tree, block_rows: int = BLOCK_ROWS) -> Index:
    """Store every vector in the blocks of its leaf."""
    def home(batches):
        for batch in batches:
            leaf = tree.leaves(tree.lift(tree.unpack(batch["vector"].to_pylist())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf, pa.int64())], [*batch.schema.names, "leaf"])

    def pack(rows: pa.Table) -> pa.Table:
        leaf, block = rows["leaf"][0].as_py(), rows["block"][0].as_py()
        rows = rows.sort_by("vec_id")
        whole = tree.unpack(rows["vector"].to_pylist())
        apart = distances(tree.lift(whole), tree.compared(leaf))
        return pa.table({"leaf": [leaf], "block": [block], "ids": [rows["vec_id"].to_numpy().tobytes()],
                         "labels": [rows["label"].to_numpy().tobytes()], "vectors": [whole.astype("<i4").tobytes()],
                         "near": [apart.min(0)], "far": [apart.max(0)]})

    housed = vectors.mapInArrow(home, f"{VECTOR}, leaf long")
    counts = {r.leaf: -(-r["count"] // block_rows) for r in housed.groupBy("leaf").count().collect()}
    blocks_of = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair))
    blocks = stage(housed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks_of[F.col("leaf")])).groupBy("leaf", "block")
                   .applyInArrow(pack, "leaf long, block long, ids binary, labels binary, vectors binary, "
                                       "near array<double>, far array<double>"), "vector-blocks")
    ranges = blocks.select("leaf", F.posexplode(F.arrays_zip("near", "far")).alias("point", "range")).groupBy(
        "leaf", "point").agg(F.min("range.near").alias("near"), F.max("range.far").alias("far")).orderBy("point").collect()
    near, far = ({leaf: np.array([r[c] for r in ranges if r.leaf == leaf]) for leaf in counts} for c in ("near", "far"))
    return Index(tree, blocks, counts, near, far)


def rings(tree: Tree, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner and outer radius around each anchor for each of its windows of scores; empty windows have none outside."""
    square = (anchors**2).sum(1)[:, None] + tree.length2
    inner, outer = (np.sqrt(np.maximum(0, square - 2.0 * score)) for score in (high, low))
    return inner - tree.slack, np.where(low > high, -1, outer + tree.slack)


def reachable(apart: np.ndarray, near: np.ndarray, far: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """Whether vectors within the distance ranges may lie in a ring of an anchor that is so far from the split points."""
    least = np.maximum(near - apart, apart - far).max(1)[:, None]
    most = (apart + far).min(1)[:, None]
    return ((least <= outer) & (most >= inner) & (outer >= 0)).any(1)


def search(anchors: DataFrame, index: Index, same_label: bool, count: int, home_only: bool = False) -> DataFrame:
    """The count highest-scoring vectors within each window of each anchor, ties by smaller id.

    anchors has vec_id, label, vector, and the arrays low and high: the bounds of each window, both inclusive.
    Returns anchor_id, slot (the window's place in the arrays), found_id, score and rank. With home_only, an anchor is
    compared with one block of its own leaf, which gives a first bound cheaply.
    """
    tree, counts, near, far = index.tree, index.counts, index.near, index.far

    def route(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, ANCHORS_AT_ONCE):
                batch = whole.slice(start, ANCHORS_AT_ONCE)
                rows = tree.unpack(batch["vector"].to_pylist())
                low, high = windows(batch)
                inner, outer = rings(tree, rows, low, high)
                seen = np.column_stack([rows, np.zeros(len(rows))])
                home = tree.leaves(tree.lift(rows))
                for leaf, blocks in counts.items():
                    go = home == leaf if home_only else reachable(
                        distances(seen, tree.compared(leaf)), near[leaf], far[leaf], inner, outer)
                    if not go.any():
                        continue
                    packed = [a[go].tobytes() for a in (batch["vec_id"].to_numpy(), batch["label"].to_numpy(),
                                                        rows.astype("<i4"), low, high)]
                    blocks = 1 if home_only else blocks
                    yield pa.RecordBatch.from_pydict(
                        {"leaf": pa.array([leaf] * blocks, pa.int64()), "block": pa.array(range(blocks), pa.int64())}
                        | {f"a{i}": pa.array([data] * blocks, pa.binary()) for i, data in enumerate(packed)})

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = list(_compare(tree, row, same_label, count))
                columns = [np.concatenate(c) if found else np.empty(0, np.int64) for c in (zip(*found) if found else [[]] * 4)]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, ("i8", "i4", "i8", "i8"))],
                                                 ["anchor_id", "slot", "found_id", "score"])

    asked = anchors.select("vec_id", "label", "vector", "low", "high").mapInArrow(
        route, "leaf long, block long, a0 binary, a1 binary, a2 binary, a3 binary, a4 binary")
    found = asked.join(index.blocks, ["leaf", "block"]).mapInArrow(compare, FOUND)
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Low and high bounds as tables with a row for each anchor; anchors with fewer windows get empty ones."""
    lists = [batch[c].to_pylist() for c in ("low", "high")]
    most = max(map(len, lists[0]), default=0)
    return tuple(np.array([[*row, *[fill] * (most - len(row))] for row in rows], np.int64).reshape(len(rows), most)
                 for rows, fill in zip(lists, (1, 0)))


def _compare(tree: Tree, row: dict, same_label: bool, count: int):
    """The best of one block for a batch of anchors: arrays of anchor, window, vector and score."""
    ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
    anchor_ids, anchor_labels = (np.frombuffer(row[c], np.int64) for c in ("a0", "a1"))
    anchors = np.frombuffer(row["a2"], "<i4").reshape(len(anchor_ids), -1).astype(float)
    low, high = (np.frombuffer(row[c], np.int64).reshape(len(anchor_ids), -1) for c in ("a3", "a4"))
    apart = distances(np.column_stack([anchors, np.zeros(len(anchors))]), tree.compared(row["leaf"]))
    go = np.flatnonzero(reachable(apart, np.array(row["near"]), np.array(row["far"]), *rings(tree, anchors, low, high)))
    vectors = np.frombuffer(row["vectors"], "<i4").reshape(len(ids), -1)
    # Doubles hold every sum of products up to 2**53 exactly; longer vectors are multiplied as integers.
    kind = float if tree.length2 < 2**53 else np.int64
    vectors = vectors.astype(kind).T
    step = max(1, CELLS_AT_ONCE // len(ids))
    for start in range(0, len(go), step):
        part = go[start:start + step]
        scores = (anchors[part].astype(kind) @ vectors).astype(np.int64)
        fits = (anchor_labels[part, None] == labels) == same_label
        fits &= anchor_ids[part, None] != ids
        for slot in range(low.shape[1]):
            inside = np.where(fits & (scores >= low[part, slot, None]) & (scores <= high[part, slot, None]), scores, -NO_LIMIT)
            if len(ids) > count:
                least = np.partition(inside, len(ids) - count, axis=1)[:, len(ids) - count]
            else:
                least = np.full(len(part), -NO_LIMIT)
            which, place = np.nonzero((inside >= least[:, None]) & (inside > -NO_LIMIT))
            # Vectors lie in order of their ids, so a stable sort leaves ties in that order.
            order = np.lexsort((place, -inside[which, place], which))
            which, place = which[order], place[order]
            first = np.searchsorted(which, which)
            keep = np.arange(len(which)) - first < count
            which, place = which[keep], place[keep]
            yield anchor_ids[part][which], np.full(len(which), slot), ids[place], inside[which, place]


def hard_negatives(embeddings: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   nearness: int = 80, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For anchors and their best positives, the vectors of other labels that score nearly as high.

    embeddings has vec_id, label (whole numbers) and embedding; anchors is a condition on these rows. An anchor's
    positives are the other vectors of its label with the highest inner products; a positive's negatives are the
    highest-scoring vectors of other labels with nearness to 100 percent of its score. Ties go to the smaller vec_id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score; anchors and positives
    without a match have no rows, and an empty table gives an empty result. whole_vectors says which rows take part.
    Shorter vectors count as filled up with zeros; other columns are ignored.
    """
    vectors = stage(whole_vectors(embeddings, scale), "whole-vectors")
    tree = plant(vectors)
    if tree is None:
        return embeddings.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                           "positive_score long, negative_score long")
    index = build_index(vectors, tree, block_rows)
    asked = vectors.where(anchors)

    def with_windows(low, high):
        return {"low": F.array(low), "high": F.array(F.lit(high).cast("long"))}

    first = search(asked.withColumns(with_windows(F.lit(-NO_LIMIT + 1).cast("long"), NO_LIMIT)), index, True, positives,
                   home_only=True).where(F.col("rank") == positives).select(F.col("anchor_id").alias("vec_id"), "score")
    bound = F.coalesce("score", F.lit(-NO_LIMIT + 1).cast("long"))
    near = stage(search(asked.join(first, "vec_id", "left").withColumns(with_windows(bound, NO_LIMIT)), index, True,
                        positives), "positives")
    # Every positive of an anchor asks for one window; slots follow the order of ranks.
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found")).select(
        "vec_id", F.transform("found", lambda f: F.ceil(f.score * nearness / F.lit(100).cast("decimal(3,0)"))).cast(
            "array<long>").alias("low"), F.col("found.score").alias("high"))
    far = search(asked.join(lists, "vec_id"), index, False, negatives)
    return far.join(near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("found_id").alias("positive_id"),
                                F.col("score").alias("positive_score")), ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
