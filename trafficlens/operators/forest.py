"""Random cut forest: training by sampled trees, deterministic scoring and score attribution.

Algorithm (Guha, Mishra, Roy and Schrijvers, "Robust Random Cut Forest Based
Anomaly Detection on Streams", ICML 2016): a tree splits its sample recursively,
choosing a dimension with probability proportional to its range and a cut point
uniformly within it; equal points share a leaf with a count. A point's anomaly
score is its collusive displacement: after inserting it, the largest ratio of
sibling size to own-subtree size on its path to the root. Here the insertion is
notional and its randomness is integrated out: at every node on the point's
descent we add the probability that the insertion's random cut separates the point
there, times the displacement that separation causes. The score is therefore
deterministic, needs no randomness at scoring time, and works for training
points as well as new ones. Peaks and dips both score high.

Spark layout
------------
* Sampling: each row draws, per tree, a seeded uniform ``u = xxhash64(keys, id,
  tree, seed)``; a tree keeps its ``sample_size`` smallest ``u``. Rows are first
  thinned to those with ``u`` under a threshold that keeps about six standard
  deviations more than needed, so rows x trees is never materialised.
* Training: ``groupBy(keys, tree).applyInPandas``; every group holds at most a
  few hundred points, and each tree becomes one model row of flat arrays.
* Scoring: a series of ``n`` rows is spread over ``max(buckets, ceil(n /
  rows_per_bucket))`` buckets by a hash of the row id, the (small, bounded) forest
  rows of the series are replicated to each of its buckets, and
  ``cogroup(...).applyInPandas`` scores a bucket against the whole forest. A hot
  series gets more buckets, so no group grows past ``rows_per_bucket``; the forest
  copies grow with the number of buckets, not with the series.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.operators.series import _keys

TREE_FIELDS = [
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("n_nodes", T.IntegerType()),
    T.StructField("dim", T.ArrayType(T.IntegerType())),
    T.StructField("cut", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("mass", T.ArrayType(T.LongType())),
    T.StructField("lo", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("hi", T.ArrayType(T.ArrayType(T.DoubleType()))),
]


# --- numpy kernels ---------------------------------------------------------

class Tree:
    """A random cut tree as flat arrays; node 0 is the root, ``dim == -1`` marks a leaf."""

    __slots__ = ("dim", "cut", "left", "right", "mass", "lo", "hi")

    def __init__(self, dim, cut, left, right, mass, lo, hi):
        self.dim = np.asarray(dim, dtype=np.int64)
        self.cut = np.asarray(cut, dtype=np.float64)
        self.left = np.asarray(left, dtype=np.int64)
        self.right = np.asarray(right, dtype=np.int64)
        self.mass = np.asarray(mass, dtype=np.float64)
        self.lo = np.asarray(lo, dtype=np.float64)
        self.hi = np.asarray(hi, dtype=np.float64)

    @property
    def size(self) -> int:
        return len(self.dim)


def build_tree(points: np.ndarray, rng: np.random.Generator) -> Tree:
    """Build one random cut tree over ``points`` (m x d)."""
    pts = np.asarray(points, dtype=np.float64)
    if pts.ndim != 2 or len(pts) == 0:
        raise ValueError("a tree needs at least one point")
    dim, cut, left, right, mass, lo, hi = [], [], [], [], [], [], []

    def new_node(idx):
        sub = pts[idx]
        dim.append(-1)
        cut.append(0.0)
        left.append(-1)
        right.append(-1)
        mass.append(len(idx))
        lo.append(sub.min(axis=0))
        hi.append(sub.max(axis=0))
        return len(dim) - 1

    stack = [(new_node(np.arange(len(pts))), np.arange(len(pts)))]
    while stack:
        node, idx = stack.pop()
        span = hi[node] - lo[node]
        total = span.sum()
        if total <= 0 or len(idx) == 1:
            continue
        cum = np.cumsum(span)
        while True:
            d = min(int(np.searchsorted(cum, rng.random() * total, side="right")), len(span) - 1)
            if span[d] <= 0:
                continue
            c = lo[node][d] + rng.random() * span[d]
            go_left = pts[idx, d] <= c
            if go_left.any() and not go_left.all():
                break
        dim[node], cut[node] = d, c
        li, ri = idx[go_left], idx[~go_left]
        ln, rn = new_node(li), new_node(ri)
        left[node], right[node] = ln, rn
        stack.append((ln, li))
        stack.append((rn, ri))
    return Tree(dim, cut, left, right, mass, np.vstack(lo), np.vstack(hi))


def build_stacked(samples: Sequence[np.ndarray], rng: np.random.Generator) -> tuple[Tree, np.ndarray]:
    """Build one random cut tree per sample, all trees at once, level by level.

    Returns them as one set of node arrays, with the tree of each node; the first nodes are the roots.

    Each level handles every open node of every tree with a few array operations:
    the open nodes' points sit in contiguous segments of one index array, bounding
    boxes come from ``reduceat``, the cut dimension is drawn with probability
    proportional to its range and the cut uniformly within it, and every segment is
    parted in place into its two children. The trees follow the same
    construction as :func:`build_tree`.
    """
    sizes = np.asarray([len(s) for s in samples], dtype=np.int64)
    if len(sizes) == 0 or sizes.min() == 0:
        raise ValueError("every tree needs at least one point")
    # One row per dimension: numpy is several times faster along long rows than across short ones.
    pts = np.ascontiguousarray(np.vstack([np.asarray(s, dtype=np.float64) for s in samples]).T)
    d, n = pts.shape
    cap = 2 * n
    n_dim = np.full(cap, -1, dtype=np.int64)
    n_cut = np.zeros(cap)
    n_left = np.full(cap, -1, dtype=np.int64)
    n_right = np.full(cap, -1, dtype=np.int64)
    n_mass = np.zeros(cap)
    n_lo = np.zeros((d, cap))
    n_hi = np.zeros((d, cap))
    n_tree = np.zeros(cap, dtype=np.int64)
    n_tree[: len(samples)] = np.arange(len(samples))
    used = len(samples)
    live = np.arange(n)
    mass = sizes.copy()
    seg_node = np.arange(len(samples), dtype=np.int64)
    while len(seg_node):
        starts = np.concatenate([[0], np.cumsum(mass)[:-1]])
        block = pts.take(live, axis=1)
        lo = np.minimum.reduceat(block, starts, axis=1)
        hi = np.maximum.reduceat(block, starts, axis=1)
        n_mass[seg_node], n_lo[:, seg_node], n_hi[:, seg_node] = mass, lo, hi
        span = hi - lo
        total = span.sum(axis=0)
        split = (mass > 1) & (total > 0)
        idx = np.nonzero(split)[0]
        k = len(idx)
        if k == 0:
            break
        cum = np.cumsum(span[:, idx], axis=0)
        draw = (1.0 - rng.random(k)) * total[idx]
        dim = np.minimum((cum < draw).sum(axis=0), d - 1)
        # Below the upper bound even between neighbouring floats, so that no side is empty.
        cut = np.minimum(lo[dim, idx] + rng.random(k) * span[dim, idx], np.nextafter(hi[dim, idx], lo[dim, idx]))
        parents = seg_node[idx]
        left_ids = used + 2 * np.arange(k)
        n_dim[parents], n_cut[parents] = dim, cut
        n_left[parents], n_right[parents] = left_ids, left_ids + 1
        n_tree[left_ids] = n_tree[parents]
        n_tree[left_ids + 1] = n_tree[parents]
        used += 2 * k
        # Keep the points of splitting segments and move each segment's left side to its front.
        kept = live[np.repeat(split, mass)]
        mass = mass[idx]
        side = pts.ravel().take(np.repeat(dim * n, mass) + kept) > np.repeat(cut, mass)
        n_r = np.add.reduceat(side, np.cumsum(mass) - mass, dtype=np.int64)
        mass = np.column_stack([mass - n_r, n_r]).ravel()
        to_right = np.repeat(np.tile([False, True], k), mass)
        live = np.empty_like(kept)
        live[to_right] = kept[side]
        live[~to_right] = kept[~side]
        seg_node = np.column_stack([left_ids, left_ids + 1]).ravel()
    return Tree(n_dim[:used], n_cut[:used], n_left[:used], n_right[:used], n_mass[:used], n_lo[:, :used].T, n_hi[:, :used].T), n_tree[:used]


def build_forest(samples: Sequence[np.ndarray], rng: np.random.Generator) -> list[Tree]:
    """Build one random cut tree per sample, as :func:`build_stacked` does, each with arrays of its own."""
    stacked, n_tree = build_stacked(samples, rng)
    trees = []
    order = np.argsort(n_tree, kind="stable")
    bounds = np.searchsorted(n_tree[order], np.arange(len(samples) + 1))
    local = np.empty(len(n_tree), dtype=np.int64)
    for t in range(len(samples)):
        nodes = order[bounds[t]:bounds[t + 1]]
        local[nodes] = np.arange(len(nodes))
        lt, rt = stacked.left[nodes], stacked.right[nodes]
        trees.append(Tree(stacked.dim[nodes], stacked.cut[nodes], np.where(lt >= 0, local[np.maximum(lt, 0)], -1),
                          np.where(rt >= 0, local[np.maximum(rt, 0)], -1), stacked.mass[nodes], stacked.lo[nodes], stacked.hi[nodes]))
    return trees


def score_tree(tree: Tree, x: np.ndarray, attribution: bool = False, start: np.ndarray | None = None):
    """Expected collusive displacement of each row of ``x`` (n x d) against one tree.

    With ``attribution`` also returns ``(n x d)`` contributions split by the side
    of the separating cut: ``high`` (point above the box) and ``low`` (below).
    ``start`` gives each row its own root node, so rows can walk different trees
    stacked into one set of arrays (see :func:`stack_trees`).

    The walk is level by level over the rows still inside the tree, kept in
    compact working arrays; a row's results are written out when it reaches a leaf.
    """
    # Boxes, points and contributions have one row per dimension, along which numpy is fast.
    xa = np.ascontiguousarray(np.asarray(x, dtype=np.float64).T)
    d, n = xa.shape
    boxes_lo, boxes_hi = np.ascontiguousarray(tree.lo.T), np.ascontiguousarray(tree.hi.T)
    score_out = np.zeros(n)
    high_out = np.zeros((d, n)) if attribution else None
    low_out = np.zeros((d, n)) if attribution else None
    # Working state of the active rows: row id, node, reach probability, score so far,
    # largest sibling/own mass ratio of the ancestors and the sibling where it peaks.
    row = np.arange(n)
    node = np.zeros(n, dtype=np.int64) if start is None else np.asarray(start, dtype=np.int64).copy()
    reach = np.ones(n)
    score = np.zeros(n)
    disp = np.zeros(n)
    best_sib = np.full(n, -1, dtype=np.int64)
    sib_mass = np.zeros(n)
    sib = np.zeros(n, dtype=np.int64)
    high = np.zeros((d, n)) if attribution else None
    low = np.zeros((d, n)) if attribution else None
    depth = 0
    while len(row):
        lo, hi = boxes_lo.take(node, axis=1), boxes_hi.take(node, axis=1)
        mass = tree.mass.take(node)
        if depth > 0:
            term = sib_mass / (mass + 1.0)
            if attribution:
                np.copyto(best_sib, sib, where=term > disp)
            np.maximum(disp, term, out=disp)
        new_lo = np.minimum(lo, xa)
        new_hi = np.maximum(hi, xa)
        ext_low = np.subtract(lo, new_lo, out=lo)
        ext_high = np.subtract(new_hi, hi, out=hi)
        full = np.subtract(new_hi, new_lo, out=new_hi).sum(axis=0)
        grow = ext_low.sum(axis=0) + ext_high.sum(axis=0)
        p_sep = np.divide(grow, full, out=np.zeros(len(row)), where=full > 0)
        gain = reach * p_sep * np.maximum(mass, disp)
        score += gain
        if attribution:
            share = np.divide(1.0, grow, out=np.zeros(len(row)), where=grow > 0)
            for total, ext in ((high, ext_high), (low, ext_low)):
                ext *= gain
                ext *= share
                total += ext
        reach *= 1.0 - p_sep
        dim = tree.dim.take(node)
        is_leaf = dim < 0
        # At a leaf the point either was separated above (p_sep = 1 for a distinct
        # point) or equals the leaf's point and joins it: displacement of the path.
        if is_leaf.any():
            f = np.nonzero(is_leaf)[0]
            part = reach[f] * disp[f]
            score_out[row[f]] = score[f] + part
            if attribution:
                # Credit the path displacement to the sides on which the point lies
                # outside the sibling box where that displacement peaks.
                sb = np.maximum(best_sib[f], 0)
                xl = xa.take(f, axis=1)
                above = np.maximum(xl - boxes_hi.take(sb, axis=1), 0.0)
                below = np.maximum(boxes_lo.take(sb, axis=1) - xl, 0.0)
                dist = above.sum(axis=0) + below.sum(axis=0)
                has = (dist > 0) & (best_sib[f] >= 0)
                with np.errstate(invalid="ignore", divide="ignore"):
                    w_hi = np.where(has, above / dist, 1.0 / d)
                    w_lo = np.where(has, below / dist, 0.0)
                high_out[:, row[f]] = high.take(f, axis=1) + part * w_hi
                low_out[:, row[f]] = low.take(f, axis=1) + part * w_lo
            keep = np.nonzero(~is_leaf)[0]
            row, node, dim, reach, score, disp, best_sib = (
                a.take(keep) for a in (row, node, dim, reach, score, disp, best_sib))
            xa = xa.take(keep, axis=1)
            if attribution:
                high, low = high.take(keep, axis=1), low.take(keep, axis=1)
        if len(row):
            go_left = xa.ravel().take(dim * len(row) + np.arange(len(row))) <= tree.cut.take(node)
            left, right = tree.left.take(node), tree.right.take(node)
            sib = np.where(go_left, right, left)
            sib_mass = tree.mass.take(sib)
            node = np.where(go_left, left, right)
        depth += 1
    if attribution:
        return score_out, high_out.T, low_out.T
    return score_out


def stack_trees(trees: Sequence[Tree]) -> tuple[Tree, np.ndarray]:
    """All trees as one set of node arrays, children renumbered; returns it and each tree's root."""
    sizes = np.asarray([len(t.dim) for t in trees], dtype=np.int64)
    roots = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)

    def children(name: str) -> np.ndarray:
        return np.concatenate([np.where(getattr(t, name) >= 0, getattr(t, name) + r, -1)
                               for t, r in zip(trees, roots)])

    stacked = Tree(np.concatenate([t.dim for t in trees]), np.concatenate([t.cut for t in trees]),
                   children("left"), children("right"), np.concatenate([t.mass for t in trees]),
                   np.asfortranarray(np.vstack([t.lo for t in trees])), np.asfortranarray(np.vstack([t.hi for t in trees])))
    return stacked, roots


# Upper bound on (tree, point) pairs walked together, which bounds the kernel's memory.
PAIRS_PER_PASS = 1 << 20


def score_forest(trees: Sequence[Tree], x: np.ndarray, attribution: bool = False):
    """Average of the per-tree scores (and attributions) over the forest."""
    stacked, roots = stack_trees(trees) if trees else (None, np.zeros(0, dtype=np.int64))
    return score_stacked(stacked, roots, x, attribution)


def score_stacked(stacked: Tree | None, roots: np.ndarray, x: np.ndarray, attribution: bool = False):
    """As :func:`score_forest`, for trees that share one set of node arrays.

    Every tree is walked in the same level-by-level pass: each (tree, point) pair
    starts at its tree's root. Per-tree results are added tree by tree, as a loop
    over the trees would.
    """
    x = np.asarray(x, dtype=np.float64)
    n = len(x)
    total = np.zeros(n)
    high = np.zeros_like(x)
    low = np.zeros_like(x)
    k = len(roots)
    if k and n:
        step = max(1, PAIRS_PER_PASS // k)
        for a in range(0, n, step):
            xs = x[a:a + step]
            m = len(xs)
            res = score_tree(stacked, np.tile(xs, (k, 1)), attribution, np.repeat(roots, m))
            s = (res[0] if attribution else res).reshape(k, m)
            for t in range(k):
                total[a:a + m] += s[t]
            if attribution:
                h, lw = res[1].reshape(k, m, -1), res[2].reshape(k, m, -1)
                for t in range(k):
                    high[a:a + m] += h[t]
                    low[a:a + m] += lw[t]
    k = max(k, 1)
    if attribution:
        return total / k, high / k, low / k
    return total / k


def tree_from_row(row) -> Tree:
    return Tree(row["dim"], row["cut"], row["left"], row["right"], row["mass"],
                np.array([np.asarray(r, dtype=np.float64) for r in row["lo"]]),
                np.array([np.asarray(r, dtype=np.float64) for r in row["hi"]]))


# --- Spark operators -------------------------------------------------------

def _uniform(cols: list, tree, seed: int):
    h = F.xxhash64(*cols, tree, F.lit(seed))
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def _with_series_counts(side: DataFrame, source: DataFrame, k: list, single: bool) -> DataFrame:
    """Add ``_n``, the number of rows of each row's series in ``source``.

    A single series gets its count as a scalar subquery, so no join is planned; keyed
    series join their per-key counts (one row per key) on null-safe key equality.
    """
    if single:
        return side.withColumn("_n", source.agg(F.count(F.lit(1))).scalar())
    counts = source.groupBy(*k).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select(*[F.col(c).alias(f"_key_{c}") for c in k], "_n")
    cond = [side[c].eqNullSafe(counts[f"_key_{c}"]) for c in k]
    return side.join(counts, on=cond, how="inner").drop(*[f"_key_{c}" for c in k])


def sample_trees(df: DataFrame, features: str, id_col: str, keys=(), trees: int = 100,
                 sample_size: int = 512, seed: int = 0) -> DataFrame:
    """Rows ``(keys, tree_id, features)``: each tree's ``sample_size`` smallest-hash rows."""
    k = _keys(keys)
    single = not k
    if single:
        df = df.withColumn("_series", F.lit(0))
        k = ["_series"]
    s = float(sample_size)
    threshold = F.least(F.lit(1.0), (F.lit(s + 6.0 * math.sqrt(s) + 16.0)) / F.col("_n"))
    with_n = _with_series_counts(df, df, k, single)
    hashed_cols = [F.col(c) for c in k] + [F.col(id_col)]
    cand = with_n.select(
        *k, features,
        F.explode(F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(trees - 1)),
                        lambda t: F.struct(t.alias("tree_id"), _uniform(hashed_cols, t, seed).alias("u"))),
            lambda s_: s_["u"] < threshold,
        )).alias("_c"),
    ).select(*k, features, F.col("_c.tree_id").alias("tree_id"), F.col("_c.u").alias("u"))
    w = Window.partitionBy(*k, "tree_id").orderBy("u")
    kept = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample_size).drop("_r", "u")
    return kept.drop("_series") if "_series" in kept.columns and "_series" not in _keys(keys) else kept


def fit_cut_forest(df: DataFrame, features: str = "features", id_col: str = "id", keys=(), trees: int = 100,
                   sample_size: int = 512, seed: int = 0, blocks: int = 8) -> DataFrame:
    """Train a forest per series: one model row per (keys, tree) with the tree's flat arrays.

    Trees are built in ``blocks`` groups per series (``tree_id mod blocks``), each
    group building its trees together; a group holds at most
    ``ceil(trees / blocks) * sample_size`` points.
    """
    k = _keys(keys)
    sampled = sample_trees(df, features, id_col, k, trees, sample_size, seed).withColumn(
        "_block", F.pmod(F.col("tree_id"), F.lit(blocks)))
    key_fields = [f for f in df.schema.fields if f.name in k]
    schema = T.StructType(key_fields + TREE_FIELDS)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        key_vals = [pdf[c].iloc[0] for c in k]
        key_seed = zlib.crc32("\x1f".join(str(v) for v in key_vals).encode()) if k else 0
        block = int(pdf["_block"].iloc[0])
        rng = np.random.default_rng([seed, block, key_seed])
        groups = sorted(pdf.groupby("tree_id"), key=lambda g: g[0])
        samples = [np.array([np.asarray(v, dtype=np.float64) for v in g[features]]) for _, g in groups]
        built = build_forest(samples, rng)
        rows = []
        for (tree_id, _), pts, t in zip(groups, samples, built):
            row = {c: v for c, v in zip(k, key_vals)}
            row.update(tree_id=int(tree_id), n_points=len(pts), n_nodes=t.size, dim=t.dim.astype(np.int32).tolist(),
                       cut=t.cut.tolist(), left=t.left.astype(np.int32).tolist(),
                       right=t.right.astype(np.int32).tolist(), mass=t.mass.astype(np.int64).tolist(),
                       lo=t.lo.tolist(), hi=t.hi.tolist())
            rows.append(row)
        return pd.DataFrame(rows)

    return sampled.groupBy(*k, "_block").applyInPandas(build, schema)


def _bucket_count(n, buckets: int, rows_per_bucket: int):
    """Buckets for a series of ``n`` rows: at least ``buckets``, at most ``rows_per_bucket`` rows each."""
    return F.greatest(F.lit(buckets), F.ceil(n / F.lit(float(rows_per_bucket)))).cast("int")


def score_cut_forest(df: DataFrame, forest: DataFrame, features: str = "features", id_col: str = "id", keys=(),
                     buckets: int = 8, out: str = "score", attribution: bool = False,
                     feature_names: Sequence[str] | None = None, rows_per_bucket: int = 500_000) -> DataFrame:
    """Add ``out`` (the forest's anomaly score) to every row of ``df``.

    Each series is scored in at least ``buckets`` groups and in as many more as
    keep a group under ``rows_per_bucket`` rows. With ``attribution`` also adds
    ``explanation``: per feature, its contribution and direction (``high``/``low``);
    contributions sum to the score.
    """
    k = _keys(keys)
    tag = "_bk"
    pts = df
    single = not k
    if single:
        pts = pts.withColumn("_series", F.lit(0))
        forest = forest.withColumn("_series", F.lit(0))
        k = ["_series"]
    nb = _bucket_count(F.col("_n"), buckets, rows_per_bucket)
    reps = _with_series_counts(forest, pts, k, single).withColumn(
        tag, F.explode(F.sequence(F.lit(0), nb - 1))).drop("_n")
    pts = _with_series_counts(pts, pts, k, single).withColumn(
        tag, F.pmod(F.xxhash64(F.col(id_col)), nb).cast("int")).drop("_n")
    out_fields = list(df.schema.fields) + [T.StructField(out, T.DoubleType())]
    names = list(feature_names) if feature_names else None
    expl_type = T.ArrayType(T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("contribution", T.DoubleType()),
        T.StructField("direction", T.StringType()),
    ]))
    if attribution:
        out_fields.append(T.StructField("explanation", expl_type))
    schema = T.StructType(out_fields)
    cols = df.columns

    def score(points: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if points.empty:
            return pd.DataFrame({c.name: pd.Series(dtype="object") for c in schema.fields})
        res = points[cols].copy()
        x = np.array([np.asarray(v, dtype=np.float64) for v in points[features]])
        if trees.empty:
            res[out] = np.nan
            if attribution:
                res["explanation"] = None
            return res
        forest_trees = [tree_from_row(r) for _, r in trees.iterrows()]
        if attribution:
            s, high, low = score_forest(forest_trees, x, True)
            fn = names or [f"f{i}" for i in range(x.shape[1])]
            res["explanation"] = [
                [{"feature": fn[j], "contribution": float(high[i, j] + low[i, j]),
                  "direction": "high" if high[i, j] >= low[i, j] else "low"} for j in range(x.shape[1])]
                for i in range(len(x))
            ]
        else:
            s = score_forest(forest_trees, x)
        res[out] = s
        return res

    grouped_pts = pts.groupBy(*k, tag)
    grouped_forest = reps.groupBy(*k, tag)
    return grouped_pts.cogroup(grouped_forest).applyInPandas(score, schema)
