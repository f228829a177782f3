"""Isolation-forest anomalies per series or over a whole table, each explained by a counterfactual top cause.

MLlib has no isolation forest, so the forest itself is grown inside one grouped
pandas task per series (Liu, Ting and Zhou 2008): every tree draws
``min(256, n)`` rows without replacement, each node splits on a random
non-constant feature at a uniform threshold, and growth stops at depth
``ceil(log2 m)`` or when rows cannot be separated.  All trees of a series are
grown together, level by level, with NumPy array operations.  The same task
scores every row and every counterfactual variant of it (one feature set to the
series median), so the forest never leaves the task.

Everything else is Spark: input preparation, the contamination offset (an
exact percentile per series), flags, ranks and the choice of top cause.
A series' daily rows are bounded by its calendar, which bounds each task.

A forest over the whole table needs only the rows that its trees draw, a fixed
number.  It is grown once and sent to every task, which scores its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.session import fit_partitions, ship_package

EULER_GAMMA = 0.5772156649


def average_path(k: np.ndarray | float) -> np.ndarray:
    """Expected path length of an unsuccessful search in a binary tree of k points: c(1) = 0, c(2) = 1."""
    k = np.asarray(k, dtype=float)
    out = np.zeros_like(k)
    two = k == 2
    big = k > 2
    out[two] = 1.0
    kb = k[big]
    out[big] = 2.0 * (np.log(kb - 1.0) + EULER_GAMMA) - 2.0 * (kb - 1.0) / kb
    return out


class Forest:
    """Flat arrays of all nodes of all trees; ``feature < 0`` marks a leaf holding its path length."""

    def __init__(self, x: np.ndarray, n_trees: int, max_samples: int, rng: np.random.Generator):
        n, p = x.shape
        m = min(max_samples, n)
        self.m = m
        self.n_trees = n_trees
        self.max_depth = int(math.ceil(math.log2(max(m, 2))))
        rows = np.concatenate([rng.choice(n, m, replace=False) for _ in range(n_trees)])
        node = np.repeat(np.arange(n_trees), m)
        feature = [np.full(n_trees, -1)]
        threshold = [np.zeros(n_trees)]
        left = [np.full(n_trees, -1)]
        right = [np.full(n_trees, -1)]
        leaf = [np.zeros(n_trees)]
        offset = 0
        level_nodes = np.arange(n_trees)
        n_nodes = n_trees
        for depth in range(self.max_depth + 1):
            if len(level_nodes) == 0:
                break
            local = node - offset
            order = np.argsort(local, kind="stable")
            local, rows_s = local[order], rows[order]
            counts = np.bincount(local, minlength=len(level_nodes))
            starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
            vals = x[rows_s]
            has = counts > 0
            mins = np.full((len(level_nodes), p), np.inf)
            maxs = np.full((len(level_nodes), p), -np.inf)
            mins[has] = np.minimum.reduceat(vals, starts[has], axis=0)
            maxs[has] = np.maximum.reduceat(vals, starts[has], axis=0)
            varying = maxs > mins
            can_split = (counts > 1) & varying.any(axis=1) & (depth < self.max_depth)
            lf = leaf[-1]
            lf[~can_split] = depth + average_path(counts[~can_split])
            split_idx = np.flatnonzero(can_split)
            if len(split_idx) == 0:
                break
            n_var = varying[split_idx].sum(axis=1)
            pick = np.floor(rng.random(len(split_idx)) * n_var).astype(int)
            cum = np.cumsum(varying[split_idx], axis=1)
            f = np.argmax(cum > pick[:, None], axis=1)
            lo = mins[split_idx, f]
            hi = maxs[split_idx, f]
            thr = lo + rng.random(len(split_idx)) * (hi - lo)
            thr = np.where(thr >= hi, lo, thr)
            feature[-1][split_idx] = f
            threshold[-1][split_idx] = thr
            child0 = n_nodes + 2 * np.arange(len(split_idx))
            left[-1][split_idx] = child0
            right[-1][split_idx] = child0 + 1
            # move the rows of split nodes to their children
            slot_split = np.full(len(level_nodes), -1)
            slot_split[split_idx] = np.arange(len(split_idx))
            k = slot_split[local]
            keep = k >= 0
            k, rows_k = k[keep], rows_s[keep]
            go_left = x[rows_k, f[k]] <= thr[k]
            node = np.where(go_left, child0[k], child0[k] + 1)
            rows = rows_k
            offset = n_nodes
            n_new = 2 * len(split_idx)
            n_nodes += n_new
            feature.append(np.full(n_new, -1))
            threshold.append(np.zeros(n_new))
            left.append(np.full(n_new, -1))
            right.append(np.full(n_new, -1))
            leaf.append(np.zeros(n_new))
            level_nodes = np.arange(n_new)
        self.feature = np.concatenate(feature)
        self.threshold = np.concatenate(threshold)
        self.left = np.concatenate(left)
        self.right = np.concatenate(right)
        self.leaf = np.concatenate(leaf)

    def mean_path(self, x: np.ndarray) -> np.ndarray:
        r = len(x)
        node = np.tile(np.arange(self.n_trees), (r, 1))
        ridx = np.arange(r)[:, None]
        for _ in range(self.max_depth):
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                break
            v = x[ridx, np.where(inner, f, 0)]
            nxt = np.where(v <= self.threshold[node], self.left[node], self.right[node])
            node = np.where(inner, nxt, node)
        return self.leaf[node].mean(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Raw score ``-2^(-E[h] / c(m))``: lower is more anomalous."""
        return -np.power(2.0, -self.mean_path(x) / float(average_path(self.m)) if self.m > 1 else 0.0)


def forest_scores_task(features: Sequence[str], n_trees: int, max_samples: int, seed: int, key: str = "station_id",
                       order: str = "dteday"):
    """Build the grouped task: fit one series' forest, score its rows and their median variants."""
    feats = list(features)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        g = group.sort_values(order).reset_index(drop=True)
        sid = int(g[key].iloc[0])
        x = g[feats].to_numpy(dtype=float)
        med = g[[f"__med_{c}" for c in feats]].iloc[0].to_numpy(dtype=float)
        forest = Forest(x, n_trees, max_samples, np.random.default_rng([seed, sid & 0x7FFFFFFF]))
        raw = forest.score(x)
        variants = []
        for j in range(len(feats)):
            xv = x.copy()
            if not math.isnan(med[j]):
                xv[:, j] = med[j]
            variants.append(forest.score(xv))
        var = np.column_stack(variants)
        return pd.DataFrame({key: sid, order: g[order].to_numpy(), "raw_score": raw, "variant_scores": list(var)})

    return run


def top_cause(raw: F.Column, variants: F.Column, features: Sequence[str]) -> F.Column:
    """Struct (delta, neg_pos, feature) of the largest gain ``variant - raw``; the earliest feature wins a tie.

    A cause is named even when every gain is negative.
    """
    names = F.array(*[F.lit(c) for c in features])
    gains = F.transform(
        variants, lambda v, i: F.struct((v - raw).alias("delta"), (-i).alias("neg_pos"), names[i].alias("feature"))
    )
    return F.array_max(gains)


def isolation_forest_scores(
    df: DataFrame, keys: Sequence[str], order: str, features: Sequence[str], n_trees: int = 300,
    max_samples: int = 256, seed: int = 42, contamination: float = 0.05,
) -> DataFrame:
    """Score every row with its series' forest and flag the lowest ``contamination`` share.

    ``anomaly_score = raw - percentile(raw, contamination)`` per series (exact,
    interpolated), and a row is flagged when it is strictly negative.
    ``variant_scores[j]`` is the raw score with feature j set to the series
    median, ``delta_j = variant_j - raw`` its gain; the first feature wins a tie.
    Input rows must have no missing feature values.  The baseline medians are
    taken from columns ``__med_<feature>`` when present (e.g. medians of the
    unfilled data), else computed over the rows given.
    """
    keys = list(keys)
    # Forests cost far more than their rows suggest: spread the series over a
    # fixed number of partitions, which the windows and the grouping reuse.
    df = df.repartition(fit_partitions(df.sparkSession), *keys)
    w = Window.partitionBy(*keys)
    meds = [f"__med_{c}" for c in features]
    if all(m in df.columns for m in meds):
        staged = df.select(*keys, order, *features, *meds)
    else:
        staged = df.select(*keys, order, *features).withColumns({f"__med_{c}": F.median(c).over(w) for c in features})
    schema = f"{keys[0]} long, {order} date, raw_score double, variant_scores array<double>"
    ship_package(df.sparkSession)
    scored = staged.groupBy(*keys).applyInPandas(
        forest_scores_task(features, n_trees, max_samples, seed, keys[0], order), schema
    )
    offset = F.percentile("raw_score", contamination).over(w)
    best = top_cause(F.col("raw_score"), F.col("variant_scores"), features)
    return (
        scored.withColumn("anomaly_score", F.col("raw_score") - offset)
        .withColumn("is_anomaly", F.col("anomaly_score") < 0)
        .withColumn("top_cause", best["feature"])
        .withColumn("top_cause_delta", best["delta"])
    )


def shared_forest(df: DataFrame, keys: Sequence[str], features: Sequence[str], n_trees: int = 300, max_samples: int = 256, seed: int = 42) -> Forest:
    """One forest for all rows of ``df``, whose trees each draw ``max_samples`` of them.

    The trees draw from ``n_trees * max_samples`` rows, taken by a hash of
    their ``keys``, or from all rows if there are fewer.
    """
    drawn = df.orderBy(F.xxhash64(F.lit(seed), *keys), *keys).limit(n_trees * max_samples).select(*features).toPandas()
    return Forest(drawn.to_numpy(float), n_trees, max_samples, np.random.default_rng(seed))


def score_with_forest(df: DataFrame, keys: Sequence[str], features: Sequence[str], baseline: Sequence[float], forest: Forest) -> DataFrame:
    """The ``keys`` of every row with its raw_score and variant_scores, feature j set to ``baseline[j]`` in the j-th."""
    names = [*keys, *features]

    def run(batches):
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.iloc[first:first + 2000]
                x = part[list(features)].to_numpy(float)
                variants = []
                for j, value in enumerate(baseline):
                    changed = x.copy()
                    changed[:, j] = value
                    variants.append(forest.score(changed))
                yield part[list(keys)].assign(raw_score=forest.score(x), variant_scores=list(np.column_stack(variants)))

    ship_package(df.sparkSession)
    types = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in keys)
    return df.select(*names).mapInPandas(run, f"{types}, raw_score double, variant_scores array<double>")
