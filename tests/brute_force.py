"""Plain single-machine statements of what the operators compute, for comparison."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq


class Points:
    """The usable rows of a point table, as arrays."""

    def __init__(self, rows):
        self.rows = rows
        self.x = np.array([row["features"] for row in rows], dtype=float)
        self.a = np.array([row["grp"] == "A" for row in rows], dtype=bool)
        self.b = np.array([row["grp"] == "B" for row in rows], dtype=bool)

    @classmethod
    def usable(cls, rows, dim):
        def finite(vector):
            return (
                vector is not None
                and len(vector) == dim
                and all(v is not None and math.isfinite(v) for v in vector)
            )

        return cls([row for row in rows if finite(row["features"])])

    def where(self, keep):
        return Points([row for row in self.rows if keep(row)])

    def by(self, column):
        groups = {}
        for row in self.rows:
            if row[column] is not None:
                groups.setdefault(row[column], []).append(row)
        return {key: Points(rows) for key, rows in sorted(groups.items())}

    def nearest(self, centers):
        distances = sum(
            (self.x[:, None, j] - centers[None, :, j]) ** 2
            for j in range(centers.shape[1])
        )
        return distances.argmin(axis=1), distances.min(axis=1)

    def sizes(self, centers):
        """Per centre: all its points, those of A and those of B."""
        cluster, _ = self.nearest(centers)
        masks = (True, self.a, self.b)
        return [
            tuple(int(((cluster == i) & mask).sum()) for mask in masks)
            for i in range(len(centers))
        ]

    def objectives(self, centers):
        _, cost = self.nearest(centers)
        cost_a, cost_b = (
            float(cost[mask].mean()) if mask.any() else 0.0 for mask in (self.a, self.b)
        )
        return {
            "delta": float(cost.mean()),
            "cost_a": cost_a,
            "cost_b": cost_b,
            "phi": max(cost_a, cost_b),
        }


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def pickups(data_dir):
    return Points.usable(table(data_dir, "geo_points"), 2)


def load_profile_points(data_dir):
    return Points.usable(table(data_dir, "profile_points"), 16)


def start(data_dir, name):
    rows = [
        row for row in table(data_dir, "start_centers") if row["center_set"] == name
    ]
    return np.array(
        [row["center"] for row in sorted(rows, key=lambda row: row["cluster_idx"])]
    )


def lloyd_step(points, centers):
    cluster, _ = points.nearest(centers)
    return np.array(
        [
            points.x[cluster == i].mean(axis=0) if i in cluster else c
            for i, c in enumerate(centers)
        ]
    )


class ClusterGroup:
    """One group inside one cluster."""

    def __init__(self, members, group_size):
        self.n = len(members)
        self.share = self.n / max(group_size, 1)
        self.mean = members.mean(axis=0) if self.n else None
        self.scatter = float(((members - self.mean) ** 2).sum()) if self.n else 0.0


def split_clusters_by_group(points, centers):
    cluster, _ = points.nearest(centers)
    return [
        [
            ClusterGroup(points.x[(cluster == i) & group], group.sum())
            for group in (points.a, points.b)
        ]
        for i in range(len(centers))
    ]


def weighted_center(a, b, gamma):
    """The point that minimises gamma times A's cost plus (1 - gamma) times B's."""
    return np.average(
        [a.mean, b.mean], axis=0, weights=[gamma * a.share, (1 - gamma) * b.share]
    )


def group_costs(pairs, base, gamma):
    costs = list(base)
    for pair in pairs:
        center = weighted_center(*pair, gamma)
        for group, side in enumerate(pair):
            costs[group] += float(side.share * ((center - side.mean) ** 2).sum())
    return costs


def find_balancing_weight(pairs, base):
    low, high = 0.0, 1.0
    for _ in range(9):
        middle = (low + high) / 2
        cost_a, cost_b = group_costs(pairs, base, middle)
        low = middle if cost_a >= cost_b else low
        high = middle if cost_a <= cost_b else high
    return (low + high) / 2


def compute_fair_weights(points, centers):
    """The weight of every cluster that has enough of both groups, with its two sides."""
    large = {
        i: (a, b)
        for i, (a, b) in enumerate(split_clusters_by_group(points, centers))
        if min(a.n, b.n) >= 5
    }
    return {
        i: (a, b, find_balancing_weight([(a, b)], (a.scatter / a.n, b.scatter / b.n)))
        for i, (a, b) in large.items()
    }


def fair_step(points, centers):
    moved = lloyd_step(points, centers)
    for i, solved in compute_fair_weights(points, centers).items():
        moved[i] = weighted_center(*solved)
    return moved


def compute_shared_weight(points, centers):
    """The clusters with both groups, their common weight and the groups' costs there."""
    clusters = split_clusters_by_group(points, centers)
    mixed = {i: (a, b) for i, (a, b) in enumerate(clusters) if a.n and b.n}
    base = [
        sum(pair[g].scatter for pair in clusters)
        / max(sum(pair[g].n for pair in clusters), 1)
        for g in (0, 1)
    ]
    gamma = find_balancing_weight(mixed.values(), base)
    return mixed, gamma, group_costs(mixed.values(), base, gamma)


def shared_weight_step(points, centers):
    moved = lloyd_step(points, centers)
    mixed, gamma, _ = compute_shared_weight(points, centers)
    for i, pair in mixed.items():
        moved[i] = weighted_center(*pair, gamma)
    return moved


def history(points, centers, iterations, step=lloyd_step):
    """The start and the centres after each iteration."""
    models = [np.array(centers, dtype=float)]
    for _ in range(iterations):
        models.append(step(points, models[-1]))
    return models


def train(points, centers, iterations, step=lloyd_step):
    return history(points, centers, iterations, step)[-1]


def best_known_delta(points, k, restarts=12):
    """The lowest standard objective that many careful k-means++ runs reach."""
    rng = np.random.default_rng(0)
    deltas = []
    for _ in range(restarts):
        centers = points.x[rng.integers(len(points.x), size=1)]
        while len(centers) < k:
            _, cost = points.nearest(centers)
            trials = [
                np.vstack([centers, points.x[i]])
                for i in rng.choice(len(cost), 4, p=cost / cost.sum())
            ]
            centers = min(trials, key=lambda trial: points.objectives(trial)["delta"])
        deltas.append(points.objectives(train(points, centers, 15))["delta"])
    return min(deltas)


def compute_sketch_cells(items, spec):
    """Rows of row_idx, bucket, Count-Min counter and Count Sketch counter, in unbounded integers."""

    def h(pair, item):
        return (pair[0] * item + pair[1]) % spec.prime

    counts = Counter(item for item in items if item is not None)
    cells = []
    for row in range(spec.depth):
        plain, signed = Counter(), Counter()
        for item, freq in counts.items():
            plain[h(spec.cm[row], item) % spec.width] += freq
            signed[h(spec.cs[row], item) % spec.width] += freq * (-1) ** h(
                spec.sign[row], item
            )
        cells += [
            (row, bucket, plain[bucket], signed[bucket]) for bucket in range(spec.width)
        ]
    return cells
