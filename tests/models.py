"""Row-by-row and dense-matrix reference implementations used to validate the Spark jobs."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np


def dgim_step(
    buckets: list[tuple[int, int]], bit: bool, horizon: int
) -> list[tuple[int, int]]:
    """Process one row and return the updated DGIM buckets as (size, age) pairs, oldest first."""
    buckets = [(size, age + 1) for size, age in buckets if age + 1 < horizon]
    if bit:
        buckets.append((1, 0))
        idx = len(buckets) - 1
        while idx >= 2 and buckets[idx - 2][0] == buckets[idx][0]:
            size, age = buckets.pop(idx - 1)
            idx -= 2
            buckets[idx] = (2 * size, age)
    return buckets


def dgim_states(
    bits: list[bool], horizon: int, buckets=()
) -> list[list[tuple[int, int]]]:
    """Return the initial bucket state followed by the state after each row."""
    states = [list(buckets)]
    for bit in bits:
        states.append(dgim_step(states[-1], bit, horizon))
    return states


def dgim_estimate(
    buckets: list[tuple[int, int]], window: int, rows_seen: int | None = None
) -> int:
    """Estimate the number of ones in the window.

    The oldest bucket in the window is halved when its size plus age reaches ``window``.
    If ``rows_seen`` is given, it is instead halved once ``rows_seen`` exceeds ``window``.
    """
    window_buckets = [(size, age) for size, age in buckets if age < window]
    if not window_buckets:
        return 0
    halve_oldest = (
        sum(window_buckets[0]) >= window if rows_seen is None else rows_seen > window
    )
    return sum(size for size, _ in window_buckets) - halve_oldest * (
        window_buckets[0][0] // 2
    )


def packed(buckets: list[tuple[int, int]]) -> list[dict]:
    return [{"bucket_size": size, "age": age} for size, age in buckets]


def filter_batches_by_watermark(rows: list[dict], id_col: str) -> dict[int, list[dict]]:
    """Return each batch's rows that pass a one-hour watermark, sorted by event time and ID."""
    batches, event_times = {}, []
    for batch_no in sorted({row["batch_no"] for row in rows}):
        batch = [row for row in rows if row["batch_no"] == batch_no]
        timestamped_rows = sorted(
            (row for row in batch if row["ts"]),
            key=lambda row: (row["ts"], row[id_col]),
        )
        watermark = max(event_times) - timedelta(hours=1) if event_times else None
        batches[batch_no] = [
            row
            for row in timestamped_rows
            if watermark is None or row["ts"] >= watermark
        ]
        event_times += [row["ts"] for row in timestamped_rows]
    return batches


class DenseGraph:
    """Dense adjacency-matrix graph, pruned by degree in a single pass before self-loops are dropped."""

    def __init__(self, pairs, min_degree: int = 0):
        edges = {tuple(sorted(pair)) for pair in pairs if None not in pair}
        degree = Counter(vertex for edge in edges for vertex in edge)
        self.ids = sorted(vertex for vertex in degree if degree[vertex] >= min_degree)
        index = {vertex: pos for pos, vertex in enumerate(self.ids)}
        self.adjacency = np.zeros((len(index), len(index)))
        for a, b in edges:
            if a != b and a in index and b in index:
                self.adjacency[index[a], index[b]] = self.adjacency[
                    index[b], index[a]
                ] = 1
        self.degrees = self.adjacency.sum(axis=1)
        self.scaling = (self.degrees > 0) / np.sqrt(np.maximum(self.degrees, 1))

    def laplacian(self, normalized: bool = False) -> np.ndarray:
        if normalized:
            return np.eye(len(self.ids)) - self.adjacency * np.outer(
                self.scaling, self.scaling
            )
        return np.diag(self.degrees) - self.adjacency

    def eigenvalues(self, normalized: bool = False) -> np.ndarray:
        return np.linalg.eigvalsh(self.laplacian(normalized))

    def points(self, n_components: int, normalized: bool = False) -> np.ndarray:
        eigenvectors = np.linalg.eigh(self.laplacian(normalized))[1][:, :n_components]
        return eigenvectors * self.scaling[:, None] if normalized else eigenvectors

    def largest_component(self) -> np.ndarray:
        reachable = np.linalg.matrix_power(
            self.adjacency + np.eye(len(self.ids)) > 0, len(self.ids)
        )
        return reachable[reachable.sum(axis=1).argmax()]

    def column(self, rows: list[dict], name: str) -> list:
        """Return a result column in vertex order, asserting that every vertex appears exactly once."""
        rows = sorted(rows, key=lambda row: row["vertex_id"])
        assert [row["vertex_id"] for row in rows] == self.ids
        return [row[name] for row in rows]

    def modularity(self, labels: list) -> float:
        same_cluster = np.equal.outer(
            np.array(labels, dtype=object), np.array(labels, dtype=object)
        )
        volume = self.degrees.sum()
        return (
            (self.adjacency - np.outer(self.degrees, self.degrees) / volume)
            * same_cluster
        ).sum() / volume


def within_cluster_variance_ratio(points: np.ndarray, labels) -> float:
    labels = np.array(labels)
    inertia = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )
    return inertia / (points.var(axis=0).sum() * len(points))


def best_within_cluster_variance_ratio(
    points: np.ndarray, n_clusters: int, n_restarts: int = 10
) -> float:
    rng = np.random.default_rng(1)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    ratios = []
    for _ in range(n_restarts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < n_clusters:
            min_sq_distances = squared_distances(centroids).min(axis=1)
            candidates = points[
                rng.choice(len(points), 5, p=min_sq_distances / min_sq_distances.sum())
            ]
            candidate_costs = np.minimum(
                squared_distances(candidates), min_sq_distances[:, None]
            ).sum(axis=0)
            centroids = np.vstack([centroids, candidates[candidate_costs.argmin()]])
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        ratios.append(within_cluster_variance_ratio(points, labels))
    return min(ratios)


def assert_labels_are_min_ids(ids: list[int], labels: list) -> None:
    members = defaultdict(list)
    for member, label in zip(ids, labels):
        members[label].append(member)
    assert all(label in (None, min(group)) for label, group in members.items())


def assert_good_clustering(
    points: np.ndarray, ids: list[int], labels: list, n_clusters: int
) -> None:
    assert len(set(labels)) == n_clusters
    assert_labels_are_min_ids(ids, labels)
    assert (
        within_cluster_variance_ratio(points, labels)
        <= best_within_cluster_variance_ratio(points, n_clusters) + 0.01
    )


def adjusted_rand(labels_a: list, labels_b: list) -> float:
    label_pairs = [pair for pair in zip(labels_a, labels_b) if None not in pair]
    same_cluster = np.array(
        [(x[0] == y[0], x[1] == y[1]) for x, y in combinations(label_pairs, 2)]
    )
    n_same_a, n_same_b = same_cluster.sum(axis=0)
    expected = n_same_a * n_same_b / len(same_cluster)
    return (same_cluster.all(axis=1).sum() - expected) / (
        (n_same_a + n_same_b) / 2 - expected
    )
