"""Linear program for the balanced assignment of cells of points, and rounding of its solution to integer counts."""

from __future__ import annotations

import numpy as np

MAX_PIVOTS = 100_000
ROUNDING_TOLERANCE = 1e-7


def solve_assignment_lp(
    costs: np.ndarray,
    sizes: np.ndarray,
    groups: np.ndarray,
    fairness: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction of each cell assigned to each centre, and the per-point penalty for each group and centre.

    ``costs`` are totals per cell. Uses Dantzig-Wolfe decomposition: the simplex method finds a convex combination of
    complete assignments under two constraints per centre, entering the cheapest assignment at the current dual prices.
    """
    k, n_points = costs.shape[1], sizes.sum()
    cells = np.arange(len(sizes))
    scale = max(costs.min(axis=1).sum(), costs.max() * 1e-9, np.finfo(float).tiny)
    # Entry (i, j) is the contribution of one point of group j to the constraint for group i.
    coefficients = (
        np.eye(2) - fairness * (np.bincount(groups, sizes, 2) / n_points)[:, None]
    )

    def build_column(assignment: np.ndarray) -> tuple[np.ndarray, float]:
        counts = np.bincount(groups * k + assignment, sizes / n_points, 2 * k).reshape(
            2, k
        )
        return (
            np.append(coefficients @ counts, 1),
            costs[cells, assignment].sum() / scale,
        )

    # Start with all cells at one centre, which is always feasible. Each constraint is relaxed by a different
    # fraction of a point to prevent cycling.
    assignments = [None] * (2 * k) + [np.full(len(sizes), costs.sum(axis=0).argmin())]
    basis = -np.eye(2 * k + 1)
    basis_costs = np.zeros(2 * k + 1)
    basis[:, -1], basis_costs[-1] = build_column(assignments[-1])
    rhs = np.append(-np.random.default_rng(0).uniform(0.1, 0.5, 2 * k) / n_points, 1)
    lower_bound = -np.inf
    best_penalties = np.zeros((2, k))
    for _ in range(MAX_PIVOTS):
        inverse = np.linalg.inv(basis)
        weights = np.maximum(inverse @ rhs, 0)
        duals = (basis_costs @ inverse)[:-1]
        if duals.min() < -1e-9 * max(1, np.abs(duals).max()):
            assignment, entering, entering_cost = (
                None,
                -np.eye(2 * k + 1)[duals.argmin()],
                0.0,
            )
        else:
            penalties = (
                -coefficients.T @ np.maximum(duals, 0).reshape(2, k) * scale / n_points
            )
            assignment = (costs + sizes[:, None] * penalties[groups]).argmin(axis=1)
            entering, entering_cost = build_column(assignment)
            if (
                dual_bound := entering_cost - duals @ (entering - rhs)[:-1]
            ) > lower_bound:
                lower_bound = dual_bound
                best_penalties = penalties
            if basis_costs @ weights <= (1 + tolerance) * lower_bound + 1e-12:
                fractions = np.zeros(costs.shape)
                for weight, basis_assignment in zip(weights, assignments):
                    if basis_assignment is not None:
                        fractions[cells, basis_assignment] += weight
                return fractions / fractions.sum(axis=1, keepdims=True), best_penalties
        direction = inverse @ entering
        leaving = np.divide(
            weights,
            direction,
            out=np.full(len(weights), np.inf),
            where=direction > 1e-10,
        ).argmin()
        basis[:, leaving], basis_costs[leaving], assignments[leaving] = (
            entering,
            entering_cost,
            assignment,
        )
    raise RuntimeError(
        f"the balanced assignment of cells was not solved in {MAX_PIVOTS} steps"
    )


def round_preserving_sums(amounts: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Round to integers at no higher cost, preserving integer row sums and changing each column sum by less than 1.

    After adding a slack row that makes the column sums integral, the fractional entries lie on row-column cycles.
    Shifting amounts around a cycle in its cheaper direction preserves all sums and makes at least one entry integral.
    """
    floors = np.floor(amounts)
    fracs = np.vstack([amounts - floors, -(amounts - floors).sum(axis=0) % 1])
    costs = np.vstack([costs, np.zeros(costs.shape[1])])
    while (is_fractional := np.abs(fracs - np.rint(fracs)) > ROUNDING_TOLERANCE).any():
        rows, columns = np.array(_find_cycle(is_fractional)).T
        if len(rows) == 1:
            fracs[rows, columns] = np.rint(fracs[rows, columns])
            continue
        signs = np.resize([1, -1], len(rows))
        signs *= -1 if signs @ costs[rows, columns] > 0 else 1
        fracs[rows, columns] += (
            signs
            * np.where(signs > 0, 1 - fracs[rows, columns], fracs[rows, columns]).min()
        )
    return floors + np.rint(fracs[:-1])


def _find_cycle(is_fractional: np.ndarray) -> list[tuple[int, int]]:
    """Return a cycle of fractional entries that alternately share a column and a row.

    If floating-point error leaves the path at a dead end, return only its last entry.
    """
    row, column = np.argwhere(is_fractional)[0]
    path, visited = [(row, column)], {("row", row): 0}
    while True:
        node = ("column", column) if len(path) % 2 else ("row", row)
        if node in visited:
            return path[visited[node] :]
        visited[node] = len(path)
        if len(path) % 2:
            neighbors = [
                (other, column)
                for other in np.flatnonzero(is_fractional[:, column])[:2]
                if other != row
            ]
        else:
            neighbors = [
                (row, other)
                for other in np.flatnonzero(is_fractional[row])[:2]
                if other != column
            ]
        if not neighbors:
            return path[-1:]
        row, column = neighbors[0]
        path.append((row, column))
