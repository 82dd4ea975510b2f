"""Per-series k-means solver: Lloyd's algorithm (Lloyd, 1982) on a bounded table of cells."""

from bisect import bisect_right
from decimal import Context, Decimal, localcontext
from itertools import accumulate, pairwise
from math import ceil, floor, isclose, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Estimated boundaries are inexact, so also refine the cells within this many distinct values of one.
_REFINEMENT_MARGIN = 32
# Cells need no splitting while the within-cell spread is at most this fraction of the clusters' SSE.
_SPREAD_TOLERANCE = 1e-3
_DECIMAL_CONTEXT = Context(prec=60)


class Cluster(NamedTuple):
    centre: float
    members: int
    min_value: float
    max_value: float
    sse: float


class Outcome(NamedTuple):
    """Clusters sorted by ascending centre. The result is final only if ``too_coarse`` is empty."""

    clusters: list[Cluster]
    too_coarse: set[int]


def from_quantiles(cells: pa.Table, k: int, max_iter: int) -> Outcome:
    """Run exact Lloyd iterations with quantile initialisation.

    If a cluster boundary falls inside a cell, continue with an estimate and flag the cell, so that one
    distributed pass can refine every cell that the remaining iterations are likely to need.
    """
    series = _PrefixSums(cells, whole_cells=False)
    centres = series.settle(series.quantile_start(k), max_iter)
    return Outcome(series.clusters(centres), series.too_coarse)


def best_of_restarts(
    cells: pa.Table, k: int, max_iter: int, restarts: int, seed: int
) -> Outcome:
    """Return the lowest-SSE run over quantile and k-means++ initialisations, with boundaries only between cells."""
    series = _PrefixSums(cells, whole_cells=True)
    rng = np.random.default_rng(seed)
    initial_centres = [
        series.quantile_start(k),
        *(series.spread_start(k, rng) for _ in range(restarts - 1)),
    ]
    runs = [
        series.clusters(series.settle(centres, max_iter), at_means=True)
        for centres in initial_centres
    ]
    best_sse, best_run = min((sum(cluster.sse for cluster in run), run) for run in runs)
    widths = np.subtract(series.high, series.low)
    within_tolerance = (
        np.sum(series.weight * widths**2 / 4) <= _SPREAD_TOLERANCE * best_sse
    )
    return Outcome(
        best_run, set() if within_tolerance else set(np.flatnonzero(widths).tolist())
    )


def midpoints(centres: list[float]) -> list[float]:
    """Return the boundaries between ascending centres; a value on a boundary belongs to the lower centre."""
    return [(lower + upper) / 2 for lower, upper in pairwise(centres)]


class _PrefixSums:
    """Prefix sums over cells in ascending order. With ``whole_cells``, each cell is a weighted point at its mean."""

    def __init__(self, cells: pa.Table, whole_cells: bool):
        low = cells["low"].to_numpy()
        high = cells["high"].to_numpy()
        self.low, self.high = low.tolist(), high.tolist()
        self.weight = cells["weight"].to_numpy()
        self.scatter = cells["scatter"].to_numpy()
        totals = cells["total"].to_numpy()
        self.mean = np.clip(totals.astype(float) / self.weight, low, high)
        self.divisible = (low < high) & (not whole_cells)
        self.passed_at = np.where(self.divisible, high, self.mean).tolist()
        self.distinct_before = [0, *accumulate(cells["distinct"].to_numpy().tolist())]
        self.weight_before = [0, *accumulate(self.weight.tolist())]
        self.total_before = list(
            accumulate(totals, _DECIMAL_CONTEXT.add, initial=Decimal(0))
        )
        self.too_coarse: set[int] = set()

    def quantile_start(self, k: int) -> list[float]:
        """Initialise centre i at the (2i + 1) / 2k quantile of the distinct values, or at each value if at most k."""
        n_distinct = self.distinct_before[-1]
        if n_distinct <= k:
            return [self._distinct_value(rank) for rank in range(n_distinct)]
        centres = []
        for i in range(k):
            position = (2 * i + 1) * (n_distinct - 1) / (2 * k)
            lower = self._distinct_value(floor(position))
            upper = self._distinct_value(ceil(position))
            centres.append(lower + (upper - lower) * (position - floor(position)))
        return centres

    def spread_start(self, k: int, rng: np.random.Generator) -> list[float]:
        """Sample well-separated initial centres using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
        centres = [rng.choice(self.mean, p=self.weight / self.weight.sum())]
        cost = self.weight * (self.mean - centres[0]) ** 2
        while len(centres) < k and cost.any():
            candidates = rng.choice(
                self.mean, size=2 + int(log(k)), p=cost / cost.sum()
            )
            candidate_costs = np.minimum(
                cost, self.weight * (self.mean - candidates[:, None]) ** 2
            )
            best_index = candidate_costs.sum(axis=1).argmin()
            centres.append(candidates[best_index])
            cost = candidate_costs[best_index]
        return sorted(map(float, centres))

    def settle(self, centres: list[float], max_iter: int) -> list[float]:
        """Run Lloyd iterations until convergence or ``max_iter``; an empty cluster keeps its centre."""
        grand_totals = (self.weight_before[-1], self.total_before[-1])
        with localcontext(_DECIMAL_CONTEXT):
            for _ in range(max_iter):
                spans = pairwise(
                    [
                        (0, Decimal(0)),
                        *map(self._up_to, midpoints(centres)),
                        grand_totals,
                    ]
                )
                new_centres = [
                    (
                        float(total - total_before) / (weight - weight_before)
                        if weight > weight_before
                        else centre
                    )
                    for centre, ((weight_before, total_before), (weight, total)) in zip(
                        centres, spans, strict=True
                    )
                ]
                if new_centres == centres:
                    break
                centres = new_centres
        return centres

    def clusters(self, centres: list[float], at_means: bool = False) -> list[Cluster]:
        """Return statistics for non-empty clusters; with ``at_means``, first recentre each on its mean."""
        bounds = [0, *map(self._cell_after, midpoints(centres)), len(self.low)]
        clusters = []
        for centre, (start, end) in zip(centres, pairwise(bounds), strict=True):
            if start >= end:
                continue
            members = self.weight_before[end] - self.weight_before[start]
            if self.low[start] == self.high[end - 1] and (
                at_means or isclose(centre, self.low[start])
            ):
                # All values are equal, so use that value directly to avoid rounding error in the mean.
                centre = self.low[start]
            elif at_means:
                centre = (
                    float(
                        _DECIMAL_CONTEXT.subtract(
                            self.total_before[end], self.total_before[start]
                        )
                    )
                    / members
                )
            sse = np.sum(
                self.scatter[start:end]
                + self.weight[start:end] * (self.mean[start:end] - centre) ** 2
            )
            clusters.append(
                Cluster(
                    centre, members, self.low[start], self.high[end - 1], float(sse)
                )
            )
        return clusters

    def _distinct_value(self, rank: int) -> float:
        cell = bisect_right(self.distinct_before, rank) - 1
        if not self.divisible[cell]:
            return float(self.mean[cell])
        self.too_coarse.add(cell)
        frac = (rank - self.distinct_before[cell]) / (
            self.distinct_before[cell + 1] - self.distinct_before[cell] - 1
        )
        return self.low[cell] + frac * (self.high[cell] - self.low[cell])

    def _up_to(self, boundary: float) -> tuple[float, Decimal]:
        """Return the cumulative weight and sum up to ``boundary``, assuming values are uniform within its cell."""
        cell = self._cell_after(boundary)
        weight = self.weight_before[cell]
        total = self.total_before[cell]
        if not self._divides(boundary, cell):
            return weight, total
        frac = (boundary - self.low[cell]) / (self.high[cell] - self.low[cell])
        count = float(frac * self.weight[cell])
        return weight + count, total + Decimal(
            count * (self.low[cell] + frac * (self.mean[cell] - self.low[cell]))
        )

    def _cell_after(self, boundary: float) -> int:
        """Return the index of the first cell extending past ``boundary``; once approximating, flag nearby cells."""
        cell = bisect_right(self.passed_at, boundary)
        if self.too_coarse or self._divides(boundary, cell):
            ranks = self.distinct_before[cell : cell + 2]
            start = max(
                bisect_right(self.distinct_before, ranks[0] - _REFINEMENT_MARGIN) - 1, 0
            )
            end = bisect_right(self.distinct_before, ranks[-1] + _REFINEMENT_MARGIN)
            self.too_coarse.update(
                (start + np.flatnonzero(self.divisible[start:end])).tolist()
            )
        return cell

    def _divides(self, boundary: float, cell: int) -> bool:
        return (
            cell < len(self.low) and self.divisible[cell] and self.low[cell] <= boundary
        )
