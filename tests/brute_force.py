"""Single-machine reference implementations for validating the distributed algorithms."""

import csv
import json
import re
from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pandas as pd

from tiercast.sources.schemas import EXPORT_NAMES


def lloyd_kmeans(values: Sequence[float], k: int, max_iter: int = 300) -> list[tuple]:
    """Run naive Lloyd's k-means and return (centroid, size, min, max, SSE) for each non-empty cluster."""
    values = np.asarray(values, dtype=float)
    distinct = np.unique(values)
    centroids = (
        distinct
        if len(distinct) <= k
        else np.quantile(distinct, (2 * np.arange(k) + 1) / (2 * k))
    )

    def assign_clusters() -> list[np.ndarray]:
        nearest = np.searchsorted((centroids[1:] + centroids[:-1]) / 2, values)
        return [values[nearest == i] for i in range(len(centroids))]

    for _ in range(max_iter):
        previous = centroids
        centroids = np.array(
            [
                points.mean() if len(points) else c
                for points, c in zip(assign_clusters(), centroids, strict=True)
            ]
        )
        if (centroids == previous).all():
            break
    clusters = zip(centroids.tolist(), assign_clusters(), strict=True)
    return [
        (c, len(points), points.min(), points.max(), ((points - c) ** 2).sum())
        for c, points in clusters
        if len(points)
    ]


def optimal_sse(values: Sequence[float], k: int) -> float:
    """Return the minimum sum of squared errors for k clusters, by dynamic programming over all split points."""
    distinct, counts = np.unique(np.asarray(values, dtype=float), return_counts=True)
    n, s, q = (np.r_[0, np.cumsum(counts * distinct**power)] for power in (0, 1, 2))
    sizes = n - n[:, None]
    cost = np.where(
        sizes >= 0,
        q - q[:, None] - (s - s[:, None]) ** 2 / np.maximum(sizes, 1),
        np.inf,
    )
    min_cost = cost[0]
    for _ in range(k - 1):
        min_cost = (min_cost[:, None] + cost).min(axis=0)
    return min_cost[-1]


def knn_predict(
    train: Sequence[tuple], point: Sequence, k: int = 5
) -> tuple[int, int, float]:
    """Return (tier, neighbour count, max distance) from exact-arithmetic k-NN over all (key, point, tier) rows."""
    neighbours = sorted(
        (sum((a - b) ** 2 for a, b in zip(p, point, strict=True)), key, tier)
        for key, p, tier in train
    )[:k]
    votes = Counter(tier for _, _, tier in neighbours)
    return (
        min(votes, key=lambda tier: (-votes[tier], tier)),
        len(neighbours),
        float(neighbours[-1][0]) ** 0.5,
    )


def predict_baseline(train: pd.DataFrame, rows: pd.DataFrame) -> pd.Series:
    """Predict the most frequent training tier for each overall score, as a baseline for evaluating models."""
    return rows["overall_score"].map(
        train.groupby("overall_score")["ltv_cluster"].agg(lambda t: t.mode().min())
    )


def softmax_log_loss(features: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean log loss after minimising the summed log loss plus half the squared L2 norm of the weights."""
    scale = np.r_[1, np.maximum(features.std(axis=0), 1e-9)]
    x = np.column_stack([np.ones(len(features)), features]) / scale
    y = np.eye(labels.max() + 1)[labels]
    penalty = np.tile(np.r_[1e-9, scale[1:] ** -2], y.shape[1])
    weights = np.zeros(len(penalty))
    for _ in range(200):
        logits = x @ weights.reshape(y.shape[1], -1).T
        log_p = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        p = np.exp(log_p)
        softmax_jacobian = p[:, :, None] * (np.eye(y.shape[1]) - p[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", softmax_jacobian, x, x).reshape(
            len(weights), -1
        ) + np.diag(penalty)
        weights -= (
            np.linalg.solve(hessian, ((p - y).T @ x).ravel() + penalty * weights) / 2
        )
    return -np.mean(np.sum(y * log_p, axis=1))


def squared_hinge_weights(features: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Fit a squared-hinge SVM with C = 1 by batch gradient descent and return its intercept and weights."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    learning_rate = 1 / (1 + 2 * np.linalg.norm(x, 2) ** 2)
    for _ in range(20_000):
        weights -= learning_rate * (
            np.r_[0, weights[1:]]
            - 2 * (signs * np.maximum(1 - signs * (x @ weights), 0)) @ x
        )
    return weights


def parse_order_line(fields: Sequence[str | None]) -> tuple | None:
    """Parse seven string fields into typed values, or return None if any field is invalid."""
    converters = (
        _parse_identifier,
        _parse_identifier,
        _parse_timestamp,
        _parse_identifier,
        _make_decimal_parser(12, 3),
        _make_decimal_parser(14, 4),
    )
    texts = [(field or "").strip(" ") for field in fields[:6]]
    try:
        parsed = [
            None if text in ("", "NaN") else f(text)
            for f, text in zip(converters, texts, strict=True)
        ]
    except ValueError:
        return None
    return (*parsed, fields[6] or None)


def csv_line(body: str) -> tuple | None:
    """Parse a CSV record with the standard library, or return None if it is malformed."""
    try:
        fields = next(csv.reader([body], strict=True))
    except csv.Error:
        return None
    return parse_order_line(fields) if len(fields) == 7 else None


def json_line(body: str) -> tuple | None:
    """Parse a JSON record with the standard library, or return None if it is malformed."""
    try:
        record = json.loads(
            body, parse_int=str, parse_float=str, parse_constant=_parse_identifier
        )
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    fields = [record.get(name) for name in EXPORT_NAMES.values()]
    return (
        parse_order_line(fields)
        if all(field is None or isinstance(field, str) for field in fields)
        else None
    )


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("untypable")


def _parse_identifier(text: str) -> int:
    _require(re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63)
    return int(text)


def _parse_timestamp(text: str) -> datetime:
    _require(
        re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?",
            text,
            re.ASCII,
        )
    )
    return datetime.fromisoformat(text)


def _make_decimal_parser(precision: int, scale: int):
    def parse_decimal(text: str) -> Decimal:
        _require(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text))
        value = Decimal(text).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=500)
        )
        _require(abs(value) < 10 ** (precision - scale))
        return value

    return parse_decimal
