"""SQL string builders for expressions that are generated per column or persisted in a model."""

from collections.abc import Iterable


def sql_array(elements: Iterable[object]) -> str:
    """Return SQL for an array of expressions or whole numbers."""
    return f"array({', '.join(map(str, elements))})"


def largest(scores: str) -> str:
    """Return SQL for the zero-based argmax of an array. Ties resolve to the first occurrence."""
    return f"int(array_position({scores}, array_max({scores})) - 1)"


def signed_log(column: str) -> str:
    """Return SQL for a signed log1p transform, which is monotonic across negative, zero and positive values."""
    return f"signum(`{column}`) * log1p(abs(`{column}`))"
