"""Synthetic corpus generators and reference implementations of the operators."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_TABLES = ("documents", "embeddings", "pages", "benchmark")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "Éa ÉA éa",
    "no\u00a0break\u2003here",
    "nul\0byte",
    "𝔘𝔫𝔦 😀😀 字" * 3,
]


def generate_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with Zipf-like word frequencies."""
    return " ".join(f"w{int(vocabulary ** rng.random()):x}" for _ in range(n_words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new random words."""
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"e{rng.getrandbits(40):x}"
    return " ".join(words)


def create_df_with_conflicts(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str,
    conflicting_cols: Sequence[str] = (),
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those used by the operator under test."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        {name: F.lit("extra") for name in conflicting_cols}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], conflicting_cols: Sequence[str] = ()
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_df_with_conflicts(
        spark, rows, "doc_id long, text string", conflicting_cols
    )


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the corpus tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query))


def tokenize(text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+") -> list[bytes]:
    """Split text into tokens, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower())


def sliding_windows(words: Sequence[bytes], width: int) -> list[tuple]:
    """Return all windows of ``width`` words; a shorter, non-empty input yields one partial window."""
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_repeated_spans(
    texts: Sequence[bytes], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by repeated substrings of ``length`` bytes."""
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    spans = []
    for text in texts:
        covered = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                covered[start : start + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


class ReferenceNgramModel:
    """Smoothed n-gram model computed directly from its recursive definition."""

    START, END = "start", "end"

    def __init__(
        self, texts: Iterable[str | None], order: int, novelty: float = 10.0
    ) -> None:
        self.order = order
        self.novelty = novelty
        self.counts = Counter()
        self.contexts = Counter()
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:], token] += 1
                    self.contexts[context[start:]] += 1
        self.vocabulary = {token for context, token in self.counts if not context}

    def events(self, text: str | None) -> list[tuple[tuple, object]]:
        tokens = (self.START, *tokenize(text), self.END)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context: tuple, token: object) -> float:
        count = self.counts[context, token]
        context_count = self.contexts[context]
        if not context:
            return (count + 1) / (context_count + len(self.vocabulary) + 1)
        backoff_prob = self.chance(context[1:], token)
        pseudocount = self.novelty * math.sqrt(context_count)
        return (
            (count + pseudocount * backoff_prob) / (context_count + pseudocount)
            if context_count
            else backoff_prob
        )

    def figures(self, text: str | None) -> tuple[int, int, int, float, float]:
        """Return the total, in-vocabulary and training token counts, and the unigram and n-gram log10 probabilities."""
        events = self.events(text)
        unigram_score = sum(math.log10(self.chance((), token)) for _, token in events)
        score = sum(math.log10(self.chance(*event)) for event in events)
        return (
            len(events),
            sum(token in self.vocabulary for _, token in events),
            self.contexts[()],
            unigram_score,
            score,
        )
