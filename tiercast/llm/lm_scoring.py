"""Score texts with an n-gram language model trained on the corpus itself.

The model contains every n-gram of the training texts, so it grows with the corpus and stays distributed. Each block
of texts looks up the global counts of its own n-grams (``totals``), builds the reachable part of the backoff
automaton from them, and traverses it (``backoff_automaton``).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.llm.backoff_automaton import BackoffAutomaton, Ngrams, extract_ngrams
from tiercast.llm.batches import list_sums, to_numpy
from tiercast.llm.frames import total_bytes
from tiercast.llm.totals import TotalsLookupFn, count_keys, map_with_totals, plan_route
from tiercast.runtime import spread

# A block has at most one distinct n-gram of each order per word, and far fewer in practice.
_BYTES_PER_NGRAM = 10
_SCORES_SCHEMA = "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    novelty: float = 10.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the texts that are not ``held_out``, and compute the log10 probability of every text.

    Texts are tokenised on ASCII whitespace, with A to Z lower-cased and an end token appended. With N training
    tokens and a vocabulary of size V, the unigram probability is (c + 1) / (N + V + 1). Given a context h of up to
    ``order - 1`` tokens, which may begin with the start of the text,

        P(w | h) = (c(h w) + r(h) P(w | h without its first token)) / (c(h) + r(h)),  r(h) = novelty * sqrt(c(h)),

    and an unseen context backs off to the shorter one. This is Witten-Bell interpolation in which Heaps' law
    estimates the number of distinct tokens that follow h. Nothing is pruned. N-grams are identified by hashes: 64 bits
    for unigrams and 56 for higher orders. To score one corpus with the model of another, union them and hold one out.

    Returns for each input row the integer ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (N), ``base_score`` (unigram score), ``score`` and ``perplexity``; other columns
    are not read. A null text is treated as empty and so has one token. A null ``held_out`` is treated as false. Ids
    may be null or duplicated, and each duplicate row counts in training. Without training texts all scores are 0.
    Texts are never truncated, and empty input gives an empty result.
    """
    if order < 1 or novelty <= 0:
        raise ValueError("order must be at least 1 and novelty above 0.")
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        held_out.alias("held_out"),
        F.col(text_col).alias("text"),
    )
    spark = docs.sparkSession
    estimated_ngrams = total_bytes(texts, "text") / _BYTES_PER_NGRAM
    texts = spread(texts)
    vocab_size, n_tokens = count_keys(
        texts, partial(_count_ngrams, 1), plan_route(spark, estimated_ngrams)
    )
    score_fn = partial(_score_block, order, n_tokens + vocab_size + 1, novelty)
    scores = map_with_totals(
        texts,
        partial(_count_ngrams, order),
        score_fn,
        _SCORES_SCHEMA,
        plan_route(spark, order * estimated_ngrams),
    )
    return scores.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _extract_block_ngrams(order: int, block: pa.RecordBatch) -> Ngrams:
    return extract_ngrams(block["text"], ~to_numpy(block["held_out"]), order)


def _count_ngrams(order: int, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ngrams = _extract_block_ngrams(order, block)
    return ngrams.keys, ngrams.counts


def _score_block(
    order: int,
    unigram_total: int,
    novelty: float,
    block: pa.RecordBatch,
    totals: TotalsLookupFn,
) -> pa.RecordBatch:
    ngrams = _extract_block_ngrams(order, block)
    counts = totals(ngrams.keys, ngrams.counts)
    log_probs = BackoffAutomaton(ngrams, counts, unigram_total, novelty).traverse(
        ngrams.tokens
    )
    token_counts = counts[ngrams.tokens]
    return pa.record_batch(
        {
            "id": block["id"],
            "held_out": block["held_out"],
            "n_tokens": np.diff(ngrams.bounds),
            "n_known": list_sums(token_counts > 0, ngrams.bounds),
            "base_score": list_sums(
                np.log10((token_counts + 1) / unigram_total), ngrams.bounds
            ),
            "score": list_sums(log_probs, ngrams.bounds),
        }
    )
