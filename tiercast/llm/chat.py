"""Deduplicate logged conversations by prefix and render them as training texts.

Chat services often log the full history again with every reply. Training on all those logs would over-represent the
opening turns. A rolling hash identifies every prefix of every conversation, and an anti-join keeps only the
conversations that are not a proper prefix of another.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.llm.frames import join_skewed
from tiercast.operators.joins import broadcast_if_small
from tiercast.runtime import materialise

# The rolling hash consists of two independent 64-bit hashes.
_HASH_LANES = ("high", "low")


class ChatTemplate(NamedTuple):
    """The markup around a turn; defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    part_turns: int = 1024,
) -> DataFrame:
    """Render every conversation that is not a prefix of a longer one.

    ``turns`` has ``conv_id``, the integer ``turn`` that orders a conversation, ``role`` and ``text``; other columns
    are ignored. Conversations are compared by their ordered roles and texts. Among duplicates, the smallest id is kept.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (the number of identical conversations), ``text`` and
    ``learnt_spans``. The spans are the character offsets ``(start, end)`` of each ``target_role`` message and its
    closing markup, for a loss mask. They are computed from lengths, so markup quoted in a text cannot affect them.
    A row holds at most ``part_turns`` turns, regardless of their numbering, so a very long conversation is never
    collected into one row. Nearly all conversations have only part 0.

    Duplicate rows count once. Ties on turn number are broken by role and text hash, and null turn numbers sort last.
    A null role becomes ``unknown``, a null text becomes empty, and rows with a null ``conv_id`` are dropped. Texts are
    never truncated, and empty input produces empty output.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1.")
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    turns = _assign_parts(turns, part_turns)

    deduped_turns = turns.join(
        _deduplicate_conversations(_hash_parts(turns)), ["conv_id", "part"]
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct(_turn_sort_key().alias("order"), "text"))
    )
    parts = deduped_turns.groupBy("conv_id", "part", "n_copies").agg(
        sorted_turns.alias("turns")
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join(
            F.transform("turns", lambda turn: F.concat(*_render_turn(turn, template))),
            "",
        ).alias("text"),
        _role_spans(target_role, template).alias("learnt_spans"),
    )


def _turn_sort_key() -> Column:
    """Return the key used to sort and deduplicate the turns of a conversation."""
    text_hash = F.unhex(F.md5("text"))
    return F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        "role",
        text_hash.alias("text_hash"),
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's ``part``. Only conversations with more than ``part_turns`` rows need to be sorted.

    The sort may spread a conversation over many partitions, so cumulative row counts give each its starting offset.
    """
    long_ids = materialise(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > part_turns)
        .select("conv_id")
    )
    first_part = F.lit(0).cast("long")
    if long_ids.isEmpty():
        return turns.withColumn("part", first_part)
    long_ids = broadcast_if_small(long_ids)
    sorted_df = (
        turns.join(long_ids, "conv_id", "left_semi")
        .distinct()
        .orderBy("conv_id", _turn_sort_key())
    )
    sorted_df = materialise(
        sorted_df.withColumns(
            {
                "stretch": F.spark_partition_id(),
                "place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("conv_id", "stretch").agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("stretch")
    ) - F.col("size")
    offsets = partition_stats.select(
        "conv_id", "stretch", (n_preceding - F.col("first")).alias("shift")
    )
    part = F.floor((F.col("place") + F.col("shift")) / part_turns)
    chunked_df = join_skewed(sorted_df, offsets, ["conv_id", "stretch"]).select(
        *turns.columns, part.alias("part")
    )
    return (
        turns.join(long_ids, "conv_id", "left_anti")
        .withColumn("part", first_part)
        .unionByName(chunked_df)
    )


def _hash_parts(turns: DataFrame) -> DataFrame:
    """Hash each turn with its position. Return each part's full hash and its proper prefix hashes (``heads``)."""
    parts = turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set(_turn_sort_key())).alias("turns")
    )
    ranked_turns = parts.select(
        "conv_id", "part", F.posexplode("turns").alias("rank", "order")
    )
    hashes = {
        lane: F.xxhash64(F.lit(lane), "part", "rank", "order.role", "order.text_hash")
        for lane in _HASH_LANES
    }
    prefix_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    grouped = (
        ranked_turns.withColumns(hashes)
        .withColumn("head", _rolling_hash(prefix_window))
        .groupBy("conv_id", "part")
    )
    return grouped.agg(
        *(F.bit_xor(lane).alias(lane) for lane in _HASH_LANES),
        F.collect_list("head").alias("heads")
    )


def _deduplicate_conversations(parts: DataFrame) -> DataFrame:
    """Drop duplicate and prefix conversations; return ``conv_id``, ``part`` and ``n_copies`` for the rest."""
    conv_window = Window.partitionBy("conv_id")
    prefix_window = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = materialise(
        parts.withColumns(
            {
                "before": _rolling_hash(prefix_window),
                "whole": _rolling_hash(conv_window),
            }
        ).drop(*_HASH_LANES)
    )
    prefix = F.struct(
        *(
            F.col("before")[lane].bitwiseXOR(F.col("head")[lane]).alias(lane)
            for lane in _HASH_LANES
        )
    )
    prefixes = (
        parts.select("before", F.explode("heads").alias("head"))
        .select(prefix.alias("whole"))
        .distinct()
    )
    unique_parts = parts.groupBy("whole", "part").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return unique_parts.join(prefixes, "whole", "left_anti").drop("whole")


def _rolling_hash(window: Window) -> Column:
    return F.struct(
        *(
            F.coalesce(F.bit_xor(lane).over(window), F.lit(0)).alias(lane)
            for lane in _HASH_LANES
        )
    )


def _render_turn(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Return the header and the body of a rendered turn."""
    header = F.concat(
        F.lit(template.before_role), turn["order"]["role"], F.lit(template.after_role)
    )
    return header, F.concat(turn["text"], F.lit(template.after_text))


def _role_spans(role: str, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        header, body = _render_turn(turn, template)
        start = acc["length"] + F.length(header)
        span = F.struct(start.alias("start"), (start + F.length(body)).alias("end"))
        spans = F.when(
            turn["order"]["role"] == role, F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct(span["end"].alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")),
        add_turn,
    )["spans"]
