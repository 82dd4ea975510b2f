"""Test benchmark decontamination against a brute-force sliding-window search."""

from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    create_df_with_conflicts,
    generate_text,
    sliding_windows,
    tokenize,
)
from tests.support import assert_same_rows
from tiercast.llm.decontamination import drop_contaminated, find_contamination

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_report(text, items, containment):
    words = tokenize(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        for window in sliding_windows(tokenize(item, WORD_PATTERN), 10):
            shingles = sliding_windows(window, 3)
            vocabulary = set(window)
            for start in range(len(words) - len(window) + 1):
                if vocabulary.isdisjoint(
                    doc_window := words[start : start + len(window)]
                ):
                    continue
                if sum(
                    map(tuple.__eq__, shingles, sliding_windows(doc_window, 3))
                ) >= containment * len(shingles):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("containment", [1.0, 0.625])
def test_contamination_matches_brute_force(spark, containment):
    rng = Random(0)
    long_items = [generate_text(rng, 16, vocabulary=12) for _ in range(5)]
    short_items = ["Naïve", "two WORDS", "just three words", "ha " * 12, "...", None]
    items = [
        *enumerate([*long_items, *short_items], start=7),
        (100, long_items[0]),
        (7, long_items[0]),
        (None, "item without id"),
    ]
    snippets = [
        " ".join(item.split()[start:][:size])
        for item in long_items
        for start in (0, 5)
        for size in (9, 10, 11)
    ]
    snippets += [replace_random_words(rng, item, 1) for item in long_items] + [
        "two-words",
        "naïve naïvely NAÏVE",
        "ha, " * 30,
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(9), 12)} {snippet.upper()}!{generate_text(rng, 3, 12)}"
        for snippet in snippets
    ]
    texts += [
        *snippets,
        *EDGE_CASE_TEXTS,
        "just three",
        "words",
        "item without id",
        f"{'filler ' * 20_000}{long_items[1]}",
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (1, "clean"),
        (None, long_items[2]),
        (None, "clean"),
    ]
    docs_df = documents(spark, rows, ["id", "row", "dirty_id", "text_hash"])
    report_df = find_contamination(
        docs_df,
        create_df_with_conflicts(spark, items, ITEMS_SCHEMA, ["item", "words"]),
        min_containment=containment,
    )
    expected = [
        (doc_id, *reference_report(text, items, containment)) for doc_id, text in rows
    ]
    assert_same_rows(report_df.drop("text_hash"), expected)
    clean_rows = [
        (*row, *["extra"] * 4)
        for row, (*_, contaminated) in zip(rows, expected)
        if not contaminated
    ]
    assert_same_rows(drop_contaminated(docs_df, report_df), clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []),
            create_df_with_conflicts(spark, [(1, "item")], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    report_df = find_contamination(
        documents(spark, [(1, "a b")]),
        create_df_with_conflicts(spark, [], ITEMS_SCHEMA),
    )
    assert_same_rows(report_df.drop("text_hash"), [(1, 2, 0, [], [], False)])
