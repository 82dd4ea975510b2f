"""Test byte-level BPE against tiktoken IDs and Hugging Face offsets, and check lossless round trips."""

import base64
import os
import struct
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows
from tiercast.llm.byte_bpe import (
    Vocabulary,
    decode_bytes,
    decode_text,
    encode_documents,
)
from tiercast.llm.queries import VOCABULARY_FILE, read_corpus_table, token_round_trip

# Pre-tokenization regex to use with the BPE rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def plain_encoding():
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_ids_offsets_and_round_trip_for_edge_case_texts(
    spark, vocabulary, plain_encoding
):
    rng = Random(0)
    fragments = [
        *"   \n\t\r\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000aaéß1٣.!…字😀",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 40_000), "a" * 5000, " " * 999]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    encoded_df = encode_documents(documents(spark, rows, ["token_ids"]), vocabulary)
    actual = encoded_df.withColumn(
        "decoded", decode_text("token_ids", vocabulary)
    ).collect()
    hf_tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert len(actual) == len(rows)
    for row in actual:
        assert row.decoded == (row.text or "")
        assert row.token_ids == plain_encoding.encode_ordinary(row.decoded)
        assert (
            list(zip(row.token_starts, row.token_ends))
            == hf_tokenizer.encode(row.decoded).offsets
        )


def test_decoding_handles_partial_utf8_and_invalid_ids(spark, vocabulary):
    ids = [vocabulary.tokens.index(bytes([byte])) for byte in "a😀".encode()]
    cases = [ids, ids[:3], ids[4:], [], None, [ids[0], None], [-1], [10**6]]
    sequences_df = spark.createDataFrame(
        list(enumerate(cases)), "number int, ids array<int>"
    )
    decoded_df = sequences_df.select(
        "number", decode_bytes("ids", vocabulary), decode_text("ids", vocabulary)
    )
    expected_valid = [
        (0, "a😀".encode(), "a😀"),
        (1, b"a\xf0\x9f", "a\ufffd"),
        (2, b"\x80", "\ufffd"),
        (3, b"", ""),
    ]
    assert_same_rows(
        decoded_df, [*expected_valid, *((number, None, None) for number in range(4, 8))]
    )


def test_json_and_tiktoken_vocabularies_encode_identically(spark):
    docs_df = documents(spark, [(1, "It's  naïve\n\n 123 <|endoftext|>")])
    vocabularies = (
        Vocabulary.load(f"byte_bpe_50k.{extension}")
        for extension in ("json", "tiktoken")
    )
    assert_same_rows(
        *(encode_documents(docs_df, vocabulary) for vocabulary in vocabularies)
    )
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


def test_round_trip_query_reports_digests_of_ids_and_text(
    spark, small_tables, plain_encoding
):
    expected = []
    for row in read_corpus_table(spark, small_tables).collect():
        ids = plain_encoding.encode_ordinary(row.text)
        digests = (
            sha256(content).hexdigest()
            for content in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests, len(row.text)))
    assert_same_rows(token_round_trip(spark, small_tables), expected)
