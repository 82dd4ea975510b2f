"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

The library represents every byte as one printable character. A vocabulary given as ranks of byte strings is mapped
to that alphabet, and decoding reverses the mapping. A token may contain a partial UTF-8 character, so tokens are
concatenated as bytes before being decoded to text.
"""

import base64
import json
import os
from array import array
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tiercast.llm.batches import (
    lengths_to_bounds,
    from_lists,
    limit_arrow_batch_size,
    to_lists,
    to_numpy,
)
from tiercast.llm.words import WHITE_SPACE, byte_mask, concat_utf8
from tiercast.runtime import spread

# Visible Latin-1 characters map to themselves. All other bytes map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = tuple(
    byte for byte in range(256) if byte not in _PRINTABLE_BYTES
)
_BYTE_TO_CHARACTER = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# UTF-8 lead bytes of the Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = WHITE_SPACE + b"\xc2\xe1\xe2\xe3"
_REMEMBERED_CHUNKS = 600_000
_REMEMBERED_BYTES = 32


class Vocabulary:
    """A serialisable byte-level BPE tokenizer that can be sent to tasks."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.definition = tokenizer.to_str()
        vocab = tokenizer.get_vocab()
        self.tokens: list[bytes | None] = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            self.tokens[token_id] = token.translate(_CHARACTER_TO_BYTE).encode(
                "latin-1"
            )

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.tiktoken`` rank file or a byte-level ``.json`` tokenizer from ``folder`` or ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix == ".json":
            if json.loads(path.read_bytes())["pre_tokenizer"]["type"] != "ByteLevel":
                raise ValueError(f"{name} is no plain byte-level tokenizer.")
            return cls._of_model(Tokenizer.from_file(str(path)).model)
        lines = map(bytes.split, path.read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a tokenizer that always merges the adjacent pair whose concatenation has the lowest rank."""
        vocab = {
            token.decode("latin-1").translate(_BYTE_TO_CHARACTER): rank
            for token, rank in ranks.items()
        }
        splits = (
            (token[:i], token[i:])
            for token in sorted(vocab, key=vocab.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in vocab and right in vocab
        ]
        return cls._of_model(models.BPE(vocab, merges, ignore_merges=True))

    @classmethod
    def _of_model(cls, model: models.Model) -> "Vocabulary":
        tokenizer = Tokenizer(model)
        # Split off contractions and runs of letters, digits, symbols or whitespace, then map bytes to characters.
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        return cls(tokenizer)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    offsets: bool = True,
) -> DataFrame:
    """Tokenize each text into ``token_ids``, without special tokens, overwriting any existing output columns.

    With ``offsets``, also add ``token_starts`` and ``token_ends`` as end-exclusive character offsets. Tokens that
    share a character each span all of it. Null or empty texts have no tokens, and texts are never truncated. Rows are
    encoded independently, so duplicates are preserved and get identical ids. Empty input produces empty output.
    """
    output_cols = (
        ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or _Encoder(vocabulary)
            ids, bounds = encoder.encode(texts)
            columns = [ids, *encoder.offsets(ids, bounds)] if offsets else [ids]
            yield pa.StructArray.from_arrays(
                [to_lists(column, bounds) for column in columns], output_cols
            )

    encoded = F.arrow_udf(
        encode, ", ".join(f"{name} array<int>" for name in output_cols)
    )(F.col(text_col))
    return spread(limit_arrow_batch_size(docs)).withColumns(
        {name: encoded[name] for name in output_cols}
    )


def decode_bytes(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to raw bytes. Return null if the array is null or has a null or unknown id."""
    tokens = pa.array([*vocabulary.tokens, None], pa.binary())

    def decode(id_lists: pa.Array) -> pa.Array:
        flat_ids = to_numpy(id_lists.flatten().fill_null(-1))
        token_bytes = tokens.take(
            np.where(
                (0 <= flat_ids) & (flat_ids < len(tokens)), flat_ids, len(tokens) - 1
            )
        )
        joined = pc.binary_join(
            to_lists(token_bytes, from_lists(id_lists)[1]), pa.scalar(b"")
        )
        return pc.if_else(id_lists.is_null(), None, joined)

    return F.arrow_udf(decode, "binary")(ids)


def decode_text(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text. Partial characters, such as at the ends of a truncated sequence, become U+FFFD."""
    return F.make_valid_utf8(decode_bytes(ids, vocabulary).cast("string"))


def pack_ids(ids: Column | str) -> Column:
    """Pack ids as little-endian 32-bit integers for training loaders to memory-map. A null array yields empty bytes."""

    def pack(id_lists: pa.Array) -> pa.Array:
        values, bounds = from_lists(id_lists)
        buffers = [
            None,
            pa.py_buffer((4 * bounds).astype(np.int32)),
            pa.py_buffer(values.astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)

    return F.arrow_udf(pack, "binary")(ids)


class _Encoder:
    """Per-task batch encoder that caches encoded chunks and calls the tokenizer only on cache misses."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.known: dict[bytes, bytes] = {}
        is_lead_byte = [
            [byte & 0xC0 != 0x80 for byte in token or b" "]
            for token in vocabulary.tokens
        ]
        self.characters_begun = np.array(
            [sum(flags) for flags in is_lead_byte], np.int32
        )
        self.characters_touched = self.characters_begun + np.array(
            [not flags[0] for flags in is_lead_byte]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's bounds.

        A space followed by non-whitespace always starts a token, regardless of what precedes it. Texts can therefore
        be split at those positions into chunks that are encoded independently.
        """
        data, bounds = concat_utf8(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[: max(len(data) - 1, 0)] = (
            byte_mask(data, b" ")[:-1] & ~byte_mask(data, _WHITESPACE_LEAD_BYTES)[1:]
        )
        is_split[bounds] = True
        chunk_bounds = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(chunk_bounds), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_bounds) - 1, buffers
        ).dictionary_encode()
        packed, packed_bounds = concat_utf8(
            self._packed_ids(to_numpy(chunks.dictionary).tolist()).take(chunks.indices)
        )
        return (
            np.frombuffer(packed, np.int32),
            packed_bounds[np.searchsorted(chunk_bounds, bounds)] // 4,
        )

    def _packed_ids(self, chunks: list[bytes]) -> pa.Array:
        if len(self.known) > _REMEMBERED_CHUNKS:
            self.known.clear()
        packed = list(map(self.known.get, chunks))
        for cache_misses in batched(
            [index for index, ids in enumerate(packed) if ids is None], 1024
        ):
            texts = [chunks[index].decode(errors="replace") for index in cache_misses]
            for index, encoding in zip(
                cache_misses,
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False),
            ):
                packed[index] = array("i", encoding.ids).tobytes()
                if len(chunks[index]) <= _REMEMBERED_BYTES:
                    self.known[chunks[index]] = packed[index]
        return pa.array(packed, pa.large_binary())

    def offsets(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) character offsets of each token within its text."""
        char_offsets = lengths_to_bounds(self.characters_begun[ids])
        ends = (
            char_offsets[1:] - np.repeat(char_offsets[bounds[:-1]], np.diff(bounds))
        ).astype(np.int32)
        return ends - self.characters_touched[ids], ends
