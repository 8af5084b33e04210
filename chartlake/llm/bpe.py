"""Byte-level BPE encoding and decoding using a merge rank file.

Each task splits a slice of texts into pre-tokens, encodes each distinct one with `bpe_merges`, and
reassembles the token ids for each text. No shuffle is required.
"""

import base64
import os
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size

from chartlake.llm.arrays import map_texts
from chartlake.llm.bpe_merges import MergeTable

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
# Limit the size because the vocabulary is sent to every task.
MAX_RANK_FILE_BYTES = 64 * 2**20

# Use large slices: each rank costs one step per slice, however many positions are in its bucket.
_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte."
            )

    @cached_property
    def merges(self) -> MergeTable:
        """The merge table derived from the ranks."""
        return MergeTable(self.ranks)

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load one base64 token and rank per line, by default from `RANK_FILE` in $TOKENIZER_DIR."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        if file.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{file} is larger than {MAX_RANK_FILE_BYTES} bytes.")
        fields = file.read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode a whole text as token ids, with no special tokens. Null or empty text gives no ids."""
    return map_texts(
        _Codec(vocabulary).encode, "array<int>", text, slice_bytes=_SLICE_BYTES
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Return null if the list is null or has a null or unknown id."""
    codec = _Codec(vocabulary)

    def apply(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return arrow_udf(apply, "binary")(token_ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in one UDF, returning a struct of `token_ids` and `decoded` bytes."""
    return_type = "token_ids array<int>, decoded binary"
    return map_texts(
        _Codec(vocabulary).round_trip, return_type, text, slice_bytes=_SLICE_BYTES
    )


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, overwriting any columns with those names."""
    encoded = docs.withColumn("token_ids", encode(col("text"), vocabulary)).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


class _Codec:
    """Batch BPE encoder and decoder that returns Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._merges = vocabulary.merges
        self._pattern = regex.compile(vocabulary.pattern)

    def encode(self, texts: list[bytes]) -> pa.Array:
        pretoken_to_index = defaultdict(count().__next__)
        indices_per_text = [np.empty(0, np.int32)]
        for text in texts:
            pretokens = self._pattern.findall(
                text.decode(errors="replace"), concurrent=False
            )
            indices_per_text.append(
                np.fromiter(
                    map(pretoken_to_index.__getitem__, pretokens),
                    np.int32,
                    len(pretokens),
                )
            )
        ids_per_pretoken = self._merges.apply(
            list(map(str.encode, pretoken_to_index))
        ).take(np.concatenate(indices_per_text))
        text_offsets = ids_per_pretoken.offsets.take(
            np.cumsum(list(map(len, indices_per_text)))
        )
        return pa.ListArray.from_arrays(text_offsets, ids_per_pretoken.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0))).astype(
            np.int32
        )
        tokens = self._tokens.take(pc.if_else(is_in_range, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def round_trip(self, texts: list[bytes]) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
