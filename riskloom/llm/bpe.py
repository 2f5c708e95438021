"""Encoding texts as token ids and decoding them again, with a byte-level BPE file of the tokenizers library.

Both directions are plain maps without a shuffle. Each batch of texts is split into words, each distinct word is encoded
once by speculation and verification, and the ids are gathered per text.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from riskloom.llm.bpe_merges import Merges
from riskloom.llm.bpe_splitting import WordSplitter, character_kinds
from riskloom.llm.staging import BATCH_BYTES, limit_python_batches
from riskloom.llm.words import (
    binary_array,
    flat_bytes,
    list_array,
    sizes_to_offsets,
    text_slices,
)

STEP_BYTES = 1 << 17
# The bytes that stand for themselves in a byte-level vocabulary. The others take the code points from 256 on.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class ByteTokenizer:
    """A tokenizer as arrays, which travel to the executors with the task."""

    splitter: WordSplitter
    merges: Merges
    added_ids: tuple[int, ...]
    token_bytes: pa.Array

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteTokenizer":
        """Read a tokenizer's JSON file. Its truncation, padding and post-processing are not used."""
        description = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(description)
        hidden = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_of = {256 + number: value for number, value in enumerate(hidden)}

        def raw(token: str) -> bytes:
            return token.translate(byte_of).encode("latin-1")

        added = {token["content"]: token["id"] for token in description["added_tokens"]}
        ids = {
            raw(token): number
            for token, number in description["model"]["vocab"].items()
        }
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in description["model"]["merges"]
        )
        by_id = {number: token for token, number in ids.items()} | {
            n: token.encode() for token, n in added.items()
        }
        return cls(
            WordSplitter(character_kinds(), tuple(token.encode() for token in added)),
            Merges(ids, [(raw(left), raw(right)) for left, right in pairs]),
            tuple(added.values()),
            pa.array(
                [by_id.get(number, b"") for number in range(max(by_id) + 2)],
                pa.large_binary(),
            ),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """The list of token ids of each text."""
        data, offsets = flat_bytes(texts)
        slices = text_slices(texts, STEP_BYTES)
        starts = np.concatenate(
            [self.splitter.starts(texts[rows]) + offsets[rows.start] for rows in slices]
        )
        words = binary_array(data, np.append(starts, len(data))).dictionary_encode()
        distinct = words.dictionary
        count = len(words.dictionary)
        encodings = [
            self._encode_words(distinct[rows])
            for rows in text_slices(distinct, STEP_BYTES, count)
        ]
        encodings.append(
            pa.array([[token] for token in self.added_ids], pa.list_(pa.int32()))
        )
        added = pc.index_in(
            distinct, pa.array(self.splitter.added_tokens, pa.large_binary())
        )
        entries = pc.coalesce(pc.add(added, count), np.arange(count))
        per_word = pa.concat_arrays(encodings).take(entries.take(words.indices))
        return list_array(
            per_word.offsets.to_numpy()[np.searchsorted(starts, offsets)],
            per_word.values,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of token ids."""
        unknown = len(self.token_bytes) - 1
        flat = ids.flatten().fill_null(unknown).to_numpy()
        data, offsets = flat_bytes(
            self.token_bytes.take(
                np.where((flat < 0) | (flat > unknown), unknown, flat)
            )
        )
        texts = binary_array(
            data,
            offsets[
                sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        owners, tokens = self.merges.encode(*flat_bytes(words))
        return list_array(
            sizes_to_offsets(np.bincount(owners)), tokens.astype(np.int32)
        )


def encode_texts(
    frame: DataFrame,
    tokenizer: ByteTokenizer,
    source: str = "text",
    target: str = "ids",
) -> DataFrame:
    """Add the token ids of each text, as the tokenizers library gives them without adding special tokens.

    A special token's string inside a text becomes that token. Null and empty texts have no ids, invalid UTF-8 counts
    as U+FFFD, and texts and words of any length are encoded whole. Rows are independent, so ids may be null or
    repeated. Other columns are kept, unless one is named like ``target``.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, 2 * BATCH_BYTES, len(texts))
        ids = pa.concat_arrays([tokenizer.encode(texts[rows]) for rows in slices])
        pa.default_memory_pool().release_unused()
        return ids

    limit_python_batches(frame.sparkSession)
    # Declared this way, the function runs once however often the caller uses its result.
    return frame.withColumn(
        target, encode.asNondeterministic()(make_valid_utf8(source))
    )


def decode_ids(
    frame: DataFrame,
    tokenizer: ByteTokenizer,
    source: str = "ids",
    target: str = "text",
) -> DataFrame:
    """Add the text of each list of token ids, special tokens included.

    Null and unknown ids are skipped, a null list gives an empty text, and bytes that are no valid UTF-8 become U+FFFD.
    Other columns are kept, unless one is named like ``target``.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    limit_python_batches(frame.sparkSession)
    return frame.withColumn(target, decode(source))


def _require_plain_byte_level(description: dict) -> None:
    model = description["model"]
    splitting = description["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model["type"] != "BPE" or splitting.get("type") != "ByteLevel",
        description["normalizer"]
        or splitting.get("add_prefix_space")
        or not splitting.get("use_regex", True),
        any(model.get(option) for option in options),
        any(
            token[option]
            for token in description["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "Only byte-level BPE with the standard split pattern and no normalizer is supported."
        )
