import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from riskloom.llm.bpe import ByteTokenizer, decode_ids, encode_texts
from riskloom.llm.bpe_merges import Merges
from riskloom.llm.queries import TOKENIZER_FILE, corpus_tokenizer
from riskloom.llm.words import flat_bytes
from riskloom.operators.small_tables import local_table
from tests.llm.corpora import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"'stremvld aZ9.\n\t\xa0\x1c\x85é中٣😀\x00",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "ing",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer() -> ByteTokenizer:
    return corpus_tokenizer()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def assert_matches_reference_tokenizer(tokenizer, reference, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_for_arbitrary_batches(tokenizer, library, texts):
    assert_matches_reference_tokenizer(tokenizer, library, texts)


def test_encoding_matches_reference_for_unicode_and_long_words(tokenizer, library):
    rng = random.Random(0)
    characters = [
        chr(codepoint)
        for codepoint in range(0, sys.maxunicode, 37)
        if not 0xD800 <= codepoint < 0xE000
    ]
    long_words = [
        "a" * 30_001,
        "=" * 999,
        " " * 500,
        "".join(rng.choices("etaoinsh", k=50_000)),
    ]
    unicode_texts = [f"a{character}'s 1{character} " for character in characters]
    assert_matches_reference_tokenizer(tokenizer, library, unicode_texts + long_words)


def test_pair_is_compatible_iff_exact_merge_reproduces_it(tokenizer):
    rng = np.random.default_rng(0)
    left, right = np.hstack(
        [rng.integers(3000, size=(2, 20_000)), np.tile(np.arange(50_256), (2, 1))]
    )
    token_bytes = tokenizer.token_bytes.to_pylist()
    data, offsets = flat_bytes(
        pa.array(
            [
                token_bytes[first] + token_bytes[second]
                for first, second in zip(left, right)
            ]
        )
    )
    merged = [[] for _ in left]
    for pair_index, token in zip(
        *tokenizer.merges.merge_exactly(data, offsets, np.arange(len(left)))
    ):
        merged[pair_index].append(token)
    expected = [
        tokens == [first, second] for tokens, first, second in zip(merged, left, right)
    ]
    assert tokenizer.merges.compatible(left, right).tolist() == expected
    assert 1000 < sum(expected) < len(expected) - 1000


def test_falls_back_to_exact_merge_only_when_verification_fails(monkeypatch):
    vocab = {bytes([value]): value for value in range(256)} | {b"bc": 256, b"ab": 257}
    merges = Merges(vocab, [(b"b", b"c"), (b"a", b"b")])
    fallbacks = []
    original_merge = merges.merge_exactly
    monkeypatch.setattr(
        merges,
        "merge_exactly",
        lambda *args: fallbacks.extend(args[2]) or original_merge(*args),
    )
    _, tokens = merges.encode(*flat_bytes(pa.array(["abd", "abc", "bc"])))
    assert tokens.tolist() == [257, ord("d"), ord("a"), 256, 256] and fallbacks == [1]


def test_decoding_matches_reference_for_invalid_sequences(tokenizer, library):
    sequences = np.random.default_rng(0).integers(300, size=(3000, 5)).tolist() + [
        [50_256, 60_000, 11],
        [],
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert (
        tokenizer.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist()
        == expected
    )


def test_encode_and_decode_handle_edge_cases(spark, tokenizer):
    texts = [None, "", "twice", "twice", random_text(300_000, 1)]
    edge_case_df = with_conflicting_columns(
        documents(spark, texts, [1, None, 3, 3, 4]), "ids"
    )
    rows = decode_ids(
        encode_texts(edge_case_df, tokenizer), tokenizer, target="decoded"
    ).collect()
    assert len(rows) == 5 and preserves_conflicting_columns(rows)
    assert all(
        row.decoded == (row.text or "") and bool(row.ids) == bool(row.text)
        for row in rows
    )
    assert encode_texts(edge_case_df.limit(0), tokenizer).count() == 0

    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF")).cast("string").alias("text")
    )
    assert (
        decode_ids(encode_texts(invalid_utf8_df, tokenizer), tokenizer).first().text
        == "a�"
    )
    invalid_ids_df = local_table(spark, [(None,), ([64, None, -1],)], "ids array<int>")
    assert [row.text for row in decode_ids(invalid_ids_df, tokenizer).collect()] == [
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
