r"""Vectorized pre-tokenization that splits a batch of texts into words for a byte-level tokenizer.

The words are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Whether a
match starts at a character depends only on a few adjacent characters, so starts are found by comparing shifted arrays.
"""

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from riskloom.llm.words import flat_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
CODE_POINTS_PER_BATCH = 8192
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def character_kinds() -> np.ndarray:
    """Return the character class of each code point, using the tokenizers library's own Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    kinds = np.full(len(code_points), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        matcher = Split(Regex(pattern), "removed", invert=True)
        for offset in range(0, len(all_chars), CODE_POINTS_PER_BATCH):
            for _, (start, end) in matcher.pre_tokenize_str(
                all_chars[offset : offset + CODE_POINTS_PER_BATCH]
            ):
                kinds[offset + start : offset + end] = kind
    return kinds


@dataclass(frozen=True)
class WordSplitter:
    """Finds word starts in valid UTF-8. Each of the ``added_tokens`` is one word and splits the surrounding text."""

    kinds: np.ndarray
    added_tokens: tuple[bytes, ...]

    def starts(self, texts: pa.Array) -> np.ndarray:
        """Return the byte offset of each word in the concatenated texts."""
        data, offsets = flat_bytes(texts)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(
            (data.tobytes().decode() + "\0\0").encode("utf-32-le"), "<u4"
        )
        kinds = self.kinds[code_points]
        added_spans = np.searchsorted(char_offsets, self._added_spans(texts, offsets))
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[np.searchsorted(char_offsets, offsets)] = is_boundary[
            added_spans
        ] = True

        is_start = is_boundary.copy()
        is_start[1:] |= kinds[1:] != kinds[:-1]
        last_space_idx = np.flatnonzero(
            (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~is_boundary[1:]
        )
        is_start[last_space_idx] = True
        is_start[last_space_idx[code_points[last_space_idx] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == letter)
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return char_offsets[is_start[: len(char_offsets)]]

    def _added_spans(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added_tokens, key=len, reverse=True)))
        )
        has_added_token = np.zeros(len(texts), bool)
        for token in self.added_tokens:
            has_added_token |= (
                pc.match_substring(texts, token)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
        spans = [
            offsets[row] + np.array(match.span())
            for row in np.flatnonzero(has_added_token)
            for match in pattern.finditer(texts[row].as_py().encode())
        ]
        return np.array(spans, np.int64).reshape(-1, 2)
