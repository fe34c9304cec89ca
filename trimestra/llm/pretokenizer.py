r"""Pre-tokenization: split text into the words within which a byte-level tokenizer may merge.

This is a vectorized equivalent of the following pattern, applied to a whole batch of texts:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from trimestra.llm import blocks

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """Return each code point's character class, using the tokenizers library's Unicode version."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    characters = code_points.tobytes().decode("utf-32-le")
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}\p{N}\s"),
        (_NUMBER, r"\p{N}\s"),
        (_SPACE, r"\s"),
    ):
        characters = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            characters
        )
        class_table[_to_code_points(characters)] = char_class
    return class_table


def _find_word_starts(
    code_points: np.ndarray, is_text_start: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a word, given the mask of text starts."""
    char_classes = class_table[code_points]
    is_space = char_classes == _SPACE
    is_word_start = is_text_start.copy()
    is_word_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:]
    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )
    return is_word_start


def pretokenize(
    texts: list[str], class_table: np.ndarray, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into UTF-8 words, and return them with the offsets delimiting each text's words.

    Each of the ``special_tokens`` is kept as one word; the text on either side is split separately.
    """
    special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
    find_special = re.compile("|".join(special_patterns) or "(?!)").finditer
    text_offsets = blocks.sizes_to_offsets(list(map(len, texts)))
    special_spans = [
        np.add(m.span(), offset)
        for text, offset in zip(texts, text_offsets)
        for m in find_special(text)
    ]

    # Append a sentinel character to mark the end of the last word.
    joined = "".join([*texts, "\0"])
    is_text_start = np.zeros(len(joined), bool)
    is_text_start[np.concatenate([text_offsets, *special_spans])] = True
    is_word_start = _find_word_starts(
        _to_code_points(joined), is_text_start, class_table
    )
    for start, stop in special_spans:
        is_word_start[start + 1 : stop] = False

    data = np.frombuffer(joined.encode(), np.uint8)
    is_word_start_byte = np.zeros(len(data), bool)
    is_word_start_byte[data & 0xC0 != 0x80] = is_word_start
    words = blocks.to_binary_array(data, np.flatnonzero(is_word_start_byte))
    return words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
