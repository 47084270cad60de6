"""Pre-tokenisation: split text into the words that a byte-level BPE tokenizer encodes independently.

This is a vectorised implementation of the tokenizer's split pattern, applied to a whole block of text:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

import sys

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}

# Suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def build_character_classes() -> np.ndarray:
    """Classify every code point with the tokenizers library, as other regex engines use different Unicode versions."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for plane in range(0, len(classes), 1 << 16):
        characters = (
            np.arange(plane, plane + (1 << 16), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "replace")
        )
        for char_class, pattern in _CLASS_PATTERNS.items():
            for _, (start, end) in Split(
                Regex(pattern), "removed", invert=True
            ).pre_tokenize_str(characters):
                classes[plane + start : plane + end] = char_class
    return classes


def mark_word_starts(
    data: np.ndarray, boundaries: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a byte mask of word starts in valid UTF-8, plus the end position. Words never cross ``boundaries``."""
    is_lead_byte = np.append(data & 0xC0 != 0x80, True)
    mask = np.zeros(len(is_lead_byte), bool)
    mask[boundaries] = mask[[0, -1]] = True
    is_boundary = mask[is_lead_byte]
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_classes = class_table[code_points]
    is_space = char_classes == _SPACE

    is_start = is_boundary.copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split the last whitespace character before a word from its run; a plain space then prefixes that word.
    is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, 1):
            positions = positions[
                (code_points[positions + offset] == ord(letter))
                & ~is_boundary[positions + offset]
            ]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    mask[is_lead_byte] = is_start
    return mask
