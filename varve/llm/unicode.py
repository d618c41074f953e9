"""Code point lookup tables for character class, script and lowercase mapping, built once and sent to the tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np

from varve.llm.texts import CODE_POINTS

SPACE, LETTER, NUMBER, OTHER = range(4)

# Unicode's White_Space property.
_WHITE_SPACE = "0009-000D 0020 0085 00A0 1680 2000-200A 2028-2029 202F 205F 3000"

# Letters and numbers added in Unicode 16.0. The tokenizer libraries support them, but Python 3.13 does not.
_NEW_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0
"""
_NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"

# Unicode blocks of widely used scripts. All other letters share a single fallback script.
_SCRIPT_RANGES = {
    "Latin": "0041-036F 1D00-1EFF 2C60-2C7F A720-A7FF FB00-FB06 FF21-FF5A",
    "Greek": "0370-03FF 1F00-1FFF",
    "Cyrillic": "0400-052F 1C80-1C8F 2DE0-2DFF A640-A69F",
    "Armenian": "0530-058F",
    "Hebrew": "0590-05FF FB1D-FB4F",
    "Arabic": "0600-06FF 0750-077F 0870-08FF FB50-FDFF FE70-FEFF",
    "Thaana": "0780-07BF",
    "Devanagari": "0900-097F A8E0-A8FF",
    "Bengali": "0980-09FF",
    "Gurmukhi": "0A00-0A7F",
    "Gujarati": "0A80-0AFF",
    "Oriya": "0B00-0B7F",
    "Tamil": "0B80-0BFF",
    "Telugu": "0C00-0C7F",
    "Kannada": "0C80-0CFF",
    "Malayalam": "0D00-0D7F",
    "Sinhala": "0D80-0DFF",
    "Thai": "0E00-0E7F",
    "Lao": "0E80-0EFF",
    "Tibetan": "0F00-0FFF",
    "Myanmar": "1000-109F",
    "Georgian": "10A0-10FF 1C90-1CBF",
    "Hangul": "1100-11FF 3130-318F AC00-D7FF",
    "Ethiopic": "1200-139F",
    "Khmer": "1780-17FF",
    "Kana": "3040-30FF 31F0-31FF FF66-FF9F",
    "Han": "3005-3007 3400-4DBF 4E00-9FFF F900-FAFF 20000-323AF",
}
NUM_SCRIPTS = len(_SCRIPT_RANGES) + 2


class _LazyTable:
    """Lazily built, cached table. Unlike ``functools.cache``, it can be pickled for workers that lack this package."""

    def __init__(self, build: Callable[[], np.ndarray]) -> None:
        self._build, self._table = build, None

    def __call__(self) -> np.ndarray:
        if self._table is None:
            self._table = self._build()
        return self._table

    def __reduce__(self) -> tuple:
        return _LazyTable, (self._build,)


@_LazyTable
def character_classes() -> np.ndarray:
    """Return the class of each code point: ``SPACE``, ``LETTER``, ``NUMBER`` or ``OTHER``."""
    classes = np.full(CODE_POINTS, OTHER, np.uint8)
    classes[_category_mask("L") | _range_mask(_NEW_LETTERS)] = LETTER
    classes[_category_mask("N") | _range_mask(_NEW_NUMBERS)] = NUMBER
    classes[_range_mask(_WHITE_SPACE)] = SPACE
    return classes


@_LazyTable
def word_classes() -> np.ndarray:
    """Return character classes with combining marks as letters, so accents and vowel signs do not split words."""
    return np.where(_category_mask("M"), np.uint8(LETTER), character_classes())


@_LazyTable
def scripts() -> np.ndarray:
    """Return the script id of each code point: 1 to ``NUM_SCRIPTS - 1`` for letters and marks, otherwise 0."""
    script_ids = np.full(CODE_POINTS, NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(_SCRIPT_RANGES.values(), start=1):
        script_ids[_range_mask(ranges)] = script_id
    return script_ids * (word_classes() == LETTER)


@_LazyTable
def lower_case() -> np.ndarray:
    """Return the lowercase mapping of each code point."""
    return np.array(
        [ord(chr(code).lower()[0]) for code in range(CODE_POINTS)], np.uint32
    )


def _category_mask(major_category: str) -> np.ndarray:
    return _major_categories() == ord(major_category)


@_LazyTable
def _major_categories() -> np.ndarray:
    return np.frombuffer(
        "".join(map(unicodedata.category, map(chr, range(CODE_POINTS)))).encode(),
        np.uint8,
    )[::2]


def _range_mask(ranges: str) -> np.ndarray:
    mask = np.zeros(CODE_POINTS, bool)
    for first, _, last in (hex_range.partition("-") for hex_range in ranges.split()):
        mask[int(first, 16) : int(last or first, 16) + 1] = True
    return mask
