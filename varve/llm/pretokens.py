r"""Pre-tokenization for byte-level BPE, implemented without a regular expression.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. When
characters are classified with a two-character lookahead, the pattern reduces to an eight-state automaton. Each
character maps to a transition function, and since composition is associative, a parallel prefix scan gives the state
at every position.
"""

from __future__ import annotations

import numpy as np

from varve.llm.texts import Characters, Texts
from varve.llm.unicode import LETTER, NUMBER, OTHER, SPACE, character_classes

# The four Unicode classes also serve as the states within a run of such characters. The additional classes are a space
# before a word, any other whitespace before a word, and an apostrophe that starts a one- or two-letter contraction.
_BLANK, _CLOSED, _ONE_MORE, _TWO_MORE = range(4, 8)
_STATES = _CLASSES = range(8)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, kind: int) -> tuple[int, bool]:
    """Return the next state for a character of class ``kind``, and whether that character starts a new piece."""
    if state in (_ONE_MORE, _TWO_MORE) and kind == LETTER:
        return (_CLOSED if state == _ONE_MORE else _ONE_MORE), False
    if state in (OTHER, _BLANK) and kind in (_ONE_MORE, _TWO_MORE):
        return OTHER, False
    return kind, not (
        state == _BLANK or (state == kind and kind in (SPACE, LETTER, NUMBER, OTHER))
    )


class PreTokenizer:
    """Splits texts into pieces using indexed transition functions and a precomputed composition table."""

    def __init__(self) -> None:
        self._classes = character_classes()
        self._begins = np.array(
            [[_transition(state, kind)[1] for kind in _CLASSES] for state in _STATES]
        )
        interior = [
            tuple(_transition(state, kind)[0] for state in _STATES) for kind in _CLASSES
        ]
        initial = [(function[_CLOSED],) * len(_STATES) for function in interior]
        functions = list(dict.fromkeys(interior + initial))
        for function in functions:
            compositions = dict.fromkeys(
                _compose_transitions(function, next_fn) for next_fn in interior
            )
            functions += [fn for fn in compositions if fn not in functions]
        self._inside, self._opening = (
            np.array([*map(functions.index, fns)], np.uint8)
            for fns in (interior, initial)
        )
        self._composed = np.array(
            [
                [functions.index(_compose_transitions(a, b)) for b in functions]
                for a in functions
            ],
            np.uint8,
        )
        self._outcome = np.array(
            [function[_CLOSED] for function in functions], np.uint8
        )

    def pieces(self, texts: Texts) -> Texts:
        """Return the same bytes with bounds at every piece boundary. The input must be valid UTF-8."""
        characters = texts.characters()
        text_starts = characters.bounds[:-1][np.diff(characters.bounds) > 0]
        kinds = self._classify(characters)
        functions = self._inside.take(kinds)
        functions[text_starts] = self._opening[kinds[text_starts]]
        states = np.roll(self._outcome.take(self._scan(functions)), 1)
        states[text_starts] = _CLOSED
        is_piece_start = self._begins.take(states * len(_CLASSES) + kinds)
        return Texts(
            texts.data,
            characters.offsets[np.flatnonzero(np.append(is_piece_start, True))],
        )

    def _classify(self, characters: Characters) -> np.ndarray:
        codes = characters.codes
        kinds = self._classes.take(characters.codes)
        has_next = np.ones(len(codes), bool)
        has_next[characters.bounds[characters.bounds > 0] - 1] = False
        before_word = np.flatnonzero(
            (kinds == SPACE) & (np.roll(kinds, -1) != SPACE) & has_next
        )
        kinds[before_word] = np.where(codes[before_word] == ord(" "), _BLANK, _CLOSED)
        apostrophes = np.flatnonzero(codes == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix):
                matches = matches[has_next[matches + offset]]
                matches = matches[codes[matches + offset + 1] == ord(letter)]
            kinds[matches] = _ONE_MORE if len(suffix) == 1 else _TWO_MORE
        return kinds

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan under composition: compose adjacent pairs, recurse, then fill the gaps."""
        if len(functions) < 2:
            return functions
        scanned = functions.copy()
        scanned[1::2] = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        scanned[2::2] = self._compose(scanned[1:-1:2], functions[2::2])
        return scanned

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first.astype(np.intp) * len(self._composed) + second)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
