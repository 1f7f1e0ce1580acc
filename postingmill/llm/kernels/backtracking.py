"""Left-to-right byte-pair encoding (BPE) that backtracks instead of merging over the whole text.

A piece sequence matches standard BPE output if and only if every adjacent pair, re-encoded from
its characters, yields the same two pieces. The encoder therefore tries the longest piece at each
position first, checks its compatibility with the previous piece, and backtracks if no piece is
compatible (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

PAIR_CACHE_SIZE = 1 << 17
_MISSING_PIECE_SCORE = float("-inf")


class Segmenter:
    """Splits text into BPE vocabulary pieces, where higher scores have higher merge priority."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._shorter = {
            piece: self._longest_prefix(piece) for piece in scores if len(piece) > 1
        }
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self._shorter:
            self._matcher.add_word(piece)
        self._matcher.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)

    def segment(self, text: str) -> list[str]:
        """Split a text into pieces. Each out-of-vocabulary character becomes its own piece.

        Positions with no valid continuation are recorded in a bitset and never revisited, which
        keeps the running time linear in the text length.
        """
        longest_match = [1] * (len(text) + 1)
        for last_idx, length in self._matcher.iter(text):
            longest_match[last_idx - length + 1] = length

        failed_positions = bytearray(len(text) // 8 + 1)
        is_compatible = self._compatible
        pieces = [""]
        start = 0
        piece = text[: longest_match[0]]
        while piece:
            end = start + len(piece)
            if not failed_positions[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                start = end
                piece = text[end : end + longest_match[end]]
            elif len(piece) > 1:
                piece = self._shorter[piece]
            else:
                failed_positions[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)
        return pieces[1:]

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._scores), piece[0])

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check if BPE reproduces two adjacent pieces; ``left`` is empty at the start of a text."""
        parts = list(left + right)
        while scores := [
            self._scores.get(a + b, _MISSING_PIECE_SCORE) for a, b in pairwise(parts)
        ]:
            if (best_score := max(scores)) == _MISSING_PIECE_SCORE:
                break
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == ([left, right] if left else [right])
