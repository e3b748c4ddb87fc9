"""Greedy string tiling of a pair of word sequences, with running Karp-Rabin matching."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

# The rolling hash is computed modulo a Mersenne prime.
_MODULUS = 2**61 - 1
_BASE = 1_000_003


class _MarkedSequence:
    """A word sequence with prefix hashes and a mask marking the words already covered by a tile."""

    def __init__(self, words: Sequence[int]):
        self.words = words
        self.marks = bytearray(len(words))
        self._prefixes = [0]
        for word in words:
            self._prefixes.append((self._prefixes[-1] * _BASE + word) % _MODULUS)

    def is_free(self, start: int, length: int) -> bool:
        return self.marks.find(1, start, start + length) < 0

    def mark(self, start: int, length: int) -> None:
        self.marks[start : start + length] = b"\x01" * length

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start offset and hash of every window of ``length`` unmarked words."""
        base_power = pow(_BASE, length, _MODULUS)
        prefixes = self._prefixes
        run_start = 0
        for run_length in map(len, self.marks.split(b"\x01")):
            for start in range(run_start, run_start + run_length - length + 1):
                yield start, (
                    prefixes[start + length] - prefixes[start] * base_power
                ) % _MODULUS
            run_start += run_length + 1


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (pattern start, text start, length), longest first and then by position.

    Each pass binary-searches for the longest length at which unmarked windows still share a hash,
    then marks the non-overlapping matches of that length.
    """
    sequences = (_MarkedSequence(pattern), _MarkedSequence(text))
    tiles = []
    length = min(len(pattern), len(text))
    while (length := _longest_match(*sequences, min_match, length)) >= min_match:
        tiles += _mark_matches(*sequences, length)
        length -= 1
    return tiles


def _longest_match(
    pattern: _MarkedSequence, text: _MarkedSequence, min_length: int, max_length: int
) -> int:
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        pattern_hashes = {digest for _, digest in pattern.windows(length)}
        if pattern_hashes and any(
            digest in pattern_hashes for _, digest in text.windows(length)
        ):
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length


def _mark_matches(
    pattern: _MarkedSequence, text: _MarkedSequence, length: int
) -> Iterator[tuple[int, int, int]]:
    starts_by_hash = defaultdict(list)
    for start, digest in text.windows(length):
        starts_by_hash[digest].append(start)
    for start, digest in list(pattern.windows(length)):
        for text_start in (
            starts_by_hash[digest] if pattern.is_free(start, length) else ()
        ):
            words = pattern.words[start : start + length]
            if (
                text.is_free(text_start, length)
                and text.words[text_start : text_start + length] == words
            ):
                pattern.mark(start, length)
                text.mark(text_start, length)
                yield start, text_start, length
                break
