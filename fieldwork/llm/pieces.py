"""Splitting of texts into the pieces that byte-level BPE encodes one by one."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

from fieldwork.llm.spans import code_points, mixed, ragged, span_hashes

# The split pattern that byte-level BPE vocabularies of this family are defined with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """For every code point: letter, number, white space or other."""
    classes = np.zeros(0x110000, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        # The tokenizer library's own Unicode tables: it returns the bytes of what matches.
        matches = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(matches.encode_ordinary(everything)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    classes[WHITE_SPACE] = SPACE
    return classes


def piece_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the matches of ``PATTERN`` begin in texts whose code points follow one another.

    ``offsets`` are the texts' bounds. The pattern's matches cover every text, so the
    starts give the ends too. They are found for all texts at once from the places where
    the class of characters changes:

    * the last white space before a word goes with the word if it is a blank, and stands
      alone otherwise; white space before that is one piece;
    * an apostrophe that begins a piece takes a following s, t, m, d, re, ve or ll along.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kind = character_classes()[codes]
    starts = np.ones(n + 3, bool)
    starts[1:n] = kind[1:] != kind[:-1]
    text_start = np.zeros(n + 3, bool)
    text_start[offsets] = True
    starts |= text_start
    words = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~text_start[1:n]) + 1
    starts[words - 1] = True
    starts[words[codes[words - 1] == 0x20]] = False

    quotes = np.flatnonzero((codes == ord("'")) & starts[:n])
    if len(quotes):
        padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
        first = np.where(text_start[quotes + 1], 0, padded[quotes + 1])
        second = np.where((first == 0) | text_start[quotes + 2], 0, padded[quotes + 2])
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = (np.isin(first, [ord("r"), ord("v")]) & (second == ord("e"))) | ((first == ord("l")) & (second == ord("l")))
        starts[quotes[one | two] + 1] = False
        starts[quotes[one] + 2] = True
        starts[quotes[two] + 3] = True
    return np.flatnonzero(starts[:n])


def piece_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece's characters."""
    return span_hashes(mixed(codes.astype(np.uint64) + np.uint64(1)), starts, ends)


class PieceIds:
    """Token ids of texts, from the ids of their distinct pieces.

    Texts repeat few pieces often, so every piece is encoded when it is first met and
    looked up by its hash afterwards. ``encode`` turns a list of pieces into one array of
    ids and the number of ids of each piece. Beyond ``limit`` pieces the store starts anew,
    which bounds memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 2_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids, lengths = self.encode(pieces)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and each text's bounds in them."""
        joined, codes, offsets = code_points(texts)
        starts = piece_starts(codes, offsets)
        ends = np.append(starts[1:], len(codes))
        distinct, first, which = np.unique(piece_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self._clear()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            at = first[new]
            self._learn(distinct[new], [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        known = np.searchsorted(self.hashes, distinct)
        lengths = self.lengths[known][which]
        ids = ragged(self.ids, self.starts[known][which], lengths)
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return ids, totals[np.searchsorted(starts, offsets)]
