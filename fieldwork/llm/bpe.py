"""Byte-level BPE: texts to token ids and back, by replaying merges over whole vocabularies of pieces."""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldwork.llm.pieces import PieceIds
from fieldwork.llm.spans import add_from_text, ragged

_PAIR = 1 << 32
_OUT, _GONE = -1, -2
# Places of one merge from which on arrays are faster than a loop.
_MANY = 24
# Texts are encoded about so many characters at a time; each batch replays all merges once.
_SLICE_CHARS = 1_500_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to ids from a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}


class MergeReplay:
    """Encodes many pieces together by applying every merge once, in rank order.

    An inverted index holds, for each merge, the positions of the token pairs that it
    joins. Applying a merge visits those positions only and enters the pairs that arise
    with the neighbours under their own merges. Every piece so goes through the same steps
    as if it were encoded alone.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.merges = {
            ranks[token[:cut]] * _PAIR + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.keys = np.array(sorted(self.merges), np.int64)
        self.ranks = np.array([self.merges[k] for k in self.keys.tolist()], np.int64)

    def _index(self, tokens: np.ndarray) -> dict[int, list[int]]:
        """Merge rank to the positions of the pairs that it joins, in order."""
        ranks = self._ranks_of(tokens[:-1], tokens[1:])
        places = np.flatnonzero(ranks >= 0)
        ranks = ranks[places]
        order = np.argsort(ranks, kind="stable")
        distinct, first = np.unique(ranks[order], return_index=True)
        return dict(zip(distinct.tolist(), (part.tolist() for part in np.split(places[order], first[1:]))))

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after the other, and the number of ids of each."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        bounds = np.cumsum(sizes + 1) - 1
        array = np.full(int(sizes.sum()) + len(raw), _OUT, np.int64)
        inside = np.ones(len(array), bool)
        inside[bounds] = False
        array[inside] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        if self.merges and len(array) > 1:
            array = self._replay(array)
        alive = np.concatenate([[0], np.cumsum(array >= 0)])
        ends = alive[bounds]
        return array[array >= 0].astype(np.uint32), np.diff(ends, prepend=0)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of the merges that join these tokens, or -1."""
        pairs = np.where((left < 0) | (right < 0), -1, left * _PAIR + right)
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], -1)

    def _replay(self, tokens: np.ndarray) -> np.ndarray:
        after = np.append(np.arange(1, len(tokens)), 0)
        before = np.arange(-1, len(tokens) - 1)
        where = self._index(tokens)
        waiting = list(where)
        heapq.heapify(waiting)

        def enter(ranks: list[int], places: list[int]) -> None:
            for rank, place in zip(ranks, places):
                if rank in where:
                    where[rank].append(place)
                elif rank >= 0:
                    where[rank] = [place]
                    heapq.heappush(waiting, rank)

        views = memoryview(tokens), memoryview(after), memoryview(before)
        while waiting:
            rank = heapq.heappop(waiting)
            places = sorted(where.pop(rank))
            if len(places) < _MANY or not self._merge_many(rank, np.array(places), tokens, after, before, enter):
                self._merge_each(rank, places, *views, enter)
        return tokens

    def _merge_many(self, rank, places, tokens, after, before, enter) -> bool:
        """Apply one merge at all its places at once; False if they have to go one by one."""
        places = places[self._ranks_of(tokens[places], tokens[after[places]]) == rank]
        second = after[places]
        if np.isin(second, places, assume_unique=True).any():
            return False  # overlapping pairs, as in a run of one character
        firsts, seconds, follow = tokens[places], tokens[second], after[second]
        tokens[places], tokens[second] = rank, _GONE
        after[places], before[follow] = follow, places
        lead = before[places]
        left = self._ranks_of(tokens[lead], tokens[places])
        right = self._ranks_of(tokens[places], tokens[follow])
        if ((left >= 0) & (left < rank) | (right >= 0) & (right < rank)).any():
            tokens[places], tokens[second], after[places], before[follow] = firsts, seconds, second, second
            return False
        for ranks, at in ((left, lead), (right, places)):
            found = ranks >= 0
            enter(ranks[found].tolist(), at[found].tolist())
        return True

    def _merge_each(self, rank, places, tokens, after, before, enter) -> None:
        """Apply one merge from left to right, stopping where an earlier merge has become possible."""
        merge_of = self.merges.get
        for done, i in enumerate(places, 1):
            j = after[i]
            if tokens[i] < 0 or merge_of(tokens[i] * _PAIR + tokens[j]) != rank:
                continue  # another merge has changed this pair since it was entered
            k = after[j]
            tokens[i], tokens[j], after[i], before[k] = rank, _GONE, k, i
            lead = before[i]
            left = merge_of(tokens[lead] * _PAIR + rank, -1) if lead >= 0 and tokens[lead] >= 0 else -1
            right = merge_of(rank * _PAIR + tokens[k], -1) if tokens[k] >= 0 else -1
            if left >= 0 or right >= 0:
                enter((left, right), (lead, i))
                if 0 <= left < rank or 0 <= right < rank:
                    rest = places[done:]
                    enter([rank] * len(rest), rest)
                    return


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> PieceIds:
    """One encoder for each Python worker, so its tasks share the pieces met so far."""
    return PieceIds(MergeReplay(parse_ranks(content)))


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ranks = parse_ranks(content)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def binary_rows(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of byte strings: ``data`` cut at ``bounds`` (in items of ``data``)."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``: the token ids of each whole text, as little-endian unsigned 32-bit integers.

    ``rank_file`` is read on the driver and sent to the tasks. No special tokens are
    recognised; their strings are ordinary text. Null and empty texts have no ids. Rows
    are independent: repeated rows give repeated results. A column named ``ids`` is replaced.
    """
    content = Path(rank_file).read_bytes()

    def make():
        encode = _encoder(content)

        def derive(texts: list[str]) -> list[pa.Array]:
            ids, bounds = encode(texts)
            return [binary_rows(ids.astype("<u4"), bounds)]

        return derive

    return add_from_text(docs, text, "ids binary", make, keep, limit=_SLICE_CHARS)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``: the UTF-8 bytes that the token ids in column ``ids`` stand for.

    Null ids give no bytes. An id outside the vocabulary fails the job. A column named
    ``decoded`` is replaced.
    """
    content = Path(rank_file).read_bytes()
    kept = encoded.drop("decoded")
    schema = kept.select("*", kept["ids"].alias("decoded")).schema
    at = [n.lower() for n in kept.columns].index("ids")

    def run(batches):
        data, starts, lengths = _token_bytes(content)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows = [np.frombuffer(x or b"", "<u4") for x in part.column(at).to_pylist()]
                ids = np.concatenate(rows)
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])
                bounds = ends[np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([*part.columns, binary_rows(ragged(data, starts[ids], lengths[ids]), bounds)], names=schema.names)

    return kept.mapInArrow(run, schema)
