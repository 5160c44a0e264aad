"""Lossless coding of token ids by context mixing and range coding.

Three predictions of the next id are mixed: the id that last followed the two
ids before (order 2), the one that last followed the id before (order 1), and
how frequent each id is in the batch (order 0).  The first two each name one id;
how far they are trusted depends on how often they were right lately, so the
mixture adapts while coding.  An id takes one step of the range coder if one of
them names it, and two otherwise.

A batch is cut into blocks that start from a fresh state and have a checksum
each, so every block can be read on its own.  All blocks of a batch are coded
side by side, one array operation per id for all of them.  Arithmetic is on
whole numbers only, so every machine decodes what any other has written.

Layout of a batch, little-endian: magic ``IDS2``, number of ids, ids per
block, length of the compressed frequency levels (uint32 each), the levels
(zlib, uint8 per id up to the largest), then per block the length of its bytes
and the crc32 of its ids (uint32 each), then the blocks' bytes one after another.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable

import numpy as np

MAGIC = b"IDS2"
BLOCK_IDS = 512
# Blocks coded side by side, which bounds the memory of their tables.
_LANES = 8192

_HEADER = struct.Struct("<4sIII")
# Every block remembers what followed up to this many contexts of each order.
_SLOT_BITS = 9
# Shares of the mixture are in 1/4096; a prediction's share moves between these bounds.
_SHARE_BITS = 12
_LEAST_SHARE, _GREATEST_SHARE = 16, 3840
# First shares of a prediction that was never made, and of one that was right 0, 1 and 2 or more times.
_FIRST_SHARES = (_LEAST_SHARE, 400, 2000, 3000)

_WORD = np.uint64(32)
_WORD_SIZE = np.uint64(1 << 32)
_LOW_WORD = np.uint64((1 << 32) - 1)

# Frequencies are stored as levels: 1 for each of these values, eight to a doubling.
_MAX_TOTAL = 1 << 20
_FREQUENCIES = np.unique([((8 + m) << e) >> 3 for e in range(21) for m in range(8)])


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """The level of every id's frequency; 0 for ids that do not occur."""
    scaled = counts * _MAX_TOTAL // max(_MAX_TOTAL, int(counts.sum()))
    levels = np.searchsorted(_FREQUENCIES, np.maximum(scaled, 1), side="right")
    return np.where(counts > 0, levels, 0).astype(np.uint8)


class Frequencies:
    """Order 0: every id's stretch of a line whose length is ``total``."""

    def __init__(self, levels: np.ndarray):
        self.widths = np.append(0, _FREQUENCIES)[levels].astype(np.uint64)
        self.starts = np.cumsum(self.widths) - self.widths
        self.total = self.widths.sum()
        self.id_at = np.repeat(np.arange(len(levels), dtype=np.int32), self.widths.astype(np.int64))


class _Followers:
    """Orders 1 and 2: which id last followed a context, and how far to trust that."""

    def __init__(self, lanes: int):
        lane = np.arange(2)[:, None] * lanes + np.arange(lanes)
        # An entry is 4 * (id + 1) + how often it was right, up to 3; 0 where nothing is known.
        self.entries = np.zeros(2 * lanes << _SLOT_BITS, np.int32)
        self.entry_base = lane << _SLOT_BITS
        self.shares = np.tile(np.array(_FIRST_SHARES, np.int32), 2 * lanes)
        self.share_base = lane * len(_FIRST_SHARES)
        self.contexts = np.zeros((2, lanes), np.uint32)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the first n blocks, the id (plus 1) named by each order, where the part of order 2 ends and where both end."""
        self.place = self.entry_base[:, :n] + (self.contexts[:, :n] >> np.uint32(32 - _SLOT_BITS))
        self.entry = self.entries.take(self.place)
        self.share_place = self.share_base[:, :n] + (self.entry & 3)
        self.share = self.shares.take(self.share_place)
        self.named = self.entry >> 2
        second = self.share[1]
        first = self.share[0] * ((1 << _SHARE_BITS) - second) >> _SHARE_BITS
        # Where both name the same id, their shares add up.
        return self.named, second + first * (self.named[0] == self.named[1]), second + first

    def learn(self, followed: np.ndarray) -> None:
        right = self.named == followed
        aim = right * np.int32(_GREATEST_SHARE - _LEAST_SHARE) + np.int32(_LEAST_SHARE)
        self.shares[self.share_place] = self.share + ((aim - self.share) >> 4)
        # An entry that was right keeps its id and counts up to 3; any other starts anew with 1.
        self.entries[self.place] = (followed << 2) + np.minimum((self.entry & 3) * right + 1, 3)
        n, one = len(followed), followed.astype(np.uint32) * np.uint32(0x9E3779B1)
        # The id before this one is still in the context of order 1.
        self.contexts[1, :n] = (one ^ (self.contexts[0, :n] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
        self.contexts[0, :n] = one


def _code(sizes: np.ndarray, order0: Frequencies, ids: np.ndarray, data: np.ndarray, writing: bool) -> np.ndarray:
    """Code blocks side by side, one id of each at a time, and return how many words each took.

    Row by row, ``ids`` is turned into ``data`` or the other way round.  Only
    the last block may be shorter than the others.

    A block's bytes are a number in [low, low + span).  Each step narrows that
    range to the part that belongs to the id.  A span below 2**32 is cut where
    the upper word would change, and that word is moved out.
    """
    lanes = len(sizes)
    followers, at = _Followers(lanes), np.zeros(lanes, np.int64)
    lows, spans = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    if not writing:
        values = data[:, 0].astype(np.uint64) << _WORD | data[:, 1]
        at += 2
    for step in range(int(sizes[0])):
        n = lanes if step < sizes[-1] else lanes - 1
        low, span = lows[:n], spans[:n]
        named, second, both = followers.predict(n)
        unit = span >> np.uint64(_SHARE_BITS)
        if writing:
            symbol = ids[:n, step] + 1
            by_second = symbol == named[1]
            by_neither = (symbol != named[0]) & ~by_second
        else:
            part = np.minimum((values[:n] - low) // unit, (1 << _SHARE_BITS) - 1).astype(np.int32)
            by_second = part < second
            by_neither = part >= both
            symbol = named[0] + (named[1] - named[0]) * by_second
        # The parts of order 2, order 1 and order 0 follow each other.
        start = second * ~by_second + (both - second) * by_neither
        end = both + (second - both) * by_second + ((1 << _SHARE_BITS) - both) * by_neither
        low += unit * start.astype(np.uint64)
        np.multiply(unit, (end - start).astype(np.uint64), out=span)

        rest = np.flatnonzero(by_neither)
        unit = span[rest] // order0.total
        if not writing:
            place = np.minimum((values[rest] - low[rest]) // unit, order0.total - np.uint64(1))
            symbol[rest] = order0.id_at[place.astype(np.int64)] + 1
        found = symbol[rest] - 1
        low[rest] += unit * order0.starts[found]
        span[rest] = unit * order0.widths[found]

        small = np.flatnonzero(span < _WORD_SIZE)
        bottom = low[small]
        span[small] = np.minimum(span[small], _WORD_SIZE - (bottom & _LOW_WORD)) << _WORD
        low[small] = bottom << _WORD
        if writing:
            data[small, at[small]] = bottom >> _WORD
        else:
            values[small] = values[small] << _WORD | data[small, at[small]]
            ids[:n, step] = symbol - 1
        at[small] += 1
        followers.learn(symbol)
    if writing:
        # One more word is enough to name a number in the range; what follows counts as 0.
        data[np.arange(lanes), at] = (lows + _LOW_WORD) >> _WORD
        at += 1
    return at


def _encode_blocks(ids: np.ndarray, sizes: np.ndarray, order0: Frequencies) -> list[bytes]:
    rows = np.zeros((len(sizes), int(sizes[0])), np.int32)
    rows.ravel()[:len(ids)] = ids
    # No step moves out more than one word.
    data = np.zeros((len(sizes), int(sizes[0]) + 1), "<u4")
    ends = _code(sizes, order0, rows, data, writing=True)
    return [row[:end].tobytes() for row, end in zip(data, ends)]


def _decode_blocks(contents: list[bytes], sizes: np.ndarray, order0: Frequencies) -> list[np.ndarray]:
    data = np.zeros((len(contents), int(sizes[0]) + 3), "<u4")
    for row, content in zip(data, contents):
        row[:len(content) // 4] = np.frombuffer(content, "<u4")
    ids = np.zeros((len(contents), int(sizes[0])), np.int32)
    _code(sizes, order0, ids, data, writing=False)
    return [row[:size] for row, size in zip(ids, sizes)]


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Code a batch of ids from 0 to 2**20 - 1; an empty batch is a header alone."""
    ids = np.asarray(ids, np.int64)
    if not len(ids):
        return _HEADER.pack(MAGIC, 0, block_ids, 0)
    levels = frequency_levels(np.bincount(ids))
    order0, table = Frequencies(levels), zlib.compress(levels.tobytes())
    starts = np.arange(0, len(ids), block_ids)
    sizes = np.minimum(block_ids, len(ids) - starts)
    coded = [c for i in range(0, len(starts), _LANES)
             for c in _encode_blocks(ids[starts[i]:starts[i] + _LANES * block_ids], sizes[i:i + _LANES], order0)]
    plain = ids.astype("<u4")
    index = np.array([(len(c), zlib.crc32(plain[s:s + block_ids].tobytes())) for c, s in zip(coded, starts)], "<u4")
    return b"".join([_HEADER.pack(MAGIC, len(ids), block_ids, len(table)), table, index.tobytes(), *coded])


def decode(content: bytes, wanted: Iterable[int] | None = None) -> np.ndarray:
    """The ids of a batch, or of some of its blocks only; damaged blocks raise ValueError."""
    magic, count, block_ids, table = _HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a batch of token ids")
    if not count:
        return np.empty(0, np.int64)
    at = _HEADER.size
    order0 = Frequencies(np.frombuffer(zlib.decompress(content[at:at + table]), np.uint8))
    blocks = -(-count // block_ids)
    index = np.frombuffer(content, "<u4", 2 * blocks, at + table).reshape(blocks, 2).astype(np.int64)
    ends = at + table + index.nbytes // 2 + np.cumsum(index[:, 0])
    chosen = np.arange(blocks) if wanted is None else np.array(sorted(wanted), np.int64)
    sizes = np.minimum(block_ids, count - chosen * block_ids)
    found = []
    for i in range(0, len(chosen), _LANES):
        part = chosen[i:i + _LANES]
        found += _decode_blocks([content[ends[b] - index[b, 0]:ends[b]] for b in part], sizes[i:i + _LANES], order0)
    for block, ids in zip(chosen, found):
        if zlib.crc32(ids.astype("<u4").tobytes()) != index[block, 1]:
            raise ValueError(f"block {block} is damaged")
    return np.concatenate(found)
