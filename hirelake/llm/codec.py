"""Range asymmetric numeral system (rANS) for token ids, with one static frequency table.

A block of ids is coded in many interleaved lanes: id i belongs to lane i modulo the number of
lanes, and all lanes take a step at once. Every so many steps the lanes' states are kept, so that
reading can begin there. Blocks are independent of each other.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

U64 = np.uint64
TABLE_BITS = 20
LOW = 1 << 31  # states lie from here to 2**63
LANES = 4096
CHECKPOINT_STEPS = 128


class Frequencies:
    """Shares of 2**20 for ids 0, 1, ..., in proportion to ``counts``; ids with a count get one at least."""

    def __init__(self, counts: np.ndarray):
        size = 1 << TABLE_BITS
        counts = np.asarray(counts, dtype=np.float64)
        share = np.where(counts > 0, np.maximum(1, np.floor(counts * (size / max(counts.sum(), 1)))), 0).astype(np.int64)
        # What rounding has moved goes to or comes from the most frequent ids.
        order = np.argsort(-share, kind="stable")
        spare = size - int(share.sum())
        for i in order if share.any() else ():
            change = max(spare, 1 - int(share[i])) if spare < 0 else spare
            share[i] += change
            spare -= change
            if not spare:
                break
        self.share = share.astype(U64)
        self.start = (np.cumsum(share) - share).astype(U64)
        self.id_at = np.repeat(np.arange(len(share), dtype=np.uint32), share)


class Block(NamedTuple):
    """Coded ids. ``states`` has a row of lanes for each checkpoint, ``offsets`` its place in ``words``."""

    n_ids: int
    lanes: int
    states: bytes
    offsets: list[int]
    words: bytes
    crc32: int


def encode(ids: np.ndarray, table: Frequencies) -> Block:
    """Code ``ids`` (each with a share in ``table``) as one block."""
    n = len(ids)
    lanes = int(min(LANES, max(1, 1 << max(0, (n // 64).bit_length() - 1))))
    share, start = table.share[ids], table.start[ids]
    state = np.full(lanes, LOW, dtype=U64)
    out: list[np.ndarray] = []
    states, left = [], []
    steps = -(-n // lanes)
    written = 0
    for step in range(steps - 1, -1, -1):
        f, c = share[step * lanes:(step + 1) * lanes], start[step * lanes:(step + 1) * lanes]
        x = state[:len(f)]
        full = x >= f << U64(63 - TABLE_BITS)
        if full.any():
            out.append(x[full].astype(np.uint32))
            written += len(out[-1])
            x = np.where(full, x >> U64(32), x)
        high = x // f
        state[:len(f)] = (high << U64(TABLE_BITS)) + (x - high * f) + c
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            left.append(written)
    words = np.concatenate(out[::-1]) if out else np.zeros(0, np.uint32)
    return Block(n, lanes, b"".join(s.tobytes() for s in states[::-1]), [written - w for w in left[::-1]],
                 words.tobytes(), zlib.crc32(ids.astype("<u4").tobytes()))


def decode(block: Block, table: Frequencies, begin: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``begin`` to ``end``, read from the checkpoint before ``begin`` on.

    Reading a whole block checks it; a damaged one raises ``ValueError``.
    """
    end = block.n_ids if end is None else min(end, block.n_ids)
    if begin >= end:
        return np.zeros(0, np.uint32)
    lanes, words = block.lanes, np.frombuffer(block.words, dtype=np.uint32).astype(U64)
    checkpoint = begin // (lanes * CHECKPOINT_STEPS)
    state = np.frombuffer(block.states, dtype=U64).reshape(-1, lanes)[checkpoint].copy()
    at = block.offsets[checkpoint]
    first = checkpoint * CHECKPOINT_STEPS * lanes
    out = np.empty(end - first, dtype=np.uint32)
    mask = U64((1 << TABLE_BITS) - 1)
    for i in range(first, end, lanes):
        x = state[:min(lanes, block.n_ids - i)]
        slot = x & mask
        ids = table.id_at[slot.view(np.int64)]
        x = table.share[ids] * (x >> U64(TABLE_BITS)) + slot - table.start[ids]
        low = np.flatnonzero(x < LOW)
        if len(low):
            x[low] = (x[low] << U64(32)) | words[at:at + len(low)]
            at += len(low)
        state[:len(x)] = x
        out[i - first:i - first + lanes] = ids[:end - i]
    if begin == 0 and end == block.n_ids and zlib.crc32(out.astype("<u4").tobytes()) != block.crc32:
        raise ValueError("a block of token ids is damaged")
    return out[begin - first:]
