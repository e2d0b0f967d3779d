"""Pack token sequences of a fixed length from examples of any length.

A sequence has room in three respects: tokens, segments (pieces of examples) and tokens that bear
loss. An example goes where its needs and the room left point the same way: the next piece is the
fitting one with the largest dot product of the two, each measured in shares of the limits (vector
bin packing). Tasks pack stretches of their own rows, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import share_package
from .tokens import encoded


class Limits(NamedTuple):
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


# Room below this many tokens is left empty rather than filled with the cut-off start of an example.
LEAST_CUT = 16
# Tokens that a task packs at a time.
STRETCH_TOKENS = 1 << 23
_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Tokens ``start:end`` of example ``example``."""

    example: int
    start: int
    end: int


def pack(lengths: np.ndarray, loss: np.ndarray, limits: Limits = Limits(), least_cut: int = LEAST_CUT) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of the examples once.

    ``loss`` is how many tokens at each example's end bear loss.
    """
    full = np.array(limits, dtype=float)
    sequences: list[list[Piece]] = []
    waiting: dict[tuple[int, int], list[Piece]] = defaultdict(list)

    def needs(p: Piece) -> tuple[int, int]:
        return p.end - p.start, max(0, p.end - max(p.start, int(lengths[p.example] - loss[p.example])))

    def longest(example: int, start: int, tokens: int, loss_room: int) -> int:
        """Where a piece from ``start`` must end to fit the room."""
        bears = max(start, int(lengths[example] - loss[example]))
        return min(int(lengths[example]), start + tokens, bears + loss_room)

    for example, length in enumerate(lengths):
        start = 0
        while (end := longest(example, start, limits.tokens, limits.loss_tokens)) < length:
            sequences.append([Piece(example, start, end)])
            start = end
        waiting[needs(Piece(example, start, end))].append(Piece(example, start, end))

    kinds = np.array(list(waiting), dtype=float).reshape(-1, 2)
    kinds = np.column_stack([kinds[:, 0], np.ones(len(kinds)), kinds[:, 1]])
    left = np.array([len(x) for x in waiting.values()])
    piles = list(waiting.values())
    place = {k: i for i, k in enumerate(waiting)}
    n = int(left.sum())
    while n:
        room, sequence = full.copy(), []
        while n and room[0] and room[1]:
            fits = (left > 0) & (kinds <= room).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, kinds @ (room / full ** 2), -1.0)))
                piece = piles[best].pop()
                left[best] -= 1
                n -= 1
            elif room[0] >= least_cut and room[2] >= least_cut:
                # Nothing fits whole: the longest example fills the room and its rest waits on.
                best = int(np.argmax(np.where(left > 0, kinds[:, 0], -1.0)))
                whole = piles[best].pop()
                left[best] -= 1
                cut = longest(whole.example, whole.start, int(room[0]), int(room[2]))
                piece, rest = whole._replace(end=cut), whole._replace(start=cut)
                at = place.get(needs(rest))
                if at is None:
                    at = place[needs(rest)] = len(piles)
                    piles.append([])
                    left = np.append(left, 0)
                    kinds = np.vstack([kinds, (needs(rest)[0], 1, needs(rest)[1])])
                piles[at].append(rest)
                left[at] += 1
            else:
                break
            tokens, bearing = needs(piece)
            room -= (tokens, 1, bearing)
            sequence.append(piece)
        sequences.append(sequence)
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
                   loss_tokens: Column | None = None) -> DataFrame:
    """Pieces of all texts of ``docs`` (``doc_id``, ``text``), placed in sequences.

    Each row is a piece: ``ids`` (little-endian unsigned 32-bit integers) from token ``start`` of
    its text's ``doc_tokens`` (with ``end_id`` last), at ``offset`` of sequence ``sequence_id``.
    ``loss_tokens`` says how many tokens at a text's end bear loss; without it all do. Texts longer
    than a sequence are cut; others only to fill a sequence that nothing fits. A null text is just
    its end; repeated rows are packed each for itself; an empty table gives no pieces.
    """
    share_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 32
        rows: list[tuple[int | None, np.ndarray, int]] = []

        def packed() -> pa.RecordBatch:
            nonlocal sequence_id
            lengths = np.array([len(ids) for _, ids, _ in rows])
            out = []
            for sequence in pack(lengths, np.array([loss for _, _, loss in rows]), limits):
                offset = 0
                for p in sequence:
                    doc_id, ids, loss = rows[p.example]
                    out.append((doc_id, p.start, ids[p.start:p.end].tobytes(), len(ids),
                                max(0, p.end - max(p.start, len(ids) - loss)), sequence_id, offset))
                    offset += p.end - p.start
                sequence_id += 1
            rows.clear()
            types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                              names=["doc_id", "start", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"])

        size = 0
        for batch in batches:
            for doc_id, loss, ids in zip(batch.column("doc_id").to_pylist(), batch.column("loss").to_pylist(),
                                         encoded(batch.column("text"), tokenizer, end_id)):
                rows.append((doc_id, ids, len(ids) if loss is None else min(max(loss, 0), len(ids))))
                size += len(ids)
                if size >= STRETCH_TOKENS:
                    yield packed()
                    size = 0
        if rows:
            yield packed()

    loss = F.lit(None) if loss_tokens is None else loss_tokens
    return docs.select("doc_id", "text", loss.cast("long").alias("loss")).mapInArrow(run, _SCHEMA)
