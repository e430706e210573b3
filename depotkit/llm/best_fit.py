"""Training sequences packed from whole documents with as few cuts as possible.

Each task tokenises its documents, cuts those longer than a sequence, and
packs the pieces best-fit-decreasing: the longest first, each into the open
sequence that it fills best. A segment tree over the free space finds that
sequence in a few steps. Packing needs no shuffle, as a task's pieces are
enough to fill its sequences almost completely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotkit.llm.tokens import document_ids

# Tokens packed together, and sequences in one written matrix.
GROUP_TOKENS = 1 << 23
MATRIX_ROWS = 64


class FreeSpace:
    """Open sequences by free space, searched through a segment tree whose
    inner nodes tell whether any space in their range is on offer."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, space: int, sequence: int) -> None:
        self.open[space].append(sequence)
        node = space + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the smallest space of at least ``needed`` and its sequence."""
        node = needed + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: nothing larger under its parent
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # wrapped past the last leaf of the level
                return None
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        space = node - self.leaves
        sequence = self.open[space].pop()
        if not self.open[space]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return space, sequence


def best_fit(lengths: np.ndarray, length: int) -> list[list[int]]:
    """Indices of the pieces in each sequence of at most ``length`` tokens."""
    free, sequences = FreeSpace(length), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        found = free.take(size)
        if found is None:
            found = length, len(sequences)
            sequences.append([])
        space, sequence = found
        sequences[sequence].append(piece)
        if space > size:
            free.add(space - size, sequence)
    return sequences


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
                   vocabulary: str | None = None, end: int = 1, pad: int = 0) -> DataFrame:
    """One row per matrix of up to MATRIX_ROWS sequences:

    - ``matrix_id`` and ``n_rows``;
    - ``ids``: n_rows x ``length`` token ids, little-endian unsigned 32-bit,
      each row filled up with the ``pad`` id;
    - ``positions``: for each id its position in its piece, unsigned 32-bit,
      which starts at 0 again with every piece and with the padding;
    - ``segment_row``, ``segment_doc``, ``segment_start``: for each piece in
      order its row, document and number of the document's tokens before it;
    - ``cu_seqlens``: where each piece starts in the flattened matrix without
      padding, and the end, as variable-length attention reads it.

    Every row of ``docs`` is packed, repeated ones too, closed by the ``end``
    id; NULL and empty texts are that id alone. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _pack(batches, length, vocabulary, end, pad),
        "matrix_id long, n_rows int, ids binary, positions binary, segment_row array<int>, "
        f"segment_doc array<{id_type}>, segment_start array<long>, cu_seqlens array<int>")


def _pack(batches: Iterator[pa.RecordBatch], length: int, vocabulary: str | None, end: int, pad: int):
    matrix = TaskContext.get().partitionId() << 33
    pieces: list[tuple[object, int, np.ndarray]] = []
    held = 0
    for keys, texts in document_ids(batches, vocabulary, end):
        for key, ids in zip(keys.to_pylist(), texts):
            pieces += [(key, at, ids[at:at + length]) for at in range(0, len(ids), length)]
            held += len(ids)
        if held >= GROUP_TOKENS:
            for batch in _matrices(pieces, length, pad, keys.type, matrix):
                yield batch
                matrix += 1
            pieces, held = [], 0
    if pieces:
        for batch in _matrices(pieces, length, pad, keys.type, matrix):
            yield batch
            matrix += 1


def _matrices(pieces: list, length: int, pad: int, key_type: pa.DataType, first: int) -> Iterator[pa.RecordBatch]:
    sequences = best_fit(np.array([len(ids) for _, _, ids in pieces]), length)
    for k, at in enumerate(range(0, len(sequences), MATRIX_ROWS)):
        rows = sequences[at:at + MATRIX_ROWS]
        ids = np.full((len(rows), length), pad, "<u4")
        positions = np.zeros((len(rows), length), "<u4")
        of, docs, starts, lengths = [], [], [], []
        for row, members in enumerate(rows):
            free = 0
            for key, start, own in map(pieces.__getitem__, members):
                ids[row, free:free + len(own)] = own
                positions[row, free:free + len(own)] = np.arange(len(own))
                free += len(own)
                of.append(row)
                docs.append(key)
                starts.append(start)
                lengths.append(len(own))
            positions[row, free:] = np.arange(length - free)
        yield pa.RecordBatch.from_arrays(
            [pa.array([first + k]), pa.array([len(rows)], pa.int32()), pa.array([ids.tobytes()]),
             pa.array([positions.tobytes()]), pa.array([of], pa.list_(pa.int32())), pa.array([docs], pa.list_(key_type)),
             pa.array([starts], pa.list_(pa.int64())),
             pa.array([[0, *np.cumsum(lengths).tolist()]], pa.list_(pa.int32()))],
            ["matrix_id", "n_rows", "ids", "positions", "segment_row", "segment_doc", "segment_start", "cu_seqlens"])
