"""Packing documents into training sequences of a fixed length.

Each task packs its own documents as they come: a piece goes to the open sequence with the
least room that still holds it.  The number of open sequences is fixed; when one more is
needed, the fullest is closed.  The rooms of the open sequences are the set bits of one
integer, so the best fit is found with a shift.  A placed piece needs no further state, so
a task's memory is bounded and a repeated task packs a whole partition anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtally.llm.encoding import encoder
from hashtally.llm.tables import by_bytes

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
#: The id that ends every document.
END_ID = 0
#: Rows in one batch of results; each row holds a piece's ids.
RESULT_ROWS = 1024
#: Sequence numbers carry the partition above this bit.
PARTITION_SHIFT = 40


class OpenSequences:
    """Places pieces by best fit into at most ``most`` open sequences of ``size`` tokens."""

    def __init__(self, size: int, most: int, first: int = 0):
        self.size, self.most, self.next = size, most, first
        self.rooms = 0  # bit r is set if an open sequence has room for r tokens
        self.by_room: dict[int, list[int]] = {}
        self.open = 0

    def _take(self, room: int) -> int:
        found = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset there."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.next
            self.next += 1
        left = room - length
        if left:
            if self.open == self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            if not self.rooms >> left & 1:
                self.rooms |= 1 << left
                self.by_room[left] = []
            self.by_room[left].append(sequence)
            self.open += 1
        return sequence, self.size - room


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence of ``size`` tokens.

    Columns: the id, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset``.  A document is its text's ids and then id 0; only longer ones are cut.
    A NULL or empty text is that one id.  Every row counts as a document, also when ids
    repeat or are NULL; other columns play no part.
    """
    by_bytes(docs.sparkSession)
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = rows.schema[0].dataType.simpleString()
    end = END_ID.to_bytes(4, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        places = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << PARTITION_SHIFT)
        for batch in batches:
            ids = [encode(text) + end for text in batch.column(1).to_pylist()]
            pieces = [(min(size, len(x) // 4 - start), row, start)
                      for row, x in enumerate(ids) for start in range(0, len(x) // 4, size)]
            pieces.sort(key=lambda p: (-p[0], p[1], p[2]))  # longest first fills sequences better
            for at in range(0, len(pieces), RESULT_ROWS):
                some = pieces[at : at + RESULT_ROWS]
                placed = [places.place(length) for length, _, _ in some]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([row for _, row, _ in some], pa.int64())),
                    pa.array([start // size for _, _, start in some], pa.int32()),
                    pa.array([start for _, _, start in some], pa.int64()),
                    pa.array([length for length, _, _ in some], pa.int64()),
                    pa.array([ids[row][4 * start : 4 * (start + length)] for length, row, start in some], pa.binary()),
                    pa.array([sequence for sequence, _ in placed], pa.int64()),
                    pa.array([offset for _, offset in placed], pa.int64()),
                ], [id_column, "piece", "start", "length", "ids", "sequence_id", "offset"])

    return rows.mapInArrow(
        pack_partition,
        f"`{id_column}` {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long",
    )
