"""Packing of documents into training windows of equal capacity by multiway differencing.

Documents are tokenized and cut into full windows; what remains of each is packed in groups of
about ``group_windows`` windows. Karmarkar-Karp differencing starts with every piece as a partial
partition and merges the two most unequal ones, the fullest part of one with the emptiest of the
other, until one partition of nearly equal windows is left. If a window exceeds the capacity, the
group gets more windows and is partitioned again.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursmart.llm.subwords import subword_encoder
from kursmart.llm.words import freeing, row_slices, text_buffer


def difference(sizes: list[int], windows: int) -> list[tuple[int, tuple[int, ...]]]:
    """(sum, indexes) of ``windows`` nearly equal parts of ``sizes``, fullest first."""
    heap = [(-size, i, [(size, (i,))]) for i, size in enumerate(sizes)]
    heapify(heap)
    made = len(heap)
    empty = (0, ())
    while len(heap) > 1:
        a, b = heappop(heap)[2], heappop(heap)[2]
        a = a + [empty] * (windows - len(a))
        b = b + [empty] * (windows - len(b))
        merged = sorted(((x[0] + y[0], x[1] + y[1]) for x, y in zip(a, reversed(b))), key=lambda part: -part[0])
        made += 1
        heappush(heap, (merged[-1][0] - merged[0][0], made, merged))
    return heap[0][2] if heap else []


def pack(sizes: list[int], capacity: int) -> list[tuple[int, ...]]:
    """Indexes of ``sizes`` per window; no window holds more than ``capacity`` and each size is at most that."""
    windows, tries = max(1, -(-sum(sizes) // capacity)), 0
    while True:
        parts = difference(sizes, windows)
        if not parts or parts[0][0] <= capacity:
            return [items for total, items in parts if items]
        tries += 1
        windows += max(1, tries - 3)


PACKED = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 2,
    group_windows: int = 64,
) -> DataFrame:
    """One row per piece of a document: (id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers; ``start`` counts the
    document's ids before it; ``offset`` is its place in sequence ``sequence_id``. Each document's
    ids end with ``end_id``.

    * null, empty and blank texts consist of ``end_id`` alone;
    * repeated rows and rows with a null id are packed like any other, each on its own.

    Nothing is shuffled: every task packs the documents it reads, and a group never holds more than
    a fixed number of ids. Other columns of ``docs`` are neither read nor returned.
    """

    def rows(batches):
        encoder = subword_encoder(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []
        total = 0

        def emit(windows):
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for doc, start, ids, tokens in window:
                    out.append((doc, start, len(ids), ids.tobytes(), tokens, sequence, offset))
                    offset += len(ids)
                sequence += 1
            columns = zip(*out)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        def packed(pieces):
            return emit([pieces[i] for i in items] for items in pack([len(p[2]) for p in pieces], capacity))

        for batch in batches:
            names = batch.column(0).to_pylist()
            data, offsets = text_buffer(batch.column(1))
            for a, b in row_slices(offsets):
                ids, bounds = encoder.encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                full = []
                for doc, x, y in zip(names[a:b], bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = np.append(ids[x:y], np.uint32(end_id)).astype("<u4")
                    whole = len(own) - len(own) % capacity
                    full += [[(doc, at, own[at : at + capacity], len(own))] for at in range(0, whole, capacity)]
                    if whole < len(own):
                        waiting.append((doc, whole, own[whole:], len(own)))
                        total += len(own) - whole
                if full:
                    yield emit(full)
                # what stays behind is at least one more group, so that the last one is not small
                while total >= 2 * group_windows * capacity:
                    taken = size = 0
                    while size < group_windows * capacity:
                        size += len(waiting[taken][2])
                        taken += 1
                    yield packed(waiting[:taken])
                    waiting, total = waiting[taken:], total - size
        if waiting:
            yield packed(waiting)

    return (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(freeing(rows), PACKED)
        .withColumnRenamed("id", id_col)
    )
