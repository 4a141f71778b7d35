"""Removal of long word sequences that an earlier document already holds.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. Spark finds, per hash, the
smallest document id in which such a window starts, and each later document loses the words that
its repeated windows cover; overlapping windows merge into maximal intervals.

Most windows occur once, so they are kept out of the shuffle by a test without false negatives:
equal windows have the same smallest hash over their shorter runs of ``anchor`` words. Only
windows whose smallest hash occurs in two documents can repeat. Those hashes go into a bitmap of a
fixed size (``filter_bits``); a full bitmap costs time, never a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursmart.llm.words import freeing, rolling_hashes, rolling_minimum, row_slices, text_buffer, word_hashes
from kursmart.session import materialize

BITMAP_ROW_BITS = 32768


def _windows(batch: pa.RecordBatch, window: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of texts: for every whole window its document id, start, hash and anchor hash."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    data, offsets = text_buffer(batch.column(1))
    for a, b in row_slices(offsets):
        part = offsets[a : b + 1]
        hashes, first = word_hashes(data[part[0] : part[-1]], part - part[0])
        if len(hashes) < window:
            continue
        counts = np.diff(first)
        starts = np.arange(len(hashes) - window + 1)
        row = np.repeat(np.arange(b - a), counts)[: len(starts)]
        whole = starts + window <= first[row + 1]
        lowest = rolling_minimum(rolling_hashes(hashes, anchor), window - anchor + 1)
        yield ids[a:b][row[whole]], (starts - first[row])[whole], rolling_hashes(hashes, window)[whole], lowest[whole]


def _anchors(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """The anchor hashes of each document's windows; runs of windows with one anchor give one row."""

    def rows(batches):
        for batch in batches:
            for ids, _, _, lowest in _windows(batch, window, anchor):
                new = np.ones(len(ids), dtype=bool)
                new[1:] = (lowest[1:] != lowest[:-1]) | (ids[1:] != ids[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(lowest[new].view(np.int64)), pa.array(ids[new])], ["anchor", "id"])

    return docs.mapInArrow(freeing(rows), "anchor long, id long")


def _bitmap(values: DataFrame, bits: int) -> np.ndarray:
    """One bit for each value (modulo 2**bits) in the only column of ``values``."""
    place = F.col(values.columns[0]).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    rows = (
        values.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    width = BITMAP_ROW_BITS // 8
    for r in rows.toLocalIterator():
        bitmap[(r.bucket - 1) * width : r.bucket * width] = np.frombuffer(bytes(r.bitmap), np.uint8)
    return bitmap


def _marked(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be among those that the bitmap was made from; never false for one that is."""
    place = values.astype(np.int64, copy=False) & (8 * len(bitmap) - 1)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def repeated_windows(docs: DataFrame, window: int = 50, anchor: int = 16, filter_bits: int = 26) -> DataFrame:
    """Rows (id, starts): where windows start that also start in a document with a smaller id.

    ``docs`` has the columns (id long, text string). Ids that are null take no part.
    """
    docs = docs.filter("id is not null")
    anchors = _anchors(docs, window, anchor).groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(anchors.filter("low < high").select("anchor"), filter_bits))

    def rows(batches):
        for batch in batches:
            for ids, starts, hashes, lowest in _windows(batch, window, anchor):
                keep = _marked(bitmap.value, lowest.view(np.int64))
                own, hashes, starts = ids[keep], hashes[keep], starts[keep].astype(np.int32)
                first = np.flatnonzero(np.diff(own, prepend=own[:1] - 1)).astype(np.int32)
                edges = np.append(first, np.int32(len(own)))
                lists = [pa.ListArray.from_arrays(edges, values) for values in (hashes.view(np.int64), starts)]
                yield pa.RecordBatch.from_arrays([pa.array(own[first]), *lists], ["id", "hash", "start"])

    # kept as one row with two lists per document, which takes a third of the space of single windows
    stored = materialize(docs.mapInArrow(freeing(rows), "id long, hash array<long>, start array<int>"))
    hashes = stored.select("id", F.explode("hash").alias("hash"))
    # written out, so that the join reads both sides from shuffles of its own and can split a frequent hash
    firsts = materialize(
        hashes.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("hash", "low")
    )
    windows = stored.select("id", F.inline(F.arrays_zip("hash", "start")))
    return windows.join(firsts, "hash").filter("id > low").groupBy("id").agg(F.collect_list("start").alias("starts"))


def _kept(text: bytes, starts: np.ndarray | None, window: int) -> tuple[bytes, int, int]:
    words = text.split()
    if starts is None or not len(starts):
        return b" ".join(words), len(words), 0
    # +1 where a window starts, -1 where it ends: words with a positive sum are covered
    edges = np.zeros(len(words) + window + 1, np.int32)
    starts = starts[starts < len(words)]
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    covered = np.cumsum(edges)[: len(words)] > 0
    kept = [w for w, c in zip(words, covered.tolist()) if not c]
    return b" ".join(kept), len(words), len(words) - len(kept)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, anchor: int = 16, filter_bits: int = 26
) -> DataFrame:
    """(id, kept_text, n_words, n_removed) per row: the words no earlier document holds, joined by one space.

    * null, empty and blank texts have no words and an empty ``kept_text``;
    * a text shorter than ``window`` words is never touched;
    * a passage repeated only inside its own document stays;
    * rows with a null id keep all their words and remove nothing elsewhere;
    * rows that share an id are taken for copies of one document and treated alike.

    Other columns of ``docs`` are neither read nor returned, whatever their names.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    repeats = materialize(repeated_windows(rows, window, anchor, filter_bits))
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(repeats.select("id"), filter_bits))

    def choose(batches, wanted):
        """The rows that may have repeats, or the others, which need not be shuffled."""
        for batch in batches:
            ids = batch.column(0)
            marked = _marked(bitmap.value, ids.fill_null(0).to_numpy()) & ids.is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(marked == wanted))

    def keep(batches):
        for batch in batches:
            texts, starts = batch.column(1), batch.column(2) if batch.num_columns > 2 else pa.nulls(len(batch))
            data, offsets = text_buffer(texts)
            for a, b in row_slices(offsets, 8 << 20):
                out = [
                    _kept(data[offsets[i] : offsets[i + 1]].tobytes(), starts[i].values.to_numpy() if starts[i].is_valid else None, window)
                    for i in range(a, b)
                ]
                text, words, removed = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(text, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                    ["id", "kept_text", "n_words", "n_removed"],
                )

    kept = "id long, kept_text string, n_words long, n_removed long"
    marked = rows.mapInArrow(freeing(lambda batches: choose(batches, True)), "id long, text string")
    joined = marked.join(repeats, "id", "left").select("id", "text", "starts").mapInArrow(freeing(keep), kept)
    others = rows.mapInArrow(freeing(lambda batches: keep(choose(batches, False))), kept)
    return joined.unionAll(others).withColumnRenamed("id", id_col)
