"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in a few bits are linked.

Fingerprints are cut into blocks, more of them than bits may differ, so a close pair agrees on
whole blocks. Pairs are found by a join on those blocks and verified by their Hamming distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursmart.llm.components import connected_components
from kursmart.llm.words import freeing, text_buffer
from kursmart.session import materialize

HASH_SEED = 42


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; A-Z count as a-z.

    A bit is set if it is set in more than half of the shingles' XXH64 values. Fewer words than a
    shingle make one shingle; no word gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - shingle + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of a frame with the columns (id long, text string)."""

    def rows(batches):
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            values = [simhash(data[a:b].tobytes(), shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "fingerprint"])

    return docs.select("id", "text").mapInArrow(freeing(rows), "id long, fingerprint long")


def _block_keys(max_bits: int, blocks: int) -> list:
    """For every choice of ``blocks - max_bits`` blocks: its number and the fingerprint's bits in them."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), F.col("fp").bitwiseAND(F.lit(signed)).alias("bits")))
    return keys


def close_pairs(prints: DataFrame, max_bits: int = 2, blocks: int = 5, dense_block: int = 32) -> DataFrame:
    """(a, b) links between distinct fingerprints (column fp), enough to connect all that differ in at most ``max_bits`` bits.

    A block key that more than ``dense_block`` fingerprints share would make the join quadratic.
    Fingerprints under such keys are linked through a common value half-way instead: each is listed
    under every value at most ``max_bits / 2`` bits away. Two fingerprints are at most ``max_bits``
    apart exactly if they meet under some value, and all that meet are linked to the smallest.
    """
    if max_bits % 2 or not 0 <= max_bits < blocks:
        raise ValueError("max_bits must be even and below the number of blocks")
    keyed = prints.select("fp", F.explode(F.array(*_block_keys(max_bits, blocks))).alias("key"))
    keyed = keyed.select("fp", "key.choice", "key.bits")
    dense = keyed.groupBy("choice", "bits").count().filter(F.col("count") > dense_block).select("choice", "bits")
    sparse = keyed.join(dense, ["choice", "bits"], "left_anti")
    left, right = sparse.withColumnRenamed("fp", "a"), sparse.withColumnRenamed("fp", "b")
    pairs = left.join(right, ["choice", "bits"]).filter("a < b").filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)

    crowded = keyed.join(dense, ["choice", "bits"], "left_semi").select("fp").distinct()
    near = crowded.select("fp", F.explode(F.array(*_values_within(max_bits // 2))).alias("value"))
    lowest = near.groupBy("value").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).filter("low < high")
    met = near.join(lowest, "value").filter("fp != low").select(F.col("low").alias("a"), F.col("fp").alias("b"))
    return pairs.select("a", "b").unionAll(met).distinct()


def _values_within(bits: int) -> list:
    """The column ``fp`` itself and every value with up to ``bits`` of its bits turned over."""
    out = [F.col("fp")]
    for n in range(1, bits + 1):
        for chosen in combinations(range(64), n):
            mask = sum(1 << b for b in chosen)
            out.append(F.col("fp").bitwiseXOR(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
    return out


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2, blocks: int = 5
) -> DataFrame:
    """(id, fingerprint, component_id) per row; component_id is the smallest id linked to it, directly or through others.

    * null, empty and blank texts have fingerprint zero and are linked like any other value;
    * rows with a null id are grouped too, but never name a group unless all its ids are null;
    * repeated rows each return a row.

    Other columns of ``docs`` are neither read nor returned, whatever their names.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = materialize(fingerprints(rows, shingle))
    distinct = materialize(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("first_id")))
    groups = connected_components(close_pairs(distinct.select("fp"), max_bits, blocks))
    linked = distinct.join(groups, distinct.fp == groups.node, "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names, "component").select(F.col("fp").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
