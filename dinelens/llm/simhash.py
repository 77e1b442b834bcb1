"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
all word shingles.  Documents link when their fingerprints differ in few bits,
and linked documents form groups.

Equal fingerprints are joined first, so copies cost one comparison together.
Two fingerprints within the radius agree on some choice of bit blocks; those
blocks are the keys under which candidates meet.  A key with very many
fingerprints is split by further agreeing blocks, after which a group is
bounded by the bits left free, whatever the data.  Within a group, distances
come from bit-sliced comparison, and only the edges that connect the group leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.llm.common import add_text_columns, ascii_lower_words
from dinelens.operators.components import connected_components
from dinelens.session import stage

SEED = 42
#: Fingerprints under one key before it is split by more blocks.
SPLIT_ABOVE = 4096
#: Comparisons (one fingerprint with 64 others) held in memory at once.
SLAB = 1 << 18
FIELDS = T.StructType([T.StructField("simhash", T.LongType())])


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint: a bit is 1 if set in over half of the XXH64 hashes of all shingles.

    Shingles are `shingle` words joined by a space, repeats included; a text with
    fewer words is one shingle, and a text without words gives 0.
    """
    words = ascii_lower_words(text)
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(s, SEED) for s in map(b" ".join, zip(*(words[i:] for i in range(shingle))))])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(rows), 1 << 16):
        ones += np.unpackbits(rows[start:start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """`docs` plus simhash: the fingerprint's 64 bits as a signed integer.  NULL and empty texts get 0."""
    def prepare():
        def compute(texts):
            return [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]
        return compute
    return add_text_columns(docs, text, FIELDS, prepare)


def close_pairs(prints: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions i < j in one group whose uint64 `prints` differ in at most `radius` bits.

    `group` is sorted.  Each group's fingerprints stand upright: word b of a lane
    block holds bit b of 64 fingerprints.  XOR with one bit of the asking
    fingerprint gives 64 differences at once, which carry-save adders count in
    bits; a block leaves the race once all of its 64 counts exceed the radius.
    Yields slabs of pairs, so that memory stays bounded.
    """
    n = len(prints)
    first = np.searchsorted(group, group)  # where each row's group begins
    size = np.searchsorted(group, group, side="right") - first
    lane_words = -(-size // 64)
    starts = np.flatnonzero(first == np.arange(n))
    base = np.zeros(n, np.int64)
    base[starts] = np.cumsum(lane_words[starts]) - lane_words[starts]
    base = base[first]
    lane = np.arange(n) - first
    word, bit = base + lane // 64, (lane % 64).astype(np.uint64)
    total = int(lane_words[starts].sum())
    planes = np.zeros((64, total), np.uint64)
    used = np.zeros(total, np.uint64)
    cuts = np.flatnonzero(np.diff(word, prepend=-1))
    np.add.at(used, word, np.uint64(1) << bit)
    for b in range(64):
        planes[b, word[cuts]] = np.add.reduceat(((prints >> np.uint64(b)) & np.uint64(1)) << bit, cuts)
    # Each fingerprint asks its own block and those after it.
    asks = lane_words - lane // 64
    ends = np.cumsum(asks)
    full = ~np.uint64(0)
    done = 0
    while done < n:
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + SLAB)))
        rows = np.repeat(np.arange(done, upto), asks[done:upto])
        at = np.arange(len(rows)) - np.repeat(np.cumsum(asks[done:upto]) - asks[done:upto], asks[done:upto])
        at += word[rows]
        counts = [np.zeros(len(rows), np.uint64) for _ in range(radius.bit_length())]
        over = ~used[at]
        over |= np.where(at == word[rows], (np.uint64(2) << bit[rows]) - np.uint64(1), np.uint64(0))  # itself, earlier
        for b in range(64):
            carry = planes[b, at] ^ np.where((prints[rows] >> np.uint64(b)) & np.uint64(1), full, np.uint64(0))
            for k, c in enumerate(counts):
                counts[k], carry = c ^ carry, c & carry
            over |= carry
            if b % 8 == 7:
                over |= _exceeds(counts, radius)
                alive = np.flatnonzero(over != full)
                if len(alive) < len(rows):
                    rows, at, over = rows[alive], at[alive], over[alive]
                    counts = [c[alive] for c in counts]
        near = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, lanes = np.nonzero(near)
        block_start = first[rows[hit]] + (at[hit] - base[rows[hit]]) * 64
        yield rows[hit], block_start + lanes
        done = upto


def _exceeds(counts: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits whose counter, spread over `counts` from the lowest digit up, is greater than `radius`."""
    more, same = np.zeros_like(counts[0]), np.full_like(counts[0], ~np.uint64(0))
    for k in reversed(range(len(counts))):
        if radius >> k & 1:
            same = same & counts[k]
        else:
            more, same = more | same & counts[k], same & ~counts[k]
    return more


def _connecting_edges(prints: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges between fingerprints that join what close_pairs links, at most one per fingerprint."""
    label = np.arange(len(prints))
    for left, right in close_pairs(prints, group, radius):
        while True:
            a, b = label[left], label[right]
            apart = a != b
            if not apart.any():
                break
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return prints[moved], prints[label[moved]]


def _block_masks(bits: list[int], blocks: int, agreeing: int) -> list[int]:
    """Masks over `bits`, cut into `blocks`, for every choice of `agreeing` blocks."""
    cut = [sum(1 << int(b) for b in part) for part in np.array_split(bits, blocks)]
    return [sum(c) for c in combinations(cut, agreeing)]


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Edges (left, right) that connect the distinct fingerprints `simhash` within `radius` bits."""
    agreeing = 2
    masks = _block_masks(list(range(64)), radius + agreeing, agreeing)

    def signed(value: int) -> int:
        return value - (1 << 64) if value >> 63 else value

    def keys(chosen: list[int]):
        return F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("simhash").bitwiseAND(
            F.lit(signed(m))).alias("shared")) for i, m in enumerate(chosen))))

    rows = prints.select("simhash", keys(masks).alias("key")).select("simhash", "key.*")
    sizes = rows.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = stage(rows.join(sizes, ["mask", "shared"]), "simhash-keys")
    small = met.where(F.col("size") <= SPLIT_ABOVE).select(
        "simhash", "mask", "shared", F.lit(-1).alias("finer"), F.lit(0).cast("long").alias("rest"))
    finer = None
    for i, mask in enumerate(masks):
        free = [b for b in range(64) if not mask >> b & 1]
        inner = _block_masks(free, radius + agreeing, agreeing)
        part = met.where((F.col("size") > SPLIT_ABOVE) & (F.col("mask") == i)).select(
            "simhash", "mask", "shared", F.explode(F.array(*(F.struct(F.lit(j).alias("finer"), F.col("simhash")
                .bitwiseAND(F.lit(signed(m))).alias("rest")) for j, m in enumerate(inner)))).alias("k")
        ).select("simhash", "mask", "shared", "k.*")
        finer = part if finer is None else finer.unionByName(part)
    groups = small.unionByName(finer).groupBy("mask", "shared", "finer", "rest").agg(
        F.collect_list("simhash").alias("members")).where(F.size("members") > 1).select("members")

    def link(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                members = batch.column(0).slice(start, 2048)
                values = members.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                group = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy(zero_copy_only=False))
                left, right = _connecting_edges(values, group, radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(left.view(np.int64)), pa.array(right.view(np.int64))], names=["left", "right"])

    return groups.mapInArrow(link, T.StructType([T.StructField("left", T.LongType()),
                                                 T.StructField("right", T.LongType())])).distinct()


def near_duplicate_groups(docs: DataFrame, radius: int = 2, shingle: int = 3, text: str = "text") -> DataFrame:
    """One row per document: doc_id, simhash, text_hash, component_id and component.

    component_id is the smallest doc_id among all documents reachable over links
    of at most `radius` differing bits.  Since doc_ids may be NULL or repeated, it
    doesn't tell groups apart; component, a fingerprint of the group, does.  NULL,
    empty and blank texts share the fingerprint 0 and link like any other.
    Repeated rows stay repeated.
    """
    hashed = docs.select("doc_id", F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    prints = stage(add_fingerprints(hashed, "text", shingle).drop("text"), "simhash-prints")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(link_fingerprints(distinct.select("simhash"), radius), "left", "right")
    classes = distinct.join(found, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("simhash", "component_id", "component")
    return prints.join(named, "simhash").select("doc_id", "simhash", "text_hash", "component_id", "component")
