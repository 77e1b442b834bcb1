"""Near-duplicate documents by the share of word shingles they have in common.

Documents link when the Jaccard similarity of their sets of word shingles reaches a
threshold, and linked documents form groups.  The search goes from cheap to exact:

1. Each set gets a signature of b-bit minwise hashes.  Two sets at the threshold differ
   in more than `radius` positions only with the documented small chance.
2. A multi-index join finds all signatures within the radius.  The positions are cut into
   chunks; since the errors must fit into the radius, some chunk has at most `ERRORS` of
   them.  Each chunk is a key once for every choice of positions that may be wrong.
3. Signatures that meet under a key and lie within the radius form clusters.  The
   whole sets of a cluster are compared with each other, exactly.

Equal sets count once.  Keys and clusters with many members are cut into blocks, so no
task holds a whole group, and only the edges that connect a group leave its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.llm.common import add_text_columns, ascii_lower_words
from dinelens.operators.components import connected_components
from dinelens.session import stage

HASHES = 64
BITS = 16
#: Positions of a chunk that may differ under one key.
ERRORS = 1
#: The chance that a pair right at the threshold lies outside the radius.
MISSED = 1e-6
#: Members of one key whose signatures are compared with each other; more are taken as one cluster.
KEY_MEMBERS = 256
#: Sets compared in one task, and their shingles; larger clusters are cut into blocks of half the size.
TASK_SETS = 512
TASK_SHINGLES = 4_000_000
COLUMNS_AT_ONCE = 8192
MIX = np.uint64(0x9E3779B97F4A7C15)

FIELDS = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("node", T.BinaryType()),
                       T.StructField("signature", T.BinaryType())])
EDGES = "left binary, right binary"


def _odd_numbers(*shape: int) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 63, shape, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: str | None, shingle: int = 5) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a text with fewer words is one shingle."""
    words = ascii_lower_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_digest
    return np.unique(np.frombuffer(b"".join([digest(r) for r in runs]), np.uint64))


def minwise(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One b-bit value per factor: bits of the smallest product of a hash with it."""
    least = np.full(len(factors), ~np.uint64(0))
    for start in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[start:start + 4096, None] * factors).min(axis=0), out=least)
    return (least * MIX >> np.uint64(64 - BITS)).astype(np.uint16)


def radius_for(similarity: float, missed: float = MISSED) -> int:
    """Differing positions that a pair of this similarity exceeds with a chance of at most `missed`."""
    apart, tail = 1 - similarity, 1.0
    for radius in range(HASHES + 1):
        tail -= comb(HASHES, radius) * apart ** radius * similarity ** (HASHES - radius)
        if tail <= missed:
            return radius
    return HASHES


def signature_keys(signatures: np.ndarray, radius: int) -> np.ndarray:
    """Keys of each signature (a row of values); rows within `radius` positions share one at least.

    With c chunks and more than ERRORS errors in each, two rows would differ in
    c * (ERRORS + 1) positions, which is more than the radius.
    """
    chunks = np.array_split(np.arange(HASHES), min(HASHES, radius // (ERRORS + 1) + 1))
    terms = signatures.astype(np.uint64) * _odd_numbers(HASHES)
    keys = []
    for chunk in chunks:
        whole = terms[:, chunk].sum(axis=1)
        for wrong in combinations(chunk, min(ERRORS, len(chunk) - 1)):
            keys.append((whole - terms[:, list(wrong)].sum(axis=1) + np.uint64(len(keys))) * MIX)
    return np.stack(keys, axis=1)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), HASHES)


def _join_labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row reachable from it."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(linked)).min(axis=1, initial=len(linked)))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _edges(nodes: list[bytes], label: np.ndarray) -> pa.RecordBatch:
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in moved], pa.binary()),
                                       pa.array([nodes[label[i]] for i in moved], pa.binary())], names=["left", "right"])


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal values in the first `keys` columns, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = list(zip(*(batch.column(i).to_pylist() for i in range(keys))))
        cuts = [0] + [i for i in range(1, len(values)) if values[i] != values[i - 1]] + [len(values)]
        for start, end in zip(cuts, cuts[1:]):
            if held and values[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = values[start]
    if held:
        yield pa.Table.from_batches(held)


def _candidate_edges(sets: DataFrame, radius: int) -> DataFrame:
    """Edges that connect all sets whose signatures lie within the radius, and perhaps a few more."""
    def key_lists(batches):
        for batch in batches:
            if batch.num_rows:
                keys = signature_keys(_signatures(batch.column(1)), radius)
                ends = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64).ravel()))],
                    names=["node", "keys"])

    keyed = sets.select("node", "signature").mapInArrow(key_lists, "node binary, keys array<long>").select(
        "node", F.explode("keys").alias("key"))
    # Most keys belong to one set only; they leave before anything else is joined.
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = stage(keyed.join(shared, "key"), "signature-keys")
    crowded = met.where(F.col("members") > KEY_MEMBERS)
    heads = crowded.groupBy("key").agg(F.min("node").alias("right"))
    loose = crowded.join(heads, "key").where("node != right").select(F.col("node").alias("left"), "right")
    # Near copies share many keys; equal lists of members are compared once.
    lists = stage(met.where(F.col("members") <= KEY_MEMBERS).groupBy("key").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")).select("nodes").distinct(), "signature-groups")
    members = lists.select(F.xxhash64("nodes").alias("group"), F.explode("nodes").alias("node"))

    def link(batches):
        for group in _groups(batches, 1):
            values = _signatures(group["signature"].combine_chunks())
            yield _edges(group["node"].to_pylist(), _join_labels((values[:, None] != values).sum(axis=2) <= radius))

    return members.join(sets.select("node", "signature"), "node").select("group", "node", "signature").repartition(
        "group").sortWithinPartitions("group").mapInArrow(link, EDGES).unionByName(loose).distinct()


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of the given sets have 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    values, at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    column = np.cumsum(count > 1) - 1
    wanted = count[at] > 1
    owner, at = owner[wanted], column[at[wanted]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    both = np.zeros((len(sets), len(sets)))
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(at, [start, start + COLUMNS_AT_ONCE]))
        holds = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        holds[owner[part], at[part] - start] = 1
        both += holds @ holds.T
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def _true_edges(docs: DataFrame, sets: DataFrame, clusters: DataFrame, text: str, shingle: int, percent: int) -> DataFrame:
    """Edges that connect the sets of each cluster that are similar enough, from their whole texts."""
    chosen = stage(sets.join(clusters, "node").select("component", "node", "text_key", "n_shingles"), "clustered-sets")
    blocks = chosen.groupBy("component").agg(F.ceil(2 * F.greatest(
        F.count(F.lit(1)) / TASK_SETS, F.sum("n_shingles") / TASK_SHINGLES)).cast("int").alias("blocks"))
    # One text stands for each set; its copies and all other texts stay behind.
    texts = docs.select(F.col(text).cast("string").alias("text")).withColumn("text_key", F.md5("text")).join(
        chosen.select("text_key"), "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") <= 2, F.array(F.lit(-1))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block"))))
    # Clusters of up to two blocks are one group; of larger ones, every two blocks meet once.
    dealt = chosen.join(texts, "text_key").join(blocks, "component").withColumn("block", block).select(
        "component", "node", "text", "block", other.alias("other")).select(
        "component", F.when(F.col("other") < 0, -1).otherwise(F.least("block", "other")).alias("a"),
        F.greatest("other", F.when(F.col("other") < 0, -1).otherwise(F.col("block"))).alias("b"), "node", "text")

    def compare(batches):
        for group in _groups(batches, 3):
            sets = [shingle_hashes(t.as_py(), shingle) for t in group["text"]]
            yield _edges(group["node"].to_pylist(), _join_labels(_similar(sets, percent)))

    keys = ["component", "a", "b"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, EDGES).distinct()


def similar_documents(docs: DataFrame, percent: int = 80, shingle: int = 5, text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and component.

    Documents link if 100 * intersection >= percent * union holds for their sets of
    `shingle` words in a row (ASCII letters in lower case); a text with fewer words is one
    shingle.  component_id is the smallest doc_id reachable over links, itself
    included; NULL doc_ids are passed over, and are all there is in a group without any
    other.  component tells groups apart whatever their ids; it is NULL for texts that are NULL
    or without words, which link with nothing and keep their own doc_id.
    Repeated rows stay repeated.
    """
    def prepare():
        factors = _odd_numbers(HASHES)

        def compute(texts):
            sets = [shingle_hashes(t, shingle) for t in texts]
            return [pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([minwise(s, factors).tobytes() if len(s) else None for s in sets], pa.binary())]
        return compute

    named = docs.select("doc_id", F.col(text).cast("string").alias("text")).withColumn("text_key", F.md5("text"))
    rows = stage(add_text_columns(named, "text", FIELDS, prepare, keep_text=False), "shingle-sets")
    sets = stage(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("signature").alias("signature"), F.min("text_key").alias("text_key"),
        F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("first_id")), "distinct-sets")
    clusters = connected_components(_candidate_edges(sets, radius_for(percent / 100)), "left", "right")
    links = _true_edges(docs, sets, clusters, text, shingle, percent)
    found = connected_components(links, "left", "right").withColumnRenamed("node", "member")
    classes = sets.join(found, F.col("node") == F.col("member"), "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.select("doc_id", "n_shingles", "node").join(
        classes.join(smallest, "component").select("node", "component", "component_id"), "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "component")
