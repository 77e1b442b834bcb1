"""Alignment of two tokenizers: which tokens of one cover the same text as which tokens of the other.

A text is encoded whole by a byte-level BPE vocabulary (A) and by a SentencePiece model
(B).  Where tokens of both end at the same byte, the text is cut into groups; every A token
of a group is linked with every B token of it.  Over a corpus, the number of documents that
hold a link tells which id of B stands for an id of A.

Words repeat, so most of the work is done once: the places where both tokenizers begin
a token with a space cut a text into short windows, and the alignment of a window is
remembered by its ids.
"""

from __future__ import annotations

import json
import os
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.llm.common import add_text_columns
from dinelens.session import stage

#: How byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Windows, and links of them, that a task remembers.
KNOWN_WINDOWS = 200_000
KNOWN_LINKS = 4_000_000
#: Links whose document counts are sent to the tasks at once (17 bytes each).
COUNTED_AT_ONCE = 4_000_000

FIELDS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")] + [T.StructField("groups", T.StringType())]
    + [T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("link_a", "link_b", "link_n")])


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable bytes stand for themselves, others for 256 up."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class TokenizerPair:
    """Encoders A (a tokenizers JSON text) and B (the bytes of a SentencePiece model), and what they have aligned so far."""

    definition: str
    model: bytes

    @classmethod
    def load(cls, byte_level_path: str, pieces_path: str) -> TokenizerPair:
        with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
            return cls(a.read(), b.read())

    def __reduce__(self):
        return TokenizerPair, (self.definition, self.model)  # what is learned later stays in its process

    @cached_property
    def a_bytes(self) -> list[bytes]:
        found = json.loads(self.definition)
        vocabulary = found["model"]["vocab"] | {t["content"]: t["id"] for t in found["added_tokens"]}
        special = {t["id"]: t["content"].encode() for t in found["added_tokens"]}
        letters = byte_letters()
        out = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            out[i] = special[i] if i in special else bytes(letters[c] for c in token)
        return out

    @cached_property
    def encode_a(self):
        """A function from a text to the ids of A, special tokens' strings being plain text."""
        model = json.loads(self.definition)["model"]
        joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        first = len(model["vocab"]) - len(joined)
        if [model["vocab"][t] for t in joined] == list(range(first, len(model["vocab"]))):
            # Ids that follow the merges are ranks, for which tiktoken gives the same ids several times faster.
            import tiktoken
            ranks = {self.a_bytes[i]: i for i in model["vocab"].values()}
            encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            return encoding.encode_ordinary
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def pieces(self):
        from sentencepiece import SentencePieceProcessor
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def b_bytes(self) -> list[bytes]:
        b = self.pieces
        return [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                for i in range(b.get_piece_size())]

    @cached_property
    def shapes(self) -> tuple[np.ndarray, ...]:
        """Byte lengths of the tokens of A and B, and which begin with a space."""
        return tuple(np.array([f(t) for t in table]) for f in (len, lambda t: t[:1] == b" ")
                     for table in (self.a_bytes, self.b_bytes))

    def forget(self) -> None:
        self.windows: dict[bytes, int] = {}
        self.texts: list[str] = []
        self.sizes = array("q")  # groups of each window
        self.ends = array("q", [0])  # where each window's links end
        self.links = array("q")  # A id times the size of B, plus B id

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """One Arrow array per field of FIELDS."""
        if not hasattr(self, "windows") or len(self.windows) > KNOWN_WINDOWS or len(self.links) > KNOWN_LINKS:
            self.forget()
        encode, piece = self.encode_a, self.b_bytes.__getitem__
        a, b = [], []
        for text, ids in zip(texts, self.pieces.encode([t or "" for t in texts], num_threads=1)):
            # A is exact on all bytes; B isn't where a text itself holds the sign for a space.
            fits = bool(text) and b"".join(map(piece, ids)) == b" " + text.encode()
            a.append(np.array(encode(" " + text) if fits else [], np.int32))
            b.append(np.array(ids if fits else [], np.int32))
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (a, b))
        used, windows = self._window_numbers(np.concatenate(a), np.concatenate(b), np.cumsum(n_a))
        return [pa.array(n_a), pa.array(n_b), *self._per_document(used, windows)]

    def _window_numbers(self, a: np.ndarray, b: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each window's alignment, and how many windows lie before the end of each document."""
        size_a, size_b, space_a, space_b = (table[ids] for table, ids in zip(self.shapes, (a, b, a, b)))
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        marks = np.zeros((4, int(size_a.sum()) + 1), bool)
        for mark, places in zip(marks, ((end_a - size_a)[space_a], (end_b - size_b)[space_b], end_a, end_b)):
            mark[places] = True
        opens, closes = marks[0] & marks[1], marks[2] & marks[3]
        # Every document begins with a space in both, so no window spans two.
        opens_a, opens_b = opens[end_a - size_a], opens[end_b - size_b]
        from_a, from_b = np.append(np.flatnonzero(opens_a), len(a)), np.append(np.flatnonzero(opens_b), len(b))
        # One key per window: its ids of A, -1, and its ids of B.
        ids = np.full(len(a) + len(b) + len(from_a) - 1, -1, np.int32)
        in_a, in_b = np.cumsum(opens_a) - 1, np.cumsum(opens_b) - 1
        ids[np.arange(len(a)) + from_b[in_a] + in_a] = a
        ids[np.arange(len(b)) + from_a[in_b + 1] + in_b + 1] = b
        flat, bounds = ids.tobytes(), (4 * (from_a + from_b + np.arange(len(from_a)))).tolist()
        keys = [flat[i:j] for i, j in zip(bounds, bounds[1:])]
        used = list(map(self.windows.get, keys))
        fresh = []
        for at in [i for i, number in enumerate(used) if number is None]:
            number = self.windows.setdefault(keys[at], len(self.windows))
            if number == len(self.texts) + len(fresh):
                fresh.append(at)
            used[at] = number
        if fresh:
            self._remember(np.array(fresh), a, b, np.flatnonzero(closes[end_a]) + 1, np.flatnonzero(closes[end_b]) + 1, from_a)
        return np.array(used, np.int64), np.searchsorted(from_a[:-1], document_ends)

    def _remember(self, fresh: np.ndarray, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray,
                  from_a: np.ndarray) -> None:
        """Stores the groups of new windows; group_a and group_b are the ends of all groups."""
        ends = np.searchsorted(group_a, from_a, side="right")
        first, count = ends[fresh], ends[fresh + 1] - ends[fresh]
        wanted = _ranges(first, count)
        (start_a, size_a), (start_b, size_b) = ((np.concatenate([[0], e])[wanted], np.diff(e, prepend=0)[wanted])
                                                for e in (group_a, group_b))
        pairs = size_a * size_b
        which, nth = np.repeat(np.arange(len(pairs)), pairs), _ranges(np.zeros_like(pairs), pairs)
        left, right = a[start_a[which] + nth // size_b[which]], b[start_b[which] + nth % size_b[which]]
        self.links.frombytes((left.astype(np.int64) * len(self.b_bytes) + right).tobytes())
        per_window = np.diff(np.concatenate([[0], np.cumsum(pairs)])[np.cumsum(count)], prepend=0)
        self.ends.frombytes((np.cumsum(per_window) + self.ends[-1]).tobytes())
        self.sizes.frombytes(count.tobytes())
        sides = [pc.binary_join(_lists(pa.array(ids[_ranges(start, size)]).cast(pa.string()), size), ",")
                 for ids, start, size in ((a, start_a, size_a), (b, start_b, size_b))]
        self.texts += pc.binary_join(_lists(pc.binary_join_element_wise(*sides, "|"), count), ";").to_pylist()

    def _per_document(self, used: np.ndarray, window_ends: np.ndarray) -> list[pa.Array]:
        """n_groups, n_links, groups and the distinct links with their numbers, from the windows of all documents."""
        def totals(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[window_ends], prepend=0)

        ends = np.array(self.ends)
        count = ends[used + 1] - ends[used]
        n_links = totals(count)
        width = len(self.a_bytes) * len(self.b_bytes)
        found, times = np.unique(np.array(self.links)[_ranges(ends[used], count)] + np.repeat(
            np.arange(len(n_links)), n_links) * width, return_counts=True)
        distinct = np.diff(np.searchsorted(found, np.arange(len(n_links) + 1) * width))
        texts = list(map(self.texts.__getitem__, used.tolist()))
        bounds = [0, *window_ends.tolist()]
        return [pa.array(totals(np.array(self.sizes)[used])), pa.array(n_links),
                pa.array([";".join(texts[s:e]) for s, e in zip(bounds, bounds[1:])], pa.string()),
                *(_lists(pa.array(x.astype(np.int32)), distinct)
                  for x in (*np.divmod(found % width, len(self.b_bytes)), times))]


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first, first + 1 and so on, `count` numbers for each."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(int(count.sum()))


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def align_tokens(docs: DataFrame, pair: TokenizerPair, text: str = "text") -> DataFrame:
    """`docs` without its texts, plus n_a, n_b, n_groups, n_links, groups and the links.

    groups lists the ids of A and B in order, such as `5,7|9;8|3,4`.  link_a, link_b and
    link_n are the distinct linked ids and how often each pair is linked.  NULL and empty texts, and
    texts that B can't give back exactly, count as having no tokens: zeros, '' and empty lists.
    A column with the name of a new one is replaced; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pair)
    return add_text_columns(docs, text, FIELDS, lambda: shared.value.align, keep_text=False)


def count_links(aligned: DataFrame) -> DataFrame:
    """`aligned` plus n_best and count_sum, and without its links.

    A link counts as many documents as hold it.  count_sum adds that up over all links of a
    document; n_best is the number of its links that no other link of the same A id exceeds.
    `aligned` is read several times, so it should be stored.  Counts reach the
    tasks in slices of about COUNTED_AT_ONCE links, however many there are.
    """
    held = aligned.select(F.explode(F.arrays_zip("link_a", "link_b")).alias("link")).groupBy(
        F.col("link.link_a").alias("a"), F.col("link.link_b").alias("b")).agg(F.count(F.lit(1)).alias("documents"))
    counts = stage(held.withColumn("best", F.max("documents").over(Window.partitionBy("a")) == F.col("documents")),
                   "link-counts")
    slices = max(1, -(-counts.count() // COUNTED_AT_ONCE))
    result = aligned.drop("n_best", "count_sum").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i in range(slices):
        part = counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(slices)) == i)
        result = _add_counts(result if i == 0 else stage(result, "counted-links"), part)
    return result.drop("link_a", "link_b", "link_n")


def _add_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    table = counts.toArrow()
    key = table["a"].to_numpy().astype(np.int64) << 32 | table["b"].to_numpy()
    order = np.argsort(key)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (key[order], table["documents"].to_numpy()[order], table["best"].to_numpy()[order]))

    def add(batches):
        keys, documents, best = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, times = (batch.column(n).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                           for n in ("link_a", "link_b", "link_n"))
            wanted = a << 32 | b
            at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
            times = times * (keys[at] == wanted) if len(keys) else times * 0
            ends = np.cumsum(batch.column("link_a").value_lengths().to_numpy())
            columns = dict(zip(batch.schema.names, batch.columns))
            for name, values in (("n_best", best), ("count_sum", documents)):
                sums = np.concatenate([[0], np.cumsum(times * values[at] if len(keys) else times)])
                columns[name] = pa.array(columns[name].to_numpy() + np.diff(sums[ends], prepend=0))
            yield pa.RecordBatch.from_pydict(columns)

    return aligned.mapInArrow(add, aligned.schema)
