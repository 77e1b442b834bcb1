"""SentencePiece encoding and decoding for whole tables.

A text is cut into words at white space, where no piece crosses, and each
distinct word of a batch is segmented once.  Words of equal length advance
together, one character at a time: rolling hashes of all substrings that end
there probe the sorted keys of the pieces, and the accepted piece becomes the
backpointer of that position.

For unigram models the best sum of scores wins.  For BPE models a piece is
accepted only if merging in score order would leave it whole beside the piece
before it; exactly one segmentation passes this test at each position, and it is
the one that the merges produce.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.llm.common import add_text_columns, int_lists

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
PROBE_BITS = 20
CACHED_WORDS = 600_000
ROWS_AT_ONCE = 1024
NEVER = np.iinfo(np.int32).max


def _hashes(words: list[str]) -> np.ndarray:
    """Rolling hashes of the prefixes of equally long words, as a matrix of len + 1 columns."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)
    out = np.zeros((len(words), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
    return out


@dataclass
class PieceModel:
    """The tables of a SentencePiece model: text pieces with scores, and ids for single bytes."""

    pieces: list[str]
    scores: np.ndarray
    ids: np.ndarray
    byte_ids: dict[int, int]
    unknown_id: int
    merges: bool
    dummy_prefix: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Reads a .model file; its normaliser must leave text as it is, as byte-fallback models do."""
        from sentencepiece import sentencepiece_model_pb2
        with open(path, "rb") as f:
            proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        norm = proto.normalizer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces:
            raise ValueError("only models with the identity normaliser can be decoded exactly")
        normal, byte, user = proto.SentencePiece.NORMAL, proto.SentencePiece.BYTE, proto.SentencePiece.USER_DEFINED
        text = [(i, p) for i, p in enumerate(proto.pieces) if p.type in (normal, user)]
        return cls([p.piece for _, p in text], np.array([p.score for _, p in text]), np.array([i for i, _ in text]),
                   {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == byte},
                   next(i for i, p in enumerate(proto.pieces) if p.type == proto.SentencePiece.UNKNOWN),
                   proto.trainer_spec.model_type == proto.trainer_spec.BPE, norm.add_dummy_prefix)

    def __post_init__(self) -> None:
        self.lengths = np.array([len(p) for p in self.pieces])
        self.longest = int(self.lengths.max(initial=1))
        self.powers = np.array([pow(int(BASE), i, 1 << 64) for i in range(self.longest + 1)], np.uint64)
        keys = np.zeros(len(self.pieces), np.uint64)
        for n in np.unique(self.lengths):
            at = np.flatnonzero(self.lengths == n)
            keys[at] = _hashes([self.pieces[i] for i in at])[:, -1]
        self.order = np.argsort(keys)
        self.keys = np.append(keys[self.order], ~np.uint64(0))
        self.order = np.append(self.order, -1).astype(np.int32)
        self.known: dict[str, bytes] = {}  # segmented words, kept from task to task
        self.own_keys = keys
        self.seen = np.zeros(1 << PROBE_BITS, bool)
        self.seen[self._slot(keys)] = True
        # No piece has a space mark behind another character: words can be cut before their marks.
        self.cut = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
                              else "(?s).+")
        if self.merges:
            self._learn_splits()

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - PROBE_BITS)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each hash, or -1."""
        out = np.full(len(keys), -1, np.int32)
        maybe = np.flatnonzero(self.seen[self._slot(keys)])
        wanted = keys[maybe]
        at = np.searchsorted(self.keys, wanted)
        out[maybe] = np.where(self.keys[at] == wanted, self.order[at], -1)
        return out

    def _learn_splits(self) -> None:
        """For each piece, when it is merged (0: a single character) and its last two parts.

        Parts are pieces; a piece that the merges never produce whole is made unreachable.
        """
        by_text = {p: i for i, p in enumerate(self.pieces)}
        rank = np.unique(-self.scores, return_inverse=True)[1].astype(np.int32) + 1
        self.rank = rank
        self.merged_at = np.where(self.lengths == 1, 0, rank).astype(np.int32)
        self.left = np.zeros(len(self.pieces), np.int32)
        self.right = np.zeros(len(self.pieces), np.int32)
        self.reachable = np.ones(len(self.pieces), bool)
        for i, piece in enumerate(self.pieces):
            parts = list(piece)
            while len(parts) > 2:
                joins = [(rank[j], k) for k in range(len(parts) - 1)
                         if (j := by_text.get(parts[k] + parts[k + 1])) is not None]
                if not joins:
                    break
                k = min(joins)[1]
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 2 and all(p in by_text for p in parts):
                self.left[i], self.right[i] = by_text[parts[0]], by_text[parts[1]]
            elif len(parts) > 1:
                self.reachable[i] = False

    @cached_property
    def _tested(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(1 << PROBE_BITS, -1, np.int64), np.zeros(1 << PROBE_BITS, bool)

    def fits(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """`stays` with its latest answers kept, since few pairs make up most of a text."""
        pairs, answers = self._tested
        pair = (before.astype(np.int64) + 1) * len(self.pieces) + piece
        slot = self._slot(pair.view(np.uint64)).astype(np.int64)
        out = answers[slot]
        new = np.flatnonzero(pairs[slot] != pair)
        if len(new):
            out[new] = self.reachable[piece[new]] & self.stays(before[new], piece[new])
            pairs[slot[new]] = pair[new]
            answers[slot[new]] = out[new]
        return out

    def stays(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves `piece` apart from the piece `before` it (-1: none or an unknown character).

        Goes back in time: the later of the two merges is undone, which brings two
        smaller parts together; if those would have merged first, the pair can't arise.
        """
        ok = np.ones(len(piece), bool)
        at = np.flatnonzero(before >= 0)
        x, y = before[at], piece[at]
        limit = np.full(len(at), NEVER, np.int32)
        while len(at):
            size = self.lengths[x] + self.lengths[y]
            short = size <= self.longest
            joint = np.full(len(at), -1, np.int32)
            joint[short] = self.find(self.own_keys[x[short]] * self.powers[self.lengths[y[short]]]
                                     + self.own_keys[y[short]])
            breaks = (joint >= 0) & (self.rank[joint] < limit)
            ok[at[breaks]] = False
            first, second = self.merged_at[x], self.merged_at[y]
            go = ~breaks & ((first > 0) | (second > 0))
            at, x, y, first, second = at[go], x[go], y[go], first[go], second[go]
            undo_left = first > second
            # Of equal merges the one further left comes first.
            limit = np.where(undo_left, first, second + 1)
            x, y = np.where(undo_left, self.right[x], x), np.where(undo_left, y, self.left[y])
        return ok

    def segment(self, words: list[str]) -> list[bytes]:
        """Piece ids (as int32 bytes) of equally long words."""
        prefix = _hashes(words)
        n, length = len(words), len(words[0])
        step = np.ones((length + 1, n), np.int32)  # length of the last piece before each position
        last = np.full((length + 1, n), -1, np.int32)
        best = np.zeros((length + 1, n))
        unknown = (self.scores.min() if len(self.scores) else 0) - 10
        for i in range(1, length + 1):
            open_rows = np.arange(n)
            if not self.merges:
                best[i] = -np.inf
            for size in range(min(i, self.longest), 0, -1):
                found = self.find(prefix[open_rows, i] - prefix[open_rows, i - size] * self.powers[size])
                hit = np.flatnonzero(found >= 0)
                rows, piece = open_rows[hit], found[hit]
                if self.merges:
                    # One piece always fits, so a last character needs no test.
                    if size > 1:
                        fits = np.flatnonzero(self.fits(last[i - size, rows], piece))
                        rows, piece, hit = rows[fits], piece[fits], hit[fits]
                        if len(rows):
                            left = np.ones(len(open_rows), bool)
                            left[hit] = False
                            open_rows = open_rows[left]
                else:
                    total = best[i - size, rows] + self.scores[piece]
                    better = total > best[i, rows]
                    rows, piece = rows[better], piece[better]
                    best[i, rows] = total[better]
                step[i, rows], last[i, rows] = size, piece
                if not len(open_rows):
                    break
            if not self.merges:
                lost = np.flatnonzero(best[i] < best[i - 1] + unknown)
                step[i, lost], last[i, lost], best[i, lost] = 1, -1, best[i - 1, lost] + unknown
        return self._walk_back(words, step, last)

    def _walk_back(self, words: list[str], step: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Follows the backpointers of all words together; unknown characters become bytes."""
        n, length = len(words), len(words[0])
        chain = np.full((n, length), -2, np.int64)
        position = np.full(n, length)
        rows = np.arange(n)
        while len(rows):
            at = position[rows]
            piece = last[at, rows]
            chain[rows, at - 1] = np.where(piece >= 0, self.ids[piece] if len(self.ids) else 0, -1)
            position[rows] = at - step[at, rows]
            rows = rows[position[rows] > 0]
        out = []
        odd = (chain == -1).any(axis=1)
        used = chain > -2
        flat = chain[used].astype("<i4").tobytes()
        ends = np.cumsum(used.sum(axis=1)) * 4
        start = 0
        for i, end in enumerate(ends.tolist()):
            out.append(self._with_bytes(words[i], chain[i]) if odd[i] else flat[start:end])
            start = end
        return out

    def _with_bytes(self, word: str, chain: np.ndarray) -> bytes:
        ids: list[int] = []
        for i, found in enumerate(chain.tolist()):
            if found == -1:
                fallback = [self.byte_ids.get(b, self.unknown_id) for b in word[i].encode()]
                if self.byte_ids:
                    ids += fallback
                elif ids[-1:] != [self.unknown_id]:  # neighbours without a piece share one unknown
                    ids.append(self.unknown_id)
            elif found >= 0:
                ids.append(found)
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Piece ids of whole texts as int32 bytes; NULL and empty texts have none."""
        cache = self.known
        split = [self.cut.findall(SPACE * self.dummy_prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        fresh = set().union(*split).difference(cache)
        if len(cache) + len(fresh) > CACHED_WORDS:
            cache.clear()
            fresh = set().union(*split)
        by_length: dict[int, list[str]] = {}
        for w in fresh:
            by_length.setdefault(len(w), []).append(w)
        for words in by_length.values():
            # Wide enough to vectorise, small enough that one length can't fill the memory.
            most = max(1, 2_000_000 // len(words[0]))
            for i in range(0, len(words), most):
                cache.update(zip(words[i:i + most], self.segment(words[i:i + most])))
        return [b"".join(map(cache.__getitem__, words)) for words in split]

    @cached_property
    def as_bytes(self) -> np.ndarray:
        """The bytes of each id."""
        table = {int(i): p.replace(SPACE, " ").encode() for i, p in zip(self.ids, self.pieces)}
        table |= {i: bytes([b]) for b, i in self.byte_ids.items()} | {self.unknown_id: " ⁇ ".encode()}
        return np.array([table.get(i) for i in range(max(table) + 1)], object)

    def decode(self, ids: np.ndarray | list[int] | None) -> str:
        """The text of piece ids.  Bytes that form no character become replacement characters."""
        if ids is None or not len(ids):
            return ""
        text = b"".join(self.as_bytes[ids].tolist()).decode(errors="replace")
        return text[1:] if self.dummy_prefix and text[:1] == " " else text


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text", name: str = "pieces") -> DataFrame:
    """`docs` plus the array column `name`: the piece ids of each whole text (empty for NULL and empty texts)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        return lambda texts: [int_lists(shared.value.encode(texts))]

    return add_text_columns(docs, text, T.StructType([T.StructField(name, T.ArrayType(T.IntegerType()))]),
                            prepare, ROWS_AT_ONCE)


def decode_pieces(docs: DataFrame, model: PieceModel, pieces: str = "pieces", name: str = "decoded") -> DataFrame:
    """`docs` plus the text `name` that its piece ids stand for (NULL ids: an empty text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(pieces).alias("__pieces"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(name, T.StringType())])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                lists = part.column(len(kept))
                ids, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
                texts = [shared.value.decode(ids[a:b]) for a, b in pairwise(ends)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)
