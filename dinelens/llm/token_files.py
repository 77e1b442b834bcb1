"""Token ids of a corpus in flat binary files that a trainer can memory-map.

Documents are written in ascending order of doc_id.  Each part has three files:
`.ids` (unsigned 16-bit ids, or 32-bit for larger vocabularies), `.ends` (the
64-bit end of each document within the part) and `.docs` (the 64-bit doc_ids).
`manifest.json` lists the parts with the number of ids before each, a prefix sum
over part totals, so document positions are global without rewriting any part.
All numbers are little-endian.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CACHED_WORDS = 1_500_000  # about 200 bytes each
NO_DOC_ID = np.iinfo(np.int64).min
WORDS_AT_ONCE = 32_768
BYTE_SPACE = "Ġ"  # how byte-level vocabularies write a space


@dataclass
class WordEncoder:
    """A byte-level BPE tokenizer (its JSON text) that encodes each distinct word of a stream once."""

    definition: str

    @cached_property
    def tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        return Tokenizer.from_str(self.definition)

    @cached_property
    def dtype(self) -> str:
        return "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    @cached_property
    def known(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def opens_word(self) -> np.ndarray:
        """Whether an id's text begins with a space."""
        pieces = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        return np.array([bool(p) and p[0] == BYTE_SPACE for p in pieces])

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it; many words pass the tokenizer as one text."""
        out = []
        for i in range(0, len(words), WORDS_AT_ONCE):
            ids = np.frombuffer(self._ids([" " + " ".join(words[i:i + WORDS_AT_ONCE])])[0], self.dtype)
            starts = (np.flatnonzero(self.opens_word[ids]) * ids.itemsize).tolist()
            flat = ids.tobytes()
            out += [flat[a:b] for a, b in zip(starts, [*starts[1:], len(flat)])]
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts, as bytes; equal to encoding each text in one piece."""
        split = [t.split(" ") if t else [""] for t in texts]
        heads = [words.pop(0) for words in split]
        flat = list(chain.from_iterable(split))
        words = set(flat)
        fresh = words.difference(self.known)
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.known.clear()
            fresh = words
        # The tokenizer treats a run of white space as one, so a text can't be cut inside it.
        uncut = {w for w in fresh if not w or w.strip() != w}
        new = list(fresh - uncut)
        self.known.update(zip(new, self._word_ids(new)))
        found = list(map(self.known.get, flat, repeat(b"")))
        ends = list(accumulate(map(len, split), initial=0))
        bodies = [b"".join(found[a:b]) for a, b in pairwise(ends)]
        for i, words in enumerate(split):
            if heads[i][-1:].isspace() or uncut and not uncut.isdisjoint(words):
                heads[i], bodies[i] = texts[i], b""
        different = list(set(heads))
        opening = dict(zip(different, self._ids(different)))
        return [opening[head] + body for head, body in zip(heads, bodies)]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> None:
    """Writes the ids of all texts, `end_id` after each, under the new `folder`, which all executors can reach.

    `docs` has doc_id and text.  NULL texts count as empty.  Documents without a
    doc_id come first; rows that share a doc_id follow each other in text order.
    A repeated task replaces its part by the same bytes.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        encoder = spark.sparkContext.broadcast(WordEncoder(f.read()))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        parts, "doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches):
        part = f"part-{TaskContext.get().partitionId():06d}"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        attempt = f"{root}/.{part}-{uuid.uuid4().hex}"
        ends, ids, total = [], [], 0
        last = np.array([end_id], encoder.value.dtype).tobytes()
        width = len(last)
        with store.open_output_stream(f"{attempt}.ids") as out:
            for batch in batches:
                for start in range(0, batch.num_rows, 1024):
                    rows = batch.slice(start, 1024)
                    encoded = encoder.value.encode(rows.column(1).to_pylist())
                    out.write(last.join(encoded) + last)
                    sizes = np.cumsum([len(e) // width + 1 for e in encoded])
                    ends.append(sizes + total)
                    total += int(sizes[-1])
                    ids.append(rows.column(0).fill_null(NO_DOC_ID).to_numpy())
        if not ends:
            store.delete_file(f"{attempt}.ids")
            return
        for kind, values in (("ends", ends), ("docs", ids)):
            with store.open_output_stream(f"{attempt}.{kind}") as out:
                out.write(np.concatenate(values).astype("<i8").tobytes())
        for kind in ("ids", "ends", "docs"):
            store.move(f"{attempt}.{kind}", f"{root}/{part}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": [part], "tokens": [total]})

    # One row per part.
    totals = sorted(map(tuple, ordered.mapInArrow(write, "part string, tokens long").collect()))
    bases = np.cumsum([0, *(n for _, n in totals)]).tolist()
    manifest = {"dtype": encoder.value.dtype, "tokens": bases[-1],
                "parts": [{"part": p, "start": b, "tokens": n} for (p, n), b in zip(totals, bases)]}
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/manifest.json") as out:
        out.write(json.dumps(manifest).encode())


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped where the store is a mounted folder, read otherwise."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.readall(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids before it), n_tokens and ids_crc32.

    ids_crc32 is the unsigned crc32 of the document's ids as little-endian 32-bit integers.
    """
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/manifest.json") as f:
        manifest = json.loads(f.readall())
    dtype = manifest["dtype"]
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("doc_id", "start", "n_tokens", "ids_crc32")])
    parts = [(p["part"], p["start"]) for p in manifest["parts"]]

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part, base in zip(*(c.to_pylist() for c in batch.columns)):
                ids = _mapped(store, f"{root}/{part}.ids", dtype)
                ends = _mapped(store, f"{root}/{part}.ends", "<i8")
                docs = _mapped(store, f"{root}/{part}.docs", "<i8")
                for at in range(0, len(ends), 8192):
                    stop = np.array(ends[at:at + 8192])
                    start = np.concatenate([[ends[at - 1] if at else 0], stop[:-1]]).astype(np.int64)
                    crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(start, stop)]
                    doc = np.array(docs[at:at + 8192])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc, mask=doc == NO_DOC_ID), pa.array(start + base), pa.array(stop - start),
                         pa.array(crc, pa.int64())], names=schema.names)

    listed = spark.createDataFrame(parts, "part string, start long").repartition(max(1, len(parts)))
    return listed.mapInArrow(read, schema)
