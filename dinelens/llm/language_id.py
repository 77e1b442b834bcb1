"""Language identification by compression.

A text is written in the language whose sample helps a compressor most.  For
each language a bounded sample of labelled text becomes a zstandard raw-content
dictionary; every text is compressed with each dictionary, piece by piece, and
the language with the smallest total wins, corrected for its dictionary's length.
Pieces keep the dictionary useful over a long text, which would otherwise serve as
its own dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinelens.llm.common import add_text_columns

UNDETERMINED = "und"
PIECE_BYTES = 1024
SHORT_BYTES = 400
#: Bytes by which a language must lag for its odds to fall by e, for the score.
BYTES_PER_NAT = 3.0
#: Sampled texts, over all languages, on which offsets are measured.
MEASURED_TEXTS = 1000
FIELDS = T.StructType([
    T.StructField("lang_pred", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("narrow", T.BooleanType()),
])


@dataclass
class Dictionary:
    """Sample text of one language, and the share of its bytes that a foreign text saves at that length."""

    content: bytes
    offset: float = 0.0


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       sample_rows: int = 1000, chars_per_row: int = 800,
                       dictionary_bytes: int = 250_000) -> dict[str, Dictionary]:
    """One raw-content dictionary per language, from at most `sample_rows` different labelled texts each.

    Each sampled text gives `chars_per_row` characters from a place drawn by its hash,
    so openings that many texts share don't fill the dictionary.  Texts are drawn by
    hash too: the sample spreads over the table and a rerun draws the same.  A
    language with little text gets a short dictionary; the others keep theirs of up
    to `dictionary_bytes`.  Dictionaries come in order of their language's frequency.
    """
    places = F.greatest(F.length(text) - chars_per_row, F.lit(0)) + 1
    place = (F.pmod(F.xxhash64(text), places) + 1).cast("int")
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.lower(F.substr(F.col(text), place, F.lit(chars_per_row))).alias("text"),
        F.xxhash64(text).alias("drawn"))
    counts = {r[0]: (r[1], r[2]) for r in rows.groupBy("lang").agg(
        F.count(F.lit(1)), F.approx_count_distinct("drawn")).collect()}
    if not counts:
        return {}
    # A hash filter first, so that the ranking below sorts a few texts of each language only.
    chance = F.create_map(*(F.lit(x) for k, (_, n) in counts.items() for x in (k, min(1.0, 3.0 * sample_rows / n))))
    picked = rows.where((F.pmod("drawn", F.lit(1_000_000)) / 1e6) < chance[F.col("lang")]).distinct()
    ranked = picked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "text")))
    samples: dict[str, list[str]] = {}
    for r in ranked.where(F.col("rank") <= sample_rows).orderBy("lang", "rank").collect():
        samples.setdefault(r["lang"], []).append(r["text"])
    return _measure_offsets({k: samples[k] for k in sorted(samples, key=lambda k: (-counts[k][0], k))},
                            dictionary_bytes)


def _measure_offsets(samples: dict[str, list[str]], dictionary_bytes: int) -> dict[str, Dictionary]:
    """Dictionaries of the samples with their offsets.

    A long dictionary changes the size of any text, whatever its language.  The
    median saving on texts of other languages measures that; it may be negative.
    Dictionaries whose lengths are within a power of two share the mean, so that
    only length is corrected for.
    """
    found = {k: Dictionary(" ".join(v).encode()[:dictionary_bytes]) for k, v in samples.items()}
    each = max(2, MEASURED_TEXTS // len(samples))
    texts = [(k, t.encode()[:PIECE_BYTES]) for k, v in samples.items() for t in v[:each]]
    plain = _compressor(b"")
    alone = [len(plain.compress(t)) for _, t in texts]
    alike: dict[int, list[float]] = {}
    for name, dictionary in found.items():
        compressor = _compressor(dictionary.content)
        saved = [(size - len(compressor.compress(t))) / len(t) for (k, t), size in zip(texts, alone) if k != name]
        alike.setdefault(len(dictionary.content).bit_length(), []).append(float(np.median(saved)) if saved else 0.0)
    for dictionary in found.values():
        dictionary.offset = float(np.mean(alike[len(dictionary.content).bit_length()]))
    return found


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=19, hash_log=17, chain_log=17, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_dict_id=0)
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    sample = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    sample.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=sample)


def identify_languages(docs: DataFrame, dictionaries: dict[str, Dictionary], text: str = "text",
                       min_score: float = 0.5) -> DataFrame:
    """`docs` plus lang_pred, score (0 to 1) and narrow (true: the choice is too close to trust).

    Texts that are NULL or hold no letter get `und`, score 0 and narrow.  Without
    any dictionary all texts get `und`, and those with letters aren't narrow.  The
    score is the winner's share of the odds; it is at most 0.5 when two languages
    compress a text equally well, and such ties go to the one learned first,
    which learn_dictionaries makes the most frequent.
    """
    def prepare():
        names, compressors = list(dictionaries), [_compressor(d.content) for d in dictionaries.values()]
        offsets = np.array([d.offset for d in dictionaries.values()])

        def classify(value: str | None) -> tuple[str, float, bool]:
            if not value or not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0, True
            if not names:
                return UNDETERMINED, 0.0, False
            pieces = _pieces(value.lower().encode())
            sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors], dtype=float)
            sizes += offsets * sum(map(len, pieces))
            best = int(sizes.argmin())
            views = len(pieces) if len(value) < SHORT_BYTES else 1
            score = 1 / np.exp((sizes[best] - sizes) / views ** 0.5 / BYTES_PER_NAT).sum()
            return names[best], float(score), bool(len(names) > 1 and score <= min_score)

        def compute(texts: list[str | None]) -> list[pa.Array]:
            found = [classify(t) for t in texts]
            return [pa.array([f[i] for f in found], kind)
                    for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return compute

    return add_text_columns(docs, text, FIELDS, prepare)


def _pieces(data: bytes) -> list[bytes]:
    """The pieces to compress.

    A short text is taken several times, from each of its first words on, since
    whole bytes are too coarse a measure for it.  The run of zeros behind it makes
    sure that the compressor keeps its output, however little the text itself gains.
    """
    if len(data) >= SHORT_BYTES:
        return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    words = data.split()
    return [b" " + b" ".join(words[i:]) + bytes(64) for i in range(min(8, len(words)))]
