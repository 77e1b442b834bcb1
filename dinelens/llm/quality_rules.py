"""Rules that reject low-quality texts, as a cascade of native column expressions.

A rule is a condition over the text measures.  Rules are tried one after the
other and a text leaves at the first that rejects it, so order decides the cost.
The order comes from a sample of whole texts: each rule's share of rejections
divided by its measured time, that of the measures it needs included.  Every order
gives the same verdicts.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.session import stage

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK), lambda w: w != "")


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_window_words(df: DataFrame, words: str, name: str) -> DataFrame:
    """`df` plus `name`: how many words lie in a window of WINDOW words that occurs twice or more in the text.

    Windows are sorted by hash, so equal ones become neighbours: the work follows
    the text's length, not its square.
    """
    word = F.col(words)
    hashes = df.withColumn("__hashes", F.transform(word, lambda w: F.xxhash64(w)))
    h = F.col("__hashes")
    starts = F.when(F.size(word) >= WINDOW, F.sequence(F.lit(0), F.size(word) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    windows = hashes.withColumn("__windows", F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW))).alias("h"), i.alias("i")))))
    w = F.col("__windows")
    twins = windows.withColumn("__twins", F.sort_array(F.transform(F.filter(w, lambda x, k: (
        F.coalesce(F.get(w, k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(w, k + 1)["h"] == x["h"], F.lit(False)))), lambda x: x["i"])))
    t = F.col("__twins")
    # Each window adds its words up to the start of the next repeated window.
    fresh = F.transform(t, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(t, k + 1) - i, F.lit(WINDOW))))
    return twins.withColumn(name, F.aggregate(fresh, F.lit(0).cast("long"), lambda a, x: a + x)).drop(
        "__hashes", "__windows", "__twins")


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` plus n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    Words are runs without ASCII white space.  A NULL text has none.  Columns of
    `docs` with these names are replaced.
    """
    value = F.col(text)
    words = docs.withColumn("__words", _words(value))
    counted = repeated_window_words(words, "__words", "n_repeat_words")
    return counted.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.coalesce(F.regexp_count(value, F.lit(SYMBOLS)), F.lit(0)).cast("long"),
        "n_dup_lines": _duplicate_lines(value).cast("long"),
    }).drop("__words")


def default_rules(text: str = "text") -> dict[str, Column]:
    """Conditions that reject a text, by name, over the text and the measures of measure_texts."""
    value = F.coalesce(F.col(text), F.lit(""))
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "long_words": F.col("word_chars") > 25 * F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") * 2 > F.size(F.split(value, "\n")),
        "capitals": F.regexp_count(value, F.lit(r"\p{Lu}")) * 5 > F.length(value) * 2,
        "exclamations": F.regexp_count(value, F.lit("!")) * 4 > F.col("n_words"),
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], text: str = "text", sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second on a sample of about `sample_rows` texts, best first.

    Each rule runs on the sampled texts themselves and takes only the measures it
    needs.  The time of a plain pass over the sample is subtracted.
    """
    total = docs.count()
    if not total:
        return sorted(rules)
    sample = stage(docs.select(text).sample(min(1.0, sample_rows / total), seed=7), "rule-sample")
    measured = measure_texts(sample, text)

    def run(condition: Column) -> tuple[int, float]:
        begun = time.perf_counter()
        rejected = measured.agg(F.count_if(condition)).first()[0]
        return rejected, time.perf_counter() - begun

    pass_over = F.length(text) < 0
    run(pass_over)  # the first job also pays for opening the files
    plain = run(pass_over)[1]
    gain = {}
    for name in sorted(rules):
        rejected, seconds = run(rules[name])
        gain[name] = (rejected + 0.5) / max(seconds - plain, 0.001)
    return sorted(rules, key=lambda r: (-gain[r], r))


def apply_rules(measured: DataFrame, rules: dict[str, Column], order: list[str],
                settled: Column | None = None) -> DataFrame:
    """`measured` plus rejected_by: the first rule in `order` that rejects the text, or NULL if it stays.

    Later conditions are not evaluated once one has rejected a text, and none is
    where `settled` holds: these texts get NULL.  A condition that is NULL doesn't
    reject.  NULL and empty texts have all measures at zero, so no default rule
    rejects them.
    """
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    if settled is not None:
        verdict = F.when(settled, F.lit(None)).otherwise(verdict)
    return measured.withColumn("rejected_by", verdict)
