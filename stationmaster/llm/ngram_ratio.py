"""Quality rules with a hashed n-gram likelihood ratio, in built-in functions only.

Every document first passes simple rules on its words.  Then it is judged by how much likelier its
n-grams are under a model of trusted documents than under one of the whole corpus.  The n-grams are all
words, all pairs of neighbouring words, and the last three characters of each word.  Pairs tell sentences
from shuffled words; endings tell prose from symbols, shouting and tables in any language, also where the
words themselves are new to both models.  All are hashed into the same buckets, each model
is the multinomial of its bucket counts, and the log-likelihood ratio per n-gram must reach a threshold.
The corpus model counts every document, the trusted one every trusted document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationmaster.llm.text import let, whole, words

BUCKETS = 8192
#: Bits in one segment of a filter, as `bitmap_construct_agg` makes them, and ids for which it has room.
_SEGMENT, _SEGMENT_IDS = 1 << 15, 1 << 10


def _buckets(w: Column, buckets: int) -> Column:
    """Buckets of all n-grams of the words `w`."""
    place = lambda *x: F.pmod(F.xxhash64(*x), F.lit(buckets)).cast("int")
    pairs = F.transform(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: place(w[i], x))
    return F.concat(F.transform(w, lambda x: place(x)), pairs, F.transform(w, lambda x: place(F.right(x, F.lit(3)), F.lit(3))))


def _maybe(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """`rows` with `name`: true where `id` is among `ids`, and for one in thirty others.

    A filter of four bytes for each of the ids goes to every task.
    """
    bits = (ids.count() // _SEGMENT_IDS + 1) * _SEGMENT
    place = F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(bits))  # other filters err for other ids
    segment, at = F.shiftright(place, 15), place.bitwiseAND(_SEGMENT - 1).cast("int")
    filled = ids.groupBy(segment.alias("_segment")).agg(F.bitmap_construct_agg(at.cast("bigint")).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    out = rows.join(F.broadcast(filled), segment == F.col("_segment"), "left")
    return out.withColumn(name, F.coalesce(F.getbit(byte, at.bitwiseAND(7)) == 1, F.lit(False))).drop("_segment", "_bits")


def mark_trusted(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`id`, `text` and `trusted` of every document, which stays in its task.

    A filter finds the trusted ids and some others.  A second one, of those others, settles all but a
    thirtieth of the trusted ids, and only these are sent to each task as they are.
    """
    ids = trusted.select(F.col(key).cast(docs.schema[key].dataType).alias("id")).where("id is not null").distinct()
    rows = docs.select(F.col(key).alias("id"), whole(text).alias("text"))
    others = _maybe(rows.select("id"), ids, "_listed").where("_listed").select("id").join(ids, "id", "left_anti")
    unsettled = _maybe(ids, others, "_doubtful").where("_doubtful").select("id", F.lit(True).alias("_sure"))
    marked = _maybe(_maybe(rows, ids, "_listed"), others, "_doubtful").join(F.broadcast(unsettled), "id", "left")
    sure = F.col("_listed") & (~F.col("_doubtful") | F.coalesce("_sure", F.lit(False)))
    return marked.select("id", "text", sure.alias("trusted"))


def log_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = BUCKETS) -> list[float]:
    """log(trusted share / corpus share) of each bucket, smoothed by half an n-gram.

    `trusted` holds the ids of trusted documents; NULL and repeated ids add nothing.
    Returns `buckets` numbers, whatever the size of the corpus.
    """
    grams = mark_trusted(docs, trusted, key, text).select("trusted", F.explode(let(words(F.col("text")), lambda w: _buckets(w, buckets))).alias("b"))
    counts = {r["b"]: (r["t"], r["n"]) for r in grams.groupBy("b").agg(F.count_if("trusted").alias("t"), F.count(F.lit(1)).alias("n")).collect()}
    t, n = (sum(x[k] for x in counts.values()) + 0.5 * buckets for k in (0, 1))
    return [math.log((counts.get(b, (0, 0))[0] + 0.5) / t) - math.log((counts.get(b, (0, 0))[1] + 0.5) / n) for b in range(buckets)]


def _llr(w: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the n-grams of the words `w`, 0 without any."""
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    return F.aggregate(_buckets(w, len(ratios)), F.lit(0.0), lambda s, b: s + table[b]) / F.greatest(3 * F.size(w) - 1, F.lit(1))


def _repeated_window_words(w: Column, size: int) -> Column:
    """Words covered by windows of `size` words that occur twice or more in the text.

    Windows are compared by a 64-bit hash.  Where any two agree they are sorted to find all repeated
    ones; each adds its words that the next repeated window does not cover.
    """
    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(size), F.coalesce(F.try_element_at(at, i + 2), p + size) - p))
        return F.aggregate(steps, F.lit(0), lambda s, x: s + x)

    def repeated(s: Column) -> Column:
        same = lambda e, i: (F.get(s, i - 1)["h"].eqNullSafe(e["h"])) | (F.get(s, i + 1)["h"].eqNullSafe(e["h"]))
        return F.sort_array(F.transform(F.filter(s, same), lambda e: e["i"]))

    def count(h: Column) -> Column:
        ordered = lambda: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(let(ordered(), repeated), covered))

    def windows(v: Column) -> Column:
        return F.transform(F.slice(v, size, F.greatest(F.size(v) - (size - 1), F.lit(0))), lambda x, i: F.xxhash64(*[v[i + k] for k in range(size - 1)], x))

    return let(let(F.transform(w, lambda x: F.xxhash64(x)), windows), count)


def word_rules(docs: DataFrame, text: str = "text", ratios: list[float] | None = None, window: int = 5, min_words: int = 10, max_repeat_pct: int = 20) -> DataFrame:
    """Every row with its word figures and `base_failed`.

    n_words; word_chars, the characters in words; n_symbols of `#*$%&|<>`; n_dup_lines, lines with a word
    that equal an earlier one; n_repeat_words, words in windows of `window` words found more than once.
    A document fails with fewer than `min_words` words or more than `max_repeat_pct` % repeated ones, so
    NULL and empty texts fail.  With `ratios` there is also `llr`.
    """
    t = whole(text)
    filled = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    figures = let(words(t), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        _repeated_window_words(w, window).cast("bigint").alias("n_repeat_words"),
        *([] if ratios is None else [_llr(w, ratios).alias("llr")]),
    ))
    out = docs.withColumn("_f", figures).select("*", "_f.*").drop("_f")
    out = out.withColumn("n_symbols", F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("bigint"))
    out = out.withColumn("n_dup_lines", let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))
    return out.withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")))


def judge(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = -0.5) -> DataFrame:
    """Every row with its word figures, `base_failed`, `llr` and `kept`.

    Without any trusted document the two models agree and only the word rules decide.
    """
    ratios = log_ratios(docs, trusted, key, text)
    return word_rules(docs, text, ratios).withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= threshold))
