"""Finds and removes benchmark passages in training documents.

The word windows of all benchmark items form a broadcast hash set. One scan cuts
every document into windows of the same lengths and looks each one up; a hash hit
counts only if the words themselves are equal. Everything is built from DataFrame
functions.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; the
case of A-Z does not matter. An item with fewer words than a window is one window of
its own length. Documents and items without words, null texts included, match
nothing. Rows that repeat an id or have none are judged by their own text.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import saved

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SET_BYTES = 64 << 20


def _raw_words(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_WORD), F.lit(0))


def words(text: str) -> Column:
    """The words of a text column with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every distinct window of the items: its words (``gram``) and the ``items`` that hold it.

    An item without an id marks documents but is not listed.
    """
    items = benchmark.select(F.col(id_col).alias("item"), words(text_col).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    grams = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("gram"))
    return grams.groupBy("gram").agg(F.collect_set("item").alias("items"))


def _row_key(id_col: str, text_col: str) -> Column:
    """Names a row by its id and text, so that repeated or missing ids need no numbering."""
    digest = F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    return F.concat(digest, F.coalesce(F.col(id_col).cast("string"), F.lit("")))


def _matches(rows: DataFrame, grams: DataFrame, lengths: list[int]) -> DataFrame:
    """``key, spans, items`` of the rows (``key, words``) that hold any of ``grams``."""
    # The outer form spares a filter on the number of words, which would cut every text twice.
    starts = rows.select("key", "words", F.posexplode_outer("words").alias("start", "word"))
    spans = starts.select("key", "words", "start", F.explode(F.array(*map(F.lit, lengths))).alias("length"))
    gram = F.slice("words", F.col("start") + 1, F.col("length")).alias("gram")
    windows = spans.where(F.col("start") + F.col("length") <= F.size("words")).select("key", "start", "length", gram)
    return (
        windows.join(F.broadcast(grams), "gram")
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"),
            F.collect_set("items").alias("items"),
        )
    )


def _merged(spans: Column) -> Column:
    """Sorted spans with those that overlap or touch joined."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        meets = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``benchmark_spans`` and ``benchmark_items``.

    ``benchmark_spans`` are the stretches of words, numbered from 0, that lie in a
    window of the benchmark, the end exclusive; ``benchmark_items`` are the ids of the
    items found. Columns of these names in ``docs`` are replaced.

    The set is broadcast in parts of about 64 MB, one scan for each, so its
    size has no limit.
    """
    grams = saved(benchmark_windows(benchmark, window, item_id_col, item_text_col), "benchmark-windows")
    by_length = grams.groupBy(F.size("gram")).agg(F.sum(F.octet_length(F.concat_ws(" ", "gram")) + 8 * F.size("items"))).collect()
    lengths, parts = sorted(r[0] for r in by_length), sum(r[1] for r in by_length) // _SET_BYTES + 1
    key = next(name for name in ("key" + "_" * i for i in range(len(docs.columns) + 1)) if name not in docs.columns)
    spans, items = "array<struct<start:int,end:int>>", benchmark.schema[item_id_col].dataType.simpleString()
    if lengths:
        rows = docs.select(_row_key(id_col, text_col).alias("key"), words(text_col).alias("words"))
        if parts == 1:
            found = _matches(rows, grams, lengths)
        else:
            in_part = F.pmod(F.xxhash64("gram"), F.lit(parts))
            each = [saved(_matches(rows, grams.where(in_part == part), lengths), "benchmark-matches") for part in range(parts)]
            found = reduce(DataFrame.unionByName, each).groupBy("key").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")])
        matches = found.select(
            F.col("key").alias(key),
            _merged(F.col("spans")).alias("benchmark_spans"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("benchmark_items"),
        )
        # Rows that repeat both id and text share one row of matches.
        joined = docs.drop("benchmark_spans", "benchmark_items").withColumns({"n_words": F.size(words(text_col)), key: _row_key(id_col, text_col)})
        marked = joined.join(matches, key, "left").drop(key)
    else:
        marked = docs.withColumns({"n_words": F.size(words(text_col)), "benchmark_spans": F.lit(None), "benchmark_items": F.lit(None)})
    return marked.withColumns({
        "benchmark_spans": F.coalesce(F.col("benchmark_spans").cast(spans), F.array().cast(spans)),
        "benchmark_items": F.coalesce(F.col("benchmark_items").cast(f"array<{items}>"), F.array().cast(f"array<{items}>")),
    })


def without_benchmark(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, id_col: str = "doc_id",
                      text_col: str = "text", **options) -> DataFrame:
    """``docs`` without benchmark passages: matched words are cut from the texts.

    With ``whole_documents`` the documents that hold any are dropped instead. What
    stands before a cut word goes with it; all other characters and columns stay as
    they are. ``options`` are those of ``contamination``.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = contamination(rows, benchmark, **options)
    if whole_documents:
        return marked.where(F.size("benchmark_spans") == 0).select("row.*")
    between = F.split("text", _WORD, -1)
    cut = lambda i: F.exists("benchmark_spans", lambda s: (s["start"] <= i) & (i < s["end"]))
    kept = F.zip_with(
        F.slice(between, 1, F.size(between) - 1),
        F.transform(_raw_words("text"), lambda w, i: F.when(~cut(i), w)),
        lambda gap, word: F.coalesce(F.concat(gap, word), F.lit("")),
    )
    text = F.concat(F.array_join(kept, ""), F.element_at(between, -1))
    row = F.col("row").withField(text_col, F.when(F.size("benchmark_spans") > 0, text).otherwise(F.col("text")))
    return marked.select(row.alias("row")).select("row.*")
