"""Passages of benchmark items inside documents.

A prefix-filtered set join in built-in expressions only. Every item is cut
into windows of consecutive words. A document can only hold a window if it
holds the window's rarest shingle, so documents are matched by that one
alone; rarity is counted over the documents themselves. The shingle's place
bounds where the window would start, and the words there are compared with
the window's own.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.batches import one_row_per_id, rows_of, stored

# ASCII characters that part words, once A-Z are in lower case.
SEPARATORS = "".join(chr(i) for i in range(128) if chr(i) not in string.ascii_lowercase + string.digits)
SEPARATOR_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_words(text: Column | str) -> Column:
    """Runs of letters a-z (A-Z are folded), digits and non-ASCII characters, as an array."""
    text = F.btrim(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(SEPARATORS))
    return F.when(F.length(text) > 0, F.split(text, SEPARATOR_RUN)).otherwise(F.array().cast("array<string>"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 13, shingle: int = 4, text: str = "text",
                   doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """Words of ``docs`` that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item's ``text``, or the
    whole item if it has fewer. Returns one row per document: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a passage) and
    ``items`` (distinct ids of the items found, as strings in order).

    Null and empty texts have no words, on either side. Items may repeat;
    one without an id marks words but is not listed. Of documents that repeat
    an id, only that with the greatest text counts. Other columns are ignored.
    """
    docs, items = rows_of(docs, doc_id=doc_id, text=text), rows_of(items, item_id=item_id, text=text)
    docs = one_row_per_id(docs, "doc_id")
    windows = stored(_windows(items, window), "windows")
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(shingle))).distinct().collect()]
    counts = stored(docs.select("doc_id", F.size(item_words("text")).cast("long").alias("n_words")), "words")
    none = F.array().cast("array<string>")
    if not sizes:
        return counts.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    parts = _all_shingles(windows.select("window_id", "words"), sizes)
    known = stored(parts.select("shingle").distinct(), "shingles")
    found = stored(_all_shingles(docs.select("doc_id", item_words("text").alias("words")), sizes)
                   .join(known, "shingle"), "found")
    rarity = found.groupBy("shingle").agg(F.count("*").alias("times"))
    # A window with a shingle that no document has can't occur.
    rarest = (parts.join(rarity, "shingle", "left").groupBy("window_id")
              .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "at", "shingle")).alias("rarest"))
              .where("rarest.times > 0").select("window_id", "rarest.shingle", F.col("rarest.at").alias("offset")))
    places = (found.join(rarest.join(windows, "window_id"), "shingle")
              .select("doc_id", (F.col("at") - F.col("offset")).alias("start"), "words", "item_ids")
              .join(counts, "doc_id").where("start >= 0 and start + size(words) <= n_words")
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "words", "item_ids")).alias("places")))
    hits = (docs.join(places, "doc_id").select("doc_id", item_words("text").alias("own"), "places")
            .select("doc_id", F.filter("places", lambda p: F.slice("own", p.start + 1, F.size(p.words)) == p.words)
                    .alias("places"))
            .select("doc_id", _covered("places").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("places.item_ids"))).alias("items")))
    return counts.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", none).alias("items"))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows with the ids of the items that hold them."""
    last = F.greatest(F.size("words") - window, F.lit(0))
    return (items.select(F.col("item_id").cast("string"), item_words("text").alias("words")).where("size(words) > 0")
            .select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
            .select("item_id", F.slice("words", F.col("start") + 1, F.lit(window)).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("window_id", F.monotonically_increasing_id()))


def _all_shingles(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """A hash of each run of as many ``words`` as ``sizes`` say, with its place ``at``."""
    other = [c for c in rows.columns if c != "words"]
    out = None
    for size in sizes:
        names = [f"w{k}" for k in range(size)]
        shifted = [F.slice("words", k + 1, F.greatest(F.size("words") - size + 1, F.lit(0))).alias(names[k])
                   for k in range(size)]
        part = (rows.where(F.size("words") >= size)
                .select(*other, F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))
                .select(*other, "at", F.xxhash64(*(F.col("run")[n] for n in names), F.lit(size)).alias("shingle")))
        out = part if out is None else out.union(part)
    return out


def _covered(places: str) -> Column:
    """Words covered by overlapping places."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))
    ordered = F.array_sort(F.transform(places, lambda p: F.struct(p.start.alias("a"), (p.start + F.size(p.words)).alias("b"))))
    return F.aggregate(ordered, start, lambda s, p: F.struct(
        (s.total + F.greatest(p.b - F.greatest(p.a, s.reach), F.lit(0))).alias("total"),
        F.greatest(s.reach, p.b).alias("reach")), lambda s: s.total)
