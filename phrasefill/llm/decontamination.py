"""Finding benchmark items inside documents.

An item counts as contained when at least ``containment`` of its distinct
five-word shingles occur in the document. Long documents make the Jaccard
similarity useless, so the search samples the items only: of an item with n
shingles the k with the smallest hashes are kept (its MinHash sketch), and
documents holding any of them become candidates. Items are partitioned by size
and k grows with the partition: it is one more than the number of shingles the
largest item there may miss, so no contained item escapes. Candidates are then
checked by the exact share of shingles in common.

Words are runs of letters and digits, lower-cased. Defined cases: items shorter
than five words are one shingle of all their words; items and documents without
words never match. A null text is empty. Repeated items are found each time,
repeated rows of a document once. Rows with a null id take no part. Extra
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasefill.llm.rows import text_hash
from phrasefill.llm.storage import saved

SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """The words of a text, lower-cased."""
    cleaned = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(cleaned, " "), lambda w: w != "")


def shingles(word_list: Column, length: Column | int) -> Column:
    """All runs of ``length`` words, joined by spaces."""
    length = F.lit(length) if isinstance(length, int) else length

    def runs(listed):
        starts = F.when(F.size(listed) >= length, F.sequence(F.lit(1), F.size(listed) - length + 1))
        return F.coalesce(F.transform(starts, lambda i: F.array_join(F.slice(listed, i, length), " ")),
                          F.array().cast("array<string>"))

    # As the variable of a function the list is made once, not again for every run.
    return F.flatten(F.transform(F.array(word_list), runs))


def item_shingles(items: DataFrame) -> DataFrame:
    """``item_id, item_shingles`` (distinct) and their length in words."""
    length = F.least(F.size("item_words"), F.lit(SHINGLE_WORDS))
    return (items.where(F.col("item_id").isNotNull())
            .select("item_id", words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
            .select("item_id", length.alias("shingle_words"),
                    F.array_distinct(shingles(F.col("item_words"), length)).alias("item_shingles")))


def sketches(items: DataFrame, containment: float) -> DataFrame:
    """The sampled shingle hashes of each item: ``item_id, shingle_words, shingle_hash``.

    Partition p holds the items with 2**p to 2**(p+1) - 1 shingles.
    """
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("item_shingles"))) + 1) - 1
    k = (F.floor(largest * F.lit(1 - containment) + 1e-9) + 1).cast("int")
    hashes = F.sort_array(F.transform("item_shingles", lambda s: F.xxhash64(s)))
    return items.select("item_id", "shingle_words", F.explode(F.slice(hashes, 1, k)).alias("shingle_hash"))


def find_contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Every pair of a document and an item it contains:
    ``doc_id, item_id, shared_shingles, item_shingles, containment``."""
    test = saved(item_shingles(items), "benchmark_shingles")
    sampled = saved(sketches(test, containment), "benchmark_sketches")
    lengths = sorted(r[0] for r in test.select("shingle_words").distinct().collect())  # five at most
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    found = None
    split = texts.select("doc_id", words(F.col("text")).alias("doc_words"))
    for length in lengths or [SHINGLE_WORDS]:
        hashed = split.select("doc_id", F.explode(F.transform(
            shingles(F.col("doc_words"), length), lambda s: F.xxhash64(s))).alias("shingle_hash"))
        hits = hashed.join(sampled.where(F.col("shingle_words") == length), "shingle_hash").select("doc_id", "item_id")
        found = hits if found is None else found.union(hits)
    candidates = saved(found.distinct(), "contamination_candidates")

    wanted = candidates.join(test, "item_id").withColumnRenamed("doc_id", "candidate_id")
    in_doc = F.array_intersect("item_shingles", shingles(F.col("doc_words"), F.col("shingle_words")))
    # Few documents are candidates, so only their texts are moved.
    needed = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    checked = (needed.join(wanted, F.col("doc_id") == F.col("candidate_id"))
               .withColumn("doc_words", words(F.col("text")))
               .select("doc_id", "item_id", F.size(in_doc).alias("shared_shingles"),
                       F.size("item_shingles").alias("item_shingles")))
    share = F.col("shared_shingles") / F.col("item_shingles")
    return (checked.where(share >= containment - 1e-9).groupBy("doc_id", "item_id", "item_shingles")
            .agg(F.max("shared_shingles").alias("shared_shingles"))
            .select("doc_id", "item_id", "shared_shingles", "item_shingles", share.alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, whatever their id."""
    texts = docs.select(text_hash(F.col("text")).alias("doc_id"), "text")
    leaks = find_contained_items(texts, items, containment).select(F.col("doc_id").alias("leaked_hash")).distinct()
    return docs.join(leaks, text_hash(docs["text"]) == leaks["leaked_hash"], "left_anti")
