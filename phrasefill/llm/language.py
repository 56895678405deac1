"""Identifying the language of web pages by fusing several kinds of evidence.

For each page, Bayes' rule combines

* how likely each language makes the page's visible text (letter trigrams),
* the language its markup declares, trusted as far as declarations agree with
  the texts over all pages,
* what is known of its address: the languages of the host's other pages,
  shrunk towards those of its registered domain, these towards those of the
  address suffix, and these towards those of all pages.

Defined cases: null or empty markup gives no text evidence, a missing or
unknown declaration none of its own kind, a null address only the overall
prior. Repeated rows count each time. Extra columns are ignored.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasefill.llm.hosts import domain, suffix, url_host
from phrasefill.llm.storage import saved, share_package

BUCKETS = 1 << 15
MARKUP = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
LETTERS = re.compile(r"[\W\d_]+")
# Neighbouring trigrams are not independent; their evidence counts this much.
TEXT_TRUST = 0.1
PRIOR_PAGES = 5.0


def visible_text(markup: str | None) -> str:
    return html.unescape(MARKUP.sub(" ", markup or ""))


def trigrams(text: str | None) -> np.ndarray:
    """Bucket numbers of the byte trigrams of a text's lower-cased words."""
    data = np.frombuffer(f" {LETTERS.sub(' ', (text or '').lower())} ".encode(), np.uint8).astype(np.uint32)
    if len(data) < 5:
        return np.empty(0, np.int64)
    return ((data[:-2] * 65_599 + data[1:-1]) * 65_599 + data[2:]) % 1_000_003 % BUCKETS


def _trigram_counts(batches):
    counts: dict[str, np.ndarray] = {}
    for pdf in batches:
        for text, lang in zip(pdf["text"], pdf["lang"]):
            counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            counts[lang] += np.bincount(trigrams(text), minlength=BUCKETS)
    for lang, n in counts.items():
        at = np.flatnonzero(n)
        yield pd.DataFrame({"lang": lang, "bucket": at, "n": n[at]})


def fit_languages(docs: DataFrame, max_rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each trigram bucket in them, from at most
    ``max_rows`` documents with ``text`` and ``lang``, chosen by a hash of their id."""
    share_package(docs.sparkSession)
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = (known.select(F.col("doc_id").alias("chosen_id")).orderBy(F.xxhash64("chosen_id"), "chosen_id")
              .limit(max_rows))
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
    counts = (sample.select("text", "lang").mapInPandas(_trigram_counts, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), BUCKETS), 0.5)
    table[counts["lang"].map({x: i for i, x in enumerate(langs)}).to_numpy(int), counts["bucket"].to_numpy(int)] += \
        counts["n"].to_numpy(float)
    return langs, np.log(table / table.sum(axis=1, keepdims=True))


def text_evidence(model: np.ndarray, text: str | None) -> np.ndarray:
    """Log likelihood of a text in each language, the best being 0."""
    found = model[:, trigrams(text)].sum(axis=1) * TEXT_TRUST
    return found - found.max(initial=-np.inf) if len(found) else found


def _evidence(model: np.ndarray, markup: Column) -> Column:
    @F.pandas_udf("array<double>")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([text_evidence(model, visible_text(p)) for p in pages])
    return run(markup)


def _shares(pages: DataFrame, levels: list[str]) -> Column:
    """The share of ``lang`` in the page's host, shrunk level by level; the page itself left out."""
    share = None
    for level in levels:
        n, all_n = F.col(f"{level}_lang") - F.col("belief"), F.col(f"{level}_all") - 1
        base = share if share is not None else F.lit(1.0) / F.col("languages")
        share = (F.greatest(n, F.lit(0.0)) + PRIOR_PAGES * base) / (F.greatest(all_n, F.lit(0.0)) + PRIOR_PAGES)
    return share


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id, language, probability, text_language, declared`` for each page of ``page_id, url, html``.

    ``docs`` (``doc_id, text, lang``) teaches what texts in each language look like.
    """
    langs, model = fit_languages(docs)
    if not langs:
        return pages.select("page_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("language", "string"), ("probability", "double"), ("text_language", "string"), ("declared", "string"))])
    host = url_host(F.col("url"))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")),
                                        r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    read = saved(pages.select("page_id", F.monotonically_increasing_id().alias("row"), host.alias("host"),
                              domain(host).alias("domain"), suffix(host).alias("suffix"), declared.alias("declared"),
                              _evidence(model, F.col("html")).alias("evidence")), "page_evidence")
    # One row per page and language; belief is what the text alone says.
    total = F.aggregate("evidence", F.lit(0.0), lambda s, e: s + F.exp(e))
    long = read.withColumn("total", total).select(
        "page_id", "row", "host", "domain", "suffix", "declared", "total",
        F.posexplode("evidence").alias("lang_no", "text_log")).withColumn(
        "lang", F.element_at(F.array(*map(F.lit, langs)), F.col("lang_no") + 1)).withColumn(
        "belief", F.exp("text_log") / F.col("total")).withColumn("languages", F.lit(len(langs))).drop("total")
    long = long.withColumn("everywhere", F.lit(""))

    def totals(level):
        sums = long.groupBy(level, "lang").agg(F.sum("belief").alias(f"{level}_lang"))
        return sums.withColumn(f"{level}_all", F.sum(f"{level}_lang").over(Window.partitionBy(level)))

    levels = ["everywhere", "suffix", "domain", "host"]
    joined = long
    for level in [*levels, "declared"]:
        joined = joined.join(totals(level), [level, "lang"])
    # P(declared | lang) up to a factor that is the same for all languages.
    agreement = F.when(F.col("declared") == "", 1.0).otherwise(
        (F.col("declared_lang") + 1.0) / (F.col("everywhere_lang") + F.col("languages")))
    score = F.col("text_log") + F.log(agreement) + F.log(_shares(joined, levels))
    scored = joined.select("page_id", "row", "lang", "declared", "text_log", score.alias("score"))
    best = scored.groupBy("row", "page_id", "declared").agg(
        F.max_by("lang", F.struct("score", "lang")).alias("language"), F.max("score").alias("top"),
        F.collect_list("score").alias("scores"), F.max_by("lang", F.struct("text_log", "lang")).alias("text_language"))
    return best.select("page_id", "language", (1 / F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(
        x - F.col("top")))).alias("probability"), "text_language", F.nullif("declared", F.lit("")).alias("declared"))
