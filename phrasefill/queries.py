"""Named reports and jobs, each a function of ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``<name>.parquet``: ``ngram_records``,
``paragraphs``, ``phrase_lookups``, ``sentence_lines``, ``store_cells`` and
``store_layouts``. Every function reads whole tables and returns a DataFrame;
jobs that must save outputs write them under a fresh folder inside the
session's shared work folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasefill.functions import salt, word_count
from phrasefill.operators import (accuracy, candidates, contexts, counts, coverage, layout, lookup, ngrams,
                                  pages, patterns, sentences, sketches, smoothing, spelling, store, variety)
from phrasefill.operators.prefilter import maybe_among
from phrasefill.plans import growth, takedown
from phrasefill.plans.candidates import build_candidates, joined_postings, usable_totals, write_scores
from phrasefill.plans.counts import run_ngram_count_ingestion
from phrasefill.plans.point_lookup import look_up_phrases, write_scored_sentence_store
from phrasefill.plans.upsert import newest_view, upsert_cells
from phrasefill.session import new_run_dir, shuffle_partitions
from phrasefill.sources.kv import FileKeyValueStore, export_key_values
from phrasefill.sources import sentence_text as sentence_export
from phrasefill.sources.store import read_store, write_keyed_store
from phrasefill.sources.tables import read_table

SENTENCE_BUCKETS = 70
CANDIDATE_BUCKETS = 98
SAMPLE_PHRASES = ("the ___ of", "___ of the", "of ___", "different ___ them")
SAMPLE_CONTEXTS = (("the ___ of", "and"), ("the ___ of", "to the"), ("of ___", "in"))


# Shared inputs --------------------------------------------------------------

def _records(spark, d):
    return read_table(spark, d, "ngram_records")


def _sentences(spark, d) -> DataFrame:
    """Well-formed sentences of the text export: ``sentence_id, salt, sentence``."""
    return sentence_export.read_sentence_text(read_table(spark, d, "sentence_lines"))


def _totals(spark, d) -> DataFrame:
    return counts.ngram_totals(_records(spark, d))


def _alpha_totals(spark, d) -> DataFrame:
    return counts.alpha_totals(_records(spark, d))


def _postings(spark, d) -> DataFrame:
    return ngrams.distinct_postings(ngrams.explode_ngrams(sentences.tokenize_sentences(_sentences(spark, d))))


def _joined(spark, d) -> DataFrame:
    return joined_postings(_sentences(spark, d), _totals(spark, d))


def _counted_ngrams(spark, d) -> DataFrame:
    """Counted n-grams found in sentences, one row each: ``ngram, freq, n_sentences, id_bytes``."""
    return candidates.join_counts_stats(ngrams.ngram_stats(_postings(spark, d)), _alpha_totals(spark, d)).select(
        "ngram", "freq", "n_sentences", "id_bytes")


def _parsed_cells(spark, d) -> DataFrame:
    return store.parse_cells(store.latest_cells(read_table(spark, d, "store_cells")))


def _requests(spark, d) -> DataFrame:
    return lookup.distinct_requests(read_table(spark, d, "phrase_lookups"))


def _valid(spark, d) -> DataFrame:
    return lookup.valid_requests(read_table(spark, d, "phrase_lookups"))


def _paragraph_sentences(spark, d) -> DataFrame:
    return sentences.sentence_table(read_table(spark, d, "paragraphs"))


def _bucket_count(spark, d, name: str) -> int:
    row = read_table(spark, d, "store_layouts").where(F.col("store") == name).first()
    return int(row["buckets"])


# Count ingestion ------------------------------------------------------------

def ngram_count_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per (n, ngram) over all shards, saved partitioned by n."""
    out = new_run_dir(spark, "ngram_counts")
    return run_ngram_count_ingestion(spark, _records(spark, data_dir), f"{out}/totals",
                                     quarantine_path=f"{out}/quarantine")


def parse_ngram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable raw records with n-gram, year and count."""
    return counts.parse_ngram_records(counts.distinct_records(_records(spark, data_dir)))


def raw_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the count job cannot use, with the reason, saved as a table."""
    out = new_run_dir(spark, "raw_record_quarantine")
    counts.rejected_records(_records(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def per_n_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per n-gram size: distinct records, rejected ones, distinct n-grams kept and their total count."""
    return counts.per_n_summary(_records(spark, data_dir))


def filter_alpha_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters-only n-grams with their totals summed over n."""
    return _alpha_totals(spark, data_dir)


def shard_ngram_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct n-grams of every shard, and of it and all shards before it."""
    root = new_run_dir(spark, "shard_growth")
    growth.add_shards(spark, _records(spark, data_dir), root)
    return growth.shard_growth(spark, root)


def smoothed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted candidate of every phrase with its smoothed probability."""
    return smoothing.smoothed_candidates(smoothing.plain_ngrams(_alpha_totals(spark, data_dir)),
                                         new_run_dir(spark, "smoothed"))


# Sentences ------------------------------------------------------------------

def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sentence fragments of every paragraph with their position, before trimming."""
    return sentences.split_sentences(read_table(spark, data_dir, "paragraphs"))


def duplicate_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence texts found at two or more paragraph positions, with copy and paragraph counts."""
    return sentences.duplicate_sentences(_paragraph_sentences(spark, data_dir))


def read_sentence_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sentence export; malformed lines go to a quarantine table."""
    out = new_run_dir(spark, "sentence_text_quarantine")
    sentence_export.malformed_sentence_lines(read_table(spark, data_dir, "sentence_lines")).write.parquet(out)
    return _sentences(spark, data_dir).select("sentence_id", "salt", "sentence")


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of every example sentence, the unit of every n-gram."""
    return sentences.tokenize_sentences(_sentences(spark, data_dir))


def salt_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salt and row key of every sentence id for the 70-bucket sentence
    store, and whether the exported salt agrees."""
    return layout.salt_keys(_sentences(spark, data_dir), SENTENCE_BUCKETS)


def plan_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket count for about 1 MiB per bucket, and each bucket's rows and bytes."""
    out = new_run_dir(spark, "bucket_plan")
    layout.sentence_sizes(_sentences(spark, data_dir)).write.parquet(out)
    sizes = spark.read.parquet(out)
    return layout.plan_buckets(sizes, layout.bucket_count(sizes))


def sentence_kv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences pushed to a key-value store under their salted id."""
    s = _sentences(spark, data_dir)
    pairs = s.select(F.concat(salt(F.col("sentence_id"), SENTENCE_BUCKETS), F.lit(":"),
                              F.col("sentence_id").cast("string")).alias("key"),
                     F.col("sentence").alias("value"))
    return _export(spark, pairs, "sentence_kv")


# N-grams and the index ------------------------------------------------------

def explode_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2- to 5-word window of every example sentence, with its start position."""
    return ngrams.explode_ngrams(sentences.tokenize_sentences(_sentences(spark, data_dir)))


def build_ngram_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index: each n-gram with the ascending ids of the sentences holding it and its repeat count."""
    return ngrams.build_ngram_index(_postings(spark, data_dir))


def hot_ngram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred n-grams found in the most sentences: the hot keys that skew indexing and candidate rows."""
    return ngrams.hot_ngrams(ngrams.ngram_stats(_postings(spark, data_dir)), 100)


def join_counts_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted n-grams with their sentences; the joined table is saved."""
    out = new_run_dir(spark, "joined_postings")
    _joined(spark, data_dir).write.parquet(out)
    return candidates.joined_ngrams(spark.read.parquet(out)).select(
        "ngram", "freq", "sentence_ids", "n_sentences")


def unattested_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted letters-only n-grams that no example sentence contains."""
    # Both sides hold an n-gram once. An anti join would be moved below the
    # totals' aggregation and meet every record of a common n-gram.
    in_sentences = ngrams.ngram_stats(_postings(spark, data_dir)).select("ngram", "n_sentences").hint("merge")
    return (_alpha_totals(spark, data_dir).join(in_sentences, "ngram", "left").where("n_sentences IS NULL")
            .select("ngram", "freq", word_count(F.col("ngram")).cast("int").alias("n")))


def expand_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each joined n-gram with every word blanked in turn, before key collisions are resolved."""
    return candidates.expand_candidates(_counted_ngrams(spark, data_dir)).select(
        "ngram", "blank_pos", "query_key", "candidate", "freq", "n_sentences")


def blank_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query key and candidate pairs made by several n-grams (a literal '_'
    word), and the one the store keeps."""
    return candidates.blank_collisions(candidates.expand_candidates(
        _counted_ngrams(spark, data_dir).select("ngram", "freq")))


# Candidate store and scores ---------------------------------------------------

def _build_store(spark, data_dir, out) -> DataFrame:
    lines = read_table(spark, data_dir, "sentence_lines")
    sentence_export.malformed_sentence_lines(lines).write.parquet(f"{out}/quarantine")
    return build_candidates(spark, sentence_export.read_sentence_text(lines), _totals(spark, data_dir),
                            f"{out}/work", f"{out}/store", f"{out}/scores")


def candidate_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salted 98-bucket candidate store, with scores saved beside it."""
    out = new_run_dir(spark, "candidate_store")
    return _build_store(spark, data_dir, out).select(
        "row_key", "query_key", "family", "qualifier", "freq", "n_ids", "value")


def _saved_counted_ngrams(spark, d, out: str) -> DataFrame:
    _counted_ngrams(spark, d).write.parquet(f"{out}/counted")
    return spark.read.parquet(f"{out}/counted")


def store_split_points(spark: SparkSession, data_dir: str, regions: int = CANDIDATE_BUCKETS) -> DataFrame:
    """Row keys at which to split the candidate store's table into regions of about equal bytes."""
    out = new_run_dir(spark, "split_points")
    sizes = candidates.candidate_cell_sizes(_saved_counted_ngrams(spark, data_dir, out), CANDIDATE_BUCKETS)
    family = len(candidates.FAMILY)
    return layout.split_regions(sizes.groupBy("row_key").agg(F.sum(F.col("bytes") + family).alias("bytes")),
                                regions, f"{out}/rows")


def text_blank_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a fresh candidate store offers the word that crawled text really has."""
    out = new_run_dir(spark, "blank_accuracy")
    stored = candidates.stored_candidates(_saved_counted_ngrams(spark, data_dir, out).select("ngram", "freq"))
    top = lookup.top_candidates(stored.withColumnRenamed("candidate", "qualifier"), accuracy.TOP_K)
    top.write.parquet(f"{out}/top")
    sentences.tokenize_sentences(_paragraph_sentences(spark, data_dir)).repartition(
        shuffle_partitions(spark), "sentence_id").write.parquet(f"{out}/text")
    return accuracy.blank_accuracy(spark.read.parquet(f"{out}/text"), spark.read.parquet(f"{out}/top"))


def context_phrase_lookup(spark: SparkSession, data_dir: str,
                          pairs: tuple[tuple[str, str], ...] = SAMPLE_CONTEXTS) -> DataFrame:
    """Candidates for phrases that share sentences with a wider context, from a saved block index."""
    out = new_run_dir(spark, "context_index")
    sentences.tokenize_sentences(_sentences(spark, data_dir)).write.parquet(f"{out}/tokens")
    contexts.sentence_blocks(spark.read.parquet(f"{out}/tokens")).write.parquet(f"{out}/blocks")
    return contexts.context_candidates(spark.createDataFrame(list(pairs), "phrase string, context string"),
                                       spark.read.parquet(f"{out}/blocks"), _saved_counted_ngrams(spark, data_dir, out))


def _export(spark, pairs: DataFrame, name: str) -> DataFrame:
    out = new_run_dir(spark, name)
    pairs.write.parquet(f"{out}/pairs")
    sent = spark.read.parquet(f"{out}/pairs")
    export_key_values(sent, FileKeyValueStore(f"{out}/store"))
    return sent


def example_id_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example ids of every candidate cell as pages of a hundred, written as a
    98-bucket store, so that no stored value grows with the corpus."""
    out = new_run_dir(spark, "example_pages")
    _joined(spark, data_dir).write.parquet(f"{out}/joined")
    write_keyed_store(pages.example_id_pages(spark.read.parquet(f"{out}/joined")), f"{out}/store", CANDIDATE_BUCKETS,
                      "query_key", sort_by=("row_key", "qualifier", "page"), family="a", page_size=pages.PAGE_SIZE)
    return read_store(spark, f"{out}/store").select("row_key", "query_key", "qualifier", "page", "freq", "n_ids", "value")


def candidate_usage_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and median year of use of every candidate in its phrase, to
    tell current wording from dated wording."""
    out = new_run_dir(spark, "usage_years")
    attested = ngrams.ngram_stats(_postings(spark, data_dir)).select("ngram", "n_sentences").hint("merge")
    (counts.usage_years(_records(spark, data_dir)).join(attested, "ngram").drop("n_sentences")
     .write.parquet(out))
    return candidates.usage_cells(spark.read.parquet(out))


def store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells a reload of a fresh build would add, change or leave stale."""
    new = _build_store(spark, data_dir, new_run_dir(spark, "store_diff"))
    old = store.latest_cells(read_table(spark, data_dir, "store_cells"))
    return store.store_diff(old, new)


def candidate_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh build merged into the existing store as new cell versions."""
    out = new_run_dir(spark, "store_upsert")
    new = _build_store(spark, data_dir, f"{out}/build")
    base = read_table(spark, data_dir, "store_cells")
    upsert_cells(spark, base, new, f"{out}/versions", "build-1")
    return newest_view(spark, base, f"{out}/versions", "build-1")


# The existing store ----------------------------------------------------------

def store_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing store as clients see it: newest version of each cell, frequency and example ids parsed."""
    return store.store_latest_cells(read_table(spark, data_dir, "store_cells"))


def store_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct row keys, cells and versions of the existing store, counted in parallel."""
    return store.store_row_count(read_table(spark, data_dir, "store_cells"))


def store_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row key of the existing store once, with its cells, versions and newest version."""
    return store.store_row_keys(read_table(spark, data_dir, "store_cells"))


def query_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored query key: candidates, total frequency, example ids and value bytes, to find hot rows."""
    return store.query_key_fanout(_parsed_cells(spark, data_dir))


def dangling_example_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example ids in the existing store that point to no sentence in the sentence export."""
    return store.dangling_example_ids(_parsed_cells(spark, data_dir), _sentences(spark, data_dir))


def cluster_by_salt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest cells laid out one sorted partition per salt, and a per-salt summary."""
    out = new_run_dir(spark, "clustered_store")
    buckets = _bucket_count(spark, data_dir, "word_candidate")
    cells = store.latest_cells(read_table(spark, data_dir, "store_cells")).withColumn(
        "salt", F.substring_index("row_key", ":", 1))
    write_keyed_store(cells, out, buckets, "query_key", sort_by=("row_key", "family", "qualifier"),
                      family="a")
    return layout.salt_summary(spark.read.parquet(out).withColumn(
        "salt", F.substring_index("row_key", ":", 1)))


def salt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored row keys and sentence lines whose salt prefix is wrong for their key."""
    return layout.salt_audit(read_table(spark, data_dir, "store_cells"), _sentences(spark, data_dir),
                             _bucket_count(spark, data_dir, "word_candidate"),
                             _bucket_count(spark, data_dir, "sentence_index2"))


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing store rewritten so that point reads find every row: right
    salts, one version per cell and no example ids without a sentence. The old
    store stays as it is."""
    out = new_run_dir(spark, "repaired_store")
    buckets = _bucket_count(spark, data_dir, "word_candidate")
    repaired = store.repair_cells(read_table(spark, data_dir, "store_cells"), _sentences(spark, data_dir),
                                  buckets, _bucket_count(spark, data_dir, "sentence_index2"))
    write_keyed_store(repaired, out, buckets, "query_key", sort_by=("row_key", "family", "qualifier"), family="a")
    return read_store(spark, out).select(
        "row_key", "query_key", "family", "qualifier", "version", "value", "n_dropped")


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent candidates of every stored query key (ties by candidate text)."""
    return lookup.top_candidates(_parsed_cells(spark, data_dir))


def nest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed top candidates per key, written as a 98-bucket store."""
    out = new_run_dir(spark, "nested_store")
    nested = lookup.nest_candidates(_parsed_cells(spark, data_dir))
    write_keyed_store(nested, out, CANDIDATE_BUCKETS, "query_key")
    return spark.read.parquet(out).select("query_key", "row_key", "candidates", "n_candidates")


def candidate_kv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed top candidates per key sent to a key-value store."""
    nested = lookup.nest_candidates(_parsed_cells(spark, data_dir))
    pairs = nested.select(F.col("row_key").alias("key"), F.array_join(F.transform(
        "candidates", lambda c: F.concat(c["candidate"], F.lit(":"), c["freq"].cast("string"))),
        ";").alias("value"))
    return _export(spark, pairs, "candidate_kv")


def _top_cells(spark, d, out: str, keys: DataFrame | None = None) -> DataFrame:
    """The top ten cells of every stored key (or of ``keys`` only), saved:
    ``query_key, rank, candidate, freq, example_ids``."""
    versions = read_table(spark, d, "store_cells")
    if keys is None:
        top = lookup.rank_candidates(store.parse_cells(store.latest_cells(versions))).select(
            "query_key", "rank", F.col("qualifier").alias("candidate"), "freq", "example_ids")
    else:  # most cells of other keys are dropped where they are read
        keyed = versions.withColumn("query_key", F.expr("substr(row_key, instr(row_key, ':') + 1)"))
        top = lookup.rank_asked(store.parse_cells(store.latest_cells(maybe_among(keyed, "query_key", keys))), keys)
    top.write.parquet(f"{out}/top")
    return spark.read.parquet(f"{out}/top")


def _example_ids(top: DataFrame) -> DataFrame:
    return top.select(F.explode("example_ids").alias("sentence_id"))


def select_covering_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences illustrating two or more query keys; pruned example lists saved."""
    out = new_run_dir(spark, "covering_sentences")
    parsed = _parsed_cells(spark, data_dir)
    keep = coverage.select_covering_sentences(coverage.coverage_pairs(parsed, _sentences(spark, data_dir)))
    keep.write.parquet(f"{out}/sentences")
    kept = spark.read.parquet(f"{out}/sentences")
    coverage.prune_example_lists(parsed, kept).write.parquet(f"{out}/pruned_cells")
    return kept


# Requests ------------------------------------------------------------------

def phrase_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request checked; invalid ones saved to a quarantine table."""
    out = new_run_dir(spark, "phrase_validation")
    checked = lookup.validate_phrases(_requests(spark, data_dir))
    checked.write.parquet(out)
    saved = spark.read.parquet(out)
    saved.where(~F.col("valid")).write.parquet(f"{out}_quarantine")
    return saved.select("lookup_id", "valid", "reason", "query_key", "n_tokens")


def store_point_lookup(spark: SparkSession, data_dir: str, phrases: tuple[str, ...] = SAMPLE_PHRASES) -> DataFrame:
    """Top candidates with example texts for a few phrases, read from a freshly
    built candidate store and sentence store."""
    out = new_run_dir(spark, "point_lookup_stores")
    _build_store(spark, data_dir, out)
    write_scored_sentence_store(_sentences(spark, data_dir), spark.read.parquet(f"{out}/scores/table"),
                                f"{out}/sentences")
    return look_up_phrases(spark, list(phrases), f"{out}/store", f"{out}/sentences")


def stored_query_keys(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The query keys the existing store answers, saved once at the new path ``out``."""
    _parsed_cells(spark, data_dir).select("query_key").distinct().write.parquet(out)
    return spark.read.parquet(out)


def lookup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored candidate of every validly requested query key, with the key's request count."""
    return lookup.lookup_candidates(_valid(spark, data_dir), _parsed_cells(spark, data_dir))


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validly requested query keys the existing store cannot answer, with counts and first request time."""
    return lookup.lookup_misses(_valid(spark, data_dir), _parsed_cells(spark, data_dir))


def missed_phrase_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for requested phrases the existing store lacks, taken from the
    longest part of the phrase that it does hold."""
    return lookup.back_off(lookup_misses(spark, data_dir), _parsed_cells(spark, data_dir))


def several_blanks_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent n-grams that fit requests with several blanks, and the words in these."""
    out = new_run_dir(spark, "blank_patterns")
    patterns.blank_patterns(_requests(spark, data_dir)).write.parquet(out)
    return patterns.fill_patterns(spark.read.parquet(out), _counted_ngrams(spark, data_dir))


def missed_phrase_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored phrases one typing error away from requested ones the store lacks, with their first candidate."""
    out = new_run_dir(spark, "close_keys")
    cells = _parsed_cells(spark, data_dir)
    missed = lookup_misses(spark, data_dir)
    spelling.close_keys(missed, cells.select("query_key").distinct()).write.parquet(out)
    close = spark.read.parquet(out)
    wanted = close.select(F.col("stored_key").alias("query_key")).distinct()
    first = lookup.top_candidates(cells.join(wanted, "query_key", "left_semi"), 1)
    return (close.join(first.select(F.col("query_key").alias("stored_key"), "candidate", "freq"), "stored_key")
            .join(missed, "query_key").select("query_key", "stored_key", "candidate", "freq", "n_requests"))


def query_popularity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, sessions and picks per query key and UTC event day."""
    return lookup.query_popularity_daily(_valid(spark, data_dir))


def pick_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how often the word users picked is the store's first or a top-ten candidate."""
    return lookup.pick_agreement(_valid(spark, data_dir), _parsed_cells(spark, data_dir))


def lookup_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day, how late requests reached the service: counts
    over an hour and over a day, and the largest delay."""
    return lookup.lookup_lateness(_requests(spark, data_dir))


# Estimates -------------------------------------------------------------------

def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct n-gram texts per n-gram size (HyperLogLog++)."""
    # Records delivered twice can't change a distinct count.
    return sketches.approx_distinct_ngrams(counts.parse_ngram_records(_records(spark, data_dir)))


def approx_heavy_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """N-grams with at least about a thousandth of all counted occurrences."""
    out = new_run_dir(spark, "heavy_ngrams")
    counted = counts.distinct_counts(counts.parse_ngram_records(_records(spark, data_dir)))
    weights = counted.select(F.col("ngram").alias("item"), F.col("count").alias("weight"))
    sketches.frequent_items(weights).write.parquet(out)
    return sketches.heavy_ngrams(spark.read.parquet(out))


def approx_popular_query_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most requested query keys, ranked."""
    return sketches.popular_query_keys(_valid(spark, data_dir))


def approx_distinct_query_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct query keys asked per UTC day (HyperLogLog++)."""
    # Requests delivered twice can't change a distinct count.
    requests = lookup.validate_phrases(read_table(spark, data_dir, "phrase_lookups"))
    return sketches.approx_distinct_query_keys(requests.where("valid"))


# Inputs of the serving jobs ----------------------------------------------------


# Coverage and ranking ------------------------------------------------------------

def greedy_sentence_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small set of example sentences, chosen greedily, that illustrates every
    stored query key."""
    from phrasefill.operators.coverage import greedy_cover

    pairs = coverage.coverage_pairs(_parsed_cells(spark, data_dir), _sentences(spark, data_dir))
    return greedy_cover(pairs, new_run_dir(spark, "greedy_cover"))


def picked_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates ranked by a blend of pick rate and book frequency share, with
    the smoothing chosen on held-out days; both ranks are reported."""
    from phrasefill.operators import ranking

    out = new_run_dir(spark, "pick_model")
    _parsed_cells(spark, data_dir).write.parquet(f"{out}/cells")
    _valid(spark, data_dir).write.parquet(f"{out}/requests")
    ranked = ranking.fit(spark.read.parquet(f"{out}/cells"), spark.read.parquet(f"{out}/requests"), f"{out}/ranks")
    return ranked.select("query_key", "candidate", "freq", "share", "picks", "requests", "alpha",
                         "score", "freq_rank", "model_rank")


def reload_answer_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, requests answered by the existing store and by a fresh build,
    and what a reload would gain or lose; only the fresh build's query keys
    are computed, not its id lists."""
    ng = _counted_ngrams(spark, data_dir).select("ngram")
    fresh_keys = candidates.expand_candidates(ng).select("query_key")
    return lookup.answer_coverage(_valid(spark, data_dir), _parsed_cells(spark, data_dir), fresh_keys)


def candidate_bucket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, cells and bytes of every salt bucket of a fresh candidate build,
    its largest row, and the files of about 256 MiB each bucket needs: the
    sizing behind splitting buckets into several files as the corpus grows."""
    from phrasefill.sources.store import TARGET_FILE_BYTES

    out = new_run_dir(spark, "counted_ngrams")
    _counted_ngrams(spark, data_dir).write.parquet(out)
    sizes = candidates.candidate_cell_sizes(spark.read.parquet(out), CANDIDATE_BUCKETS)
    return layout.store_bucket_sizes(sizes, CANDIDATE_BUCKETS, TARGET_FILE_BYTES)
