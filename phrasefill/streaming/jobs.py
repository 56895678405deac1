"""The streaming jobs. Each ``start_*`` takes a source folder, output and
checkpoint folders, and returns the started queries; each ``read_*`` returns
the job's current result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasefill.operators import counts, lookup, sentences
from phrasefill.operators.prefilter import maybe_among
from phrasefill.sources.sentence_text import format_sentence_line
from phrasefill.sources.store import cluster_by_salt, prune_to_salts
from phrasefill.sources.tables import NGRAM_RECORDS, PARAGRAPHS, PHRASE_LOOKUPS, STORE_CELLS
from phrasefill.sources.commits import mark_committed
from phrasefill.streaming.sinks import batch_attempt, current_view, read_log, start, start_foreach

CANDIDATE_BUCKETS = 98
SENTENCE_BUCKETS = 70


def _source(spark: SparkSession, path: str, schema, kw: dict) -> DataFrame:
    """The source folder as a stream. A micro-batch takes all new files, or
    ``files_per_batch`` of them if ``kw`` has it (it is taken out)."""
    reader = spark.readStream.schema(schema)
    if files := kw.pop("files_per_batch", None):
        reader = reader.option("maxFilesPerTrigger", files)
    return reader.parquet(path)


# Requests ---------------------------------------------------------------------

def start_lookup_dedup(spark, source, out, checkpoint, **kw):
    """Keep each request once. Seen ids live in the checkpointed state, so a
    copy arriving days later (or after a restart) is still dropped."""
    stream = _source(spark, source, PHRASE_LOOKUPS, kw).dropDuplicates(["lookup_id"])
    return [start(stream, out, checkpoint, "append", **kw)]


def read_lookup_dedup(spark, out) -> DataFrame:
    return read_log(spark, out).drop("batch_id")


def start_phrase_lookup(spark, source, parsed_cells: DataFrame, scored_sentences: DataFrame,
                        out, checkpoint, **kw):
    """Answer each new request against the static store.

    ``parsed_cells`` and ``scored_sentences`` (``sentence_id, score_e12`` for
    every known sentence) may carry salt partition columns ``key_salt`` and
    ``id_salt`` (see ``queries.serving_tables``); then each micro-batch reads
    only the buckets of the keys it asks and of their example ids. Each batch
    commits its answers and its invalid requests together. Re-delivered
    requests are dropped by the checkpointed seen-id state.
    """
    stream = _source(spark, source, PHRASE_LOOKUPS, kw).dropDuplicates(["lookup_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        attempt = batch_attempt(out, batch_id)
        checked = lookup.validate_phrases(batch).persist()
        top = None
        try:
            checked.where(~F.col("valid")).select("lookup_id", "phrase", "reason").write.parquet(
                f"{attempt}/invalid")
            valid = checked.where("valid")
            cells, sents = parsed_cells, scored_sentences
            if "key_salt" in cells.columns:
                cells = prune_to_salts(cells, "key_salt", valid, "query_key", CANDIDATE_BUCKETS)
            top = lookup.rank_asked(maybe_among(cells, "query_key", valid), valid).persist()
            if "id_salt" in sents.columns:
                ids = top.select(F.explode("example_ids").alias("sentence_id"))
                sents = prune_to_salts(sents, "id_salt", ids, "sentence_id", SENTENCE_BUCKETS)
            lookup.answer_requests(valid, lookup.answer_top(top, sents)).write.parquet(f"{attempt}/answers")
        finally:
            if top is not None:
                top.unpersist()
            checked.unpersist()
        mark_committed(batch.sparkSession, attempt)

    return [start_foreach(stream, answer, checkpoint, "append", **kw)]


def read_phrase_lookup(spark, out) -> DataFrame:
    return read_log(spark, out, "answers")


def read_invalid_lookups(spark, out) -> DataFrame:
    return read_log(spark, out, "invalid")


def _valid_stream(spark, source, kw):
    stream = _source(spark, source, PHRASE_LOOKUPS, kw)
    return lookup.validate_phrases(stream).where("valid")


def start_query_popularity(spark, source, out, checkpoint, watermark: str | None = None, **kw):
    """Hourly request and session counts per query key, updated as requests
    (late ones included) arrive.

    Two stateful queries share the source: one counts distinct requests, the
    other distinct sessions; each is one de-duplication and one count, which
    Structured Streaming supports in update mode. Without ``watermark``
    every hour stays open for late requests; with it, hours and seen ids older
    than the watermark leave the state.
    """
    base = _valid_stream(spark, source, kw)
    if watermark:
        base = base.withWatermark("asked_at", watermark)
    # The whole window column carries the watermark (its start would not), and
    # must be the only one that does.
    base = base.select(F.window("asked_at", "1 hour").alias("hour"), "query_key", "lookup_id", "session")

    def per_hour(distinct: DataFrame, name: str) -> DataFrame:
        return distinct.groupBy("hour", "query_key").agg(F.count(F.lit(1)).alias(name)).select(
            F.col("hour.start").alias("window_start"), "query_key", name)

    requests = per_hour(base.dropDuplicates(["lookup_id", "hour"]), "n_requests")
    sessions = per_hour(base.dropDuplicates(["hour", "query_key", "session"]), "n_sessions")
    root = out.rstrip("/")
    cp = checkpoint.rstrip("/")
    return [start(requests, f"{root}/requests", f"{cp}/requests", "update", **kw),
            start(sessions, f"{root}/sessions", f"{cp}/sessions", "update", **kw)]


def read_query_popularity(spark, out) -> DataFrame:
    root = out.rstrip("/")
    key = ["window_start", "query_key"]
    req = current_view(read_log(spark, f"{root}/requests"), key)
    ses = current_view(read_log(spark, f"{root}/sessions"), key)
    return req.join(ses, key).select(
        "window_start", "query_key", F.col("n_requests").cast("bigint"),
        F.col("n_sessions").cast("bigint"))


def start_lookup_misses(spark, source, stored_keys: DataFrame, out, checkpoint, **kw):
    """Requested keys missing from the static store, with counts kept current."""
    stream = (_valid_stream(spark, source, kw).dropDuplicates(["lookup_id"])
              .join(stored_keys.select("query_key").distinct(), "query_key", "left_anti")
              .groupBy("query_key").agg(F.count(F.lit(1)).alias("n_requests"),
                                        F.min("asked_at").alias("first_asked_at")))
    return [start(stream, out, checkpoint, "update", **kw)]


def read_lookup_misses(spark, out) -> DataFrame:
    v = current_view(read_log(spark, out), ["query_key"])
    return v.select("query_key", F.col("n_requests").cast("bigint"), "first_asked_at")


# Ingest -----------------------------------------------------------------------

def start_ngram_totals(spark, source, out, checkpoint, **kw):
    """Totals per (n, ngram) kept current as record shards arrive; a record
    delivered twice (same shard and rec_key) counts once."""
    stream = _source(spark, source, NGRAM_RECORDS, kw).dropDuplicates(["shard", "rec_key"])
    totals = counts.sum_ngram_counts(counts.parse_ngram_records(stream))
    return [start(totals, out, checkpoint, "update", **kw)]


def read_ngram_totals(spark, out) -> DataFrame:
    v = current_view(read_log(spark, out), ["n", "ngram"])
    return v.select(F.col("n").cast("int"), "ngram", F.col("freq").cast("bigint"))


def start_sentence_ingest(spark, source, out, checkpoint, buckets: int = 70, **kw):
    """Append the sentences of newly crawled paragraphs to the sentence table
    and its text export. Ids come from (para_id, pos), so a replayed batch
    writes the same rows with the same ids, and only one attempt per batch is
    ever read."""
    stream = _source(spark, source, PARAGRAPHS, kw)
    table = sentences.sentence_table(stream, buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = batch_attempt(out, batch_id)
        batch.write.parquet(f"{attempt}/table")
        saved = batch.sparkSession.read.parquet(f"{attempt}/table")
        lines = saved.select("salt", "row_key",
                             format_sentence_line(F.col("row_key"), F.col("sentence")).alias("value"))
        (cluster_by_salt(lines, buckets).select("salt", "value").write
         .partitionBy("salt").text(f"{attempt}/text"))
        mark_committed(batch.sparkSession, attempt)

    return [start_foreach(table, write, checkpoint, "append", **kw)]


def read_sentence_ingest(spark, out) -> DataFrame:
    return read_log(spark, out, "table").select(
        "para_id", "pos", "sentence_id", "salt", "row_key", "sentence")


def start_store_updates(spark, source, out, checkpoint, **kw):
    """Keep the newest version of every cell; an older version arriving late
    never replaces a newer one."""
    stream = (_source(spark, source, STORE_CELLS, kw)
              .groupBy("row_key", "family", "qualifier")
              .agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version")))
    return [start(stream, out, checkpoint, "update", **kw)]


def read_store_updates(spark, out) -> DataFrame:
    v = current_view(read_log(spark, out), ["row_key", "family", "qualifier"], order="version")
    return v.select("row_key", "family", "qualifier", "version", "value")
