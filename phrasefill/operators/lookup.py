"""Serving-side operators: validate requests, rank candidates, attach examples.

A request phrase has word tokens (ASCII letters, digits, '_') separated by
anything else; a token made only of underscores is the blank. A valid phrase
has exactly one blank and 2 to 5 tokens, and its query key is the tokens
joined by ',' with the blank written '_'. Keys compare exactly (case matters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from phrasefill.functions import salt, tokens, utc_day, micros_between
from phrasefill.operators.prefilter import maybe_among

TOP_K = 10
EXAMPLES_PER_CANDIDATE = 3
CANDIDATE_BUCKETS = 98
MIN_TOKENS = 2
MAX_TOKENS = 5
# A blank: a token made only of underscores, i.e. a run of '_' with no word
# character on either side.
BLANK_PATTERN = r"(?<![A-Za-z0-9_])_+(?![A-Za-z0-9_])"


def distinct_requests(lookups: DataFrame) -> DataFrame:
    """One row per lookup_id (re-delivered requests are identical copies)."""
    return lookups.dropDuplicates(["lookup_id"])


def validate_phrases(requests: DataFrame) -> DataFrame:
    """Adds ``valid, reason, query_key, n_tokens`` to each request.

    Reasons, checked in order: 'null', 'no_blank', 'many_blanks',
    'too_short' (under 2 tokens), 'too_long' (over 5 tokens). All built-in
    expressions, so validation stays inside whole-stage code generation.
    """
    phrase = F.col("phrase")
    toks = tokens(phrase)
    n_blanks = F.size(F.regexp_extract_all(phrase, F.lit(BLANK_PATTERN), 0))
    reason = (F.when(phrase.isNull(), F.lit("null"))
              .when(n_blanks == 0, F.lit("no_blank"))
              .when(n_blanks >= 2, F.lit("many_blanks"))
              .when(F.size(toks) < MIN_TOKENS, F.lit("too_short"))
              .when(F.size(toks) > MAX_TOKENS, F.lit("too_long")))
    key = F.regexp_replace(F.array_join(toks, ","), r"(?<=^|,)_+(?=,|$)", "_")
    return (requests.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("query_key", F.when(F.col("valid"), key))
            .withColumn("n_tokens", F.when(phrase.isNull(), F.lit(0)).otherwise(F.size(toks)).cast("int")))


def valid_requests(lookups: DataFrame) -> DataFrame:
    """Distinct, valid requests with their query key."""
    return validate_phrases(distinct_requests(lookups)).where("valid")


def rank_candidates(parsed_cells: DataFrame, k: int | None = TOP_K) -> DataFrame:
    """Rank each query key's qualifiers by freq descending, then qualifier.

    With a ``rank <= k`` filter right on ``row_number`` Spark inserts a
    per-task group limit before the shuffle, so even a query key with a huge
    number of candidates sends at most ``k`` rows per task.
    """
    w = Window.partitionBy("query_key").orderBy(F.desc("freq"), F.asc("qualifier"))
    ranked = parsed_cells.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k) if k else ranked


def top_candidates(parsed_cells: DataFrame, k: int = TOP_K) -> DataFrame:
    """``query_key, rank, candidate, freq`` for ranks 1 to ``k``."""
    return rank_candidates(parsed_cells, k).select(
        "query_key", "rank", F.col("qualifier").alias("candidate"), "freq")


def rank_asked(parsed_cells: DataFrame, keys: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top ``k`` cells of the query keys in ``keys``:
    ``query_key, rank, candidate, freq, example_ids``.

    One common phrase can hold most of the store's bytes, so cells meet the keys
    only after ranking, when a phrase has ``k`` of them left. The join is an
    inner one, as Spark would move a semi-join below the ranking.
    """
    return rank_candidates(parsed_cells, k).join(keys.select("query_key").distinct(), "query_key").select(
        "query_key", "rank", F.col("qualifier").alias("candidate"), "freq", "example_ids")


def candidate_counts(parsed_cells: DataFrame) -> DataFrame:
    """Number of stored candidates of every query key, before any cut."""
    return parsed_cells.groupBy("query_key").agg(F.count(F.lit(1)).cast("int").alias("n_candidates"))


def nest_candidates(parsed_cells: DataFrame, k: int = TOP_K,
                    buckets: int = CANDIDATE_BUCKETS) -> DataFrame:
    """One row per query key holding its top ``k`` candidates in rank order."""
    top = rank_candidates(parsed_cells, k)
    packed = top.groupBy("query_key").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.col("qualifier").alias("candidate"), "freq"))).alias("candidates"))
    s = salt(F.col("query_key"), buckets)
    return packed.join(candidate_counts(parsed_cells), "query_key").select(
        "query_key", s.alias("salt"), F.concat(s, F.lit(":"), F.col("query_key")).alias("row_key"),
        "candidates", "n_candidates")


def best_examples(cells: DataFrame, sentences: DataFrame, m: int = EXAMPLES_PER_CANDIDATE,
                  cell_key=("query_key", "rank")) -> DataFrame:
    """Each cell's ``m`` best example ids, in one pass over the cells.

    ``cells`` has the ``cell_key`` columns, ``example_ids`` and any columns
    to carry; ``sentences`` has ``sentence_id`` and ``score_e12`` (null when
    unscored) for every known sentence. Ids with no known sentence are
    dropped; the rest rank by ``score_e12`` descending (unscored last), then
    id. Returns one row per cell (kept even when no id resolves) with the
    carried columns and ``examples``, an array of up to ``m`` ids in rank
    order.
    """
    carried = [c for c in cells.columns if c != "example_ids"]
    ids = cells.select(*carried, F.explode_outer(F.array_distinct("example_ids")).alias("sentence_id"))
    known = sentences.select("sentence_id", "score_e12", F.lit(True).alias("_known"))
    scored = ids.join(known, "sentence_id", "left")
    w = Window.partitionBy(*cell_key).orderBy(
        F.col("_known").desc_nulls_last(), F.desc_nulls_last("score_e12"), F.asc("sentence_id"))
    top = scored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= m)
    picked = F.array_sort(F.collect_list(F.when(F.col("_known"), F.struct("_rn", "sentence_id"))))
    return (top.groupBy(*carried).agg(picked.alias("_ex"))
            .withColumn("examples", F.col("_ex").getField("sentence_id")).drop("_ex"))


def attach_examples(top: DataFrame, sentences: DataFrame, m: int = EXAMPLES_PER_CANDIDATE) -> DataFrame:
    """Top candidates with their ``m`` best example sentences as text.

    ``top`` has ``query_key, rank, candidate, example_ids``; ``sentences``
    has ``sentence_id, sentence, score_e12``.
    """
    best = best_examples(top, sentences, m)
    rows = best.select("query_key", "rank", "candidate",
                       F.posexplode("examples").alias("i", "sentence_id"))
    return (rows.join(sentences.select("sentence_id", "sentence"), "sentence_id")
            .select("query_key", "rank", (F.col("i") + 1).cast("int").alias("ex_rank"), "candidate",
                    "sentence_id", "sentence"))


def answer_keys(keys: DataFrame, parsed_cells: DataFrame, sentences: DataFrame,
                k: int = TOP_K, m: int = EXAMPLES_PER_CANDIDATE) -> DataFrame:
    """Answers for a set of distinct query keys: ``query_key, rank, candidate,
    freq, examples`` where ``examples`` is up to ``m`` ids joined by ','.

    The answer depends only on the key, so it is computed once per distinct
    key and later joined to the requests. ``sentences`` has ``sentence_id``
    and ``score_e12`` for every known sentence.
    """
    return answer_top(rank_asked(maybe_among(parsed_cells, "query_key", keys), keys, k), sentences, m)


def answer_top(top: DataFrame, sentences: DataFrame, m: int = EXAMPLES_PER_CANDIDATE) -> DataFrame:
    """Ranked cells (see ``rank_asked``) with their ``m`` best example ids joined by ','."""
    best = best_examples(top, sentences, m)
    return best.select("query_key", "rank", "candidate", "freq",
                       F.array_join(F.transform("examples", lambda i: i.cast("string")), ",")
                       .alias("examples"))


def answer_requests(valid: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per (lookup_id, rank). The request side may be heavily skewed on
    a popular key; AQE splits that partition and repeats the small answer side."""
    return valid.select("lookup_id", "query_key").join(answers, "query_key").select(
        "lookup_id", "query_key", "rank", "candidate", "freq", "examples")


def lookup_candidates(valid: DataFrame, parsed_cells: DataFrame) -> DataFrame:
    """All stored candidates of every requested key, with its request count."""
    asked = valid.groupBy("query_key").agg(F.count(F.lit(1)).cast("bigint").alias("n_requests"))
    return (parsed_cells.join(asked, "query_key")
            .select("query_key", F.col("qualifier").alias("candidate"), "freq", "n_requests"))


def lookup_misses(valid: DataFrame, parsed_cells: DataFrame) -> DataFrame:
    """Requested keys the store cannot answer."""
    stored = parsed_cells.select("query_key")
    missing = valid.join(stored, "query_key", "left_anti")
    return missing.groupBy("query_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.min("asked_at").alias("first_asked_at"))


def phrase_parts(keys: DataFrame) -> DataFrame:
    """The shorter phrases inside each query key: runs of its words that hold the
    blank, of two words or more but not all. ``query_key, n_words, start, part_key``."""
    words = F.split("query_key", ",")
    blank = F.array_position(words, "_").cast("int")
    cut = (keys.select("query_key", words.alias("words"), blank.alias("blank"))
           .select("*", F.explode(F.sequence(F.lit(1), F.col("blank"))).alias("start"))
           .select("*", F.explode(F.sequence(F.col("blank"), F.size("words"))).alias("end")))
    length = F.col("end") - F.col("start") + 1
    return cut.where((length >= 2) & (length < F.size("words"))).select(
        "query_key", length.alias("n_words"), "start",
        F.array_join(F.slice("words", F.col("start"), length), ",").alias("part_key"))


def back_off(misses: DataFrame, parsed_cells: DataFrame, k: int = TOP_K) -> DataFrame:
    """Candidates for query keys the store lacks, from the longest part of the
    phrase that it holds (ties: the earliest). ``misses`` has ``query_key`` and
    ``n_requests``; keys without such a part are left out."""
    held = phrase_parts(misses).join(parsed_cells.select(F.col("query_key").alias("part_key")), "part_key", "left_semi")
    best = held.groupBy("query_key").agg(F.max_by("part_key", F.struct("n_words", -F.col("start"))).alias("part_key"))
    wanted = best.select(F.col("part_key").alias("query_key")).distinct()
    top = top_candidates(parsed_cells.join(wanted, "query_key", "left_semi"), k).withColumnRenamed("query_key", "part_key")
    return best.join(top, "part_key").join(misses.select("query_key", "n_requests"), "query_key").select(
        "query_key", "part_key", "rank", "candidate", "freq", "n_requests")


def query_popularity_daily(valid: DataFrame) -> DataFrame:
    """Requests, sessions and picks per (UTC event day, query key)."""
    return valid.groupBy(utc_day("asked_at").alias("day"), "query_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count_distinct("session").cast("bigint").alias("n_sessions"),
        F.count("picked_word").cast("bigint").alias("n_picked"))


def pick_agreement(valid: DataFrame, parsed_cells: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per day: picks, and how many equal the first or a top-``k`` candidate."""
    picked = valid.where(F.col("picked_word").isNotNull()).select(
        utc_day("asked_at").alias("day"), "query_key", F.col("picked_word").alias("candidate"))
    top = top_candidates(parsed_cells, k).select("query_key", "candidate", "rank")
    hit = picked.join(top, ["query_key", "candidate"], "left")
    return hit.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_picked"),
        F.count(F.when(F.col("rank") == 1, True)).cast("bigint").alias("n_top1"),
        F.count(F.col("rank")).cast("bigint").alias("n_top10"))


def lookup_lateness(requests: DataFrame) -> DataFrame:
    """Per UTC event day: requests, late ones (over 1 hour, over 1 day) and the
    largest delay in whole seconds."""
    delay = micros_between("asked_at", "arrived_at")
    return requests.select(utc_day("asked_at").alias("day"), delay.alias("d")).groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count(F.when(F.col("d") > 3_600_000_000, True)).cast("bigint").alias("n_late_1h"),
        F.count(F.when(F.col("d") > 86_400_000_000, True)).cast("bigint").alias("n_late_1d"),
        F.floor(F.max("d").cast("decimal(20,0)") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"))


def answer_coverage(valid: DataFrame, existing_keys: DataFrame, fresh_keys: DataFrame) -> DataFrame:
    """Per UTC day: valid requests, how many the existing store answers, how
    many a fresh build would answer, and the requests gained and lost by
    reloading.

    Requests are first counted per (day, query key), so a popular key is one
    row per day before it meets the key tables.
    """
    per_key = valid.groupBy(utc_day("asked_at").alias("day"), "query_key").agg(
        F.count(F.lit(1)).alias("c"))
    old = existing_keys.select("query_key").distinct().withColumn("old", F.lit(True))
    new = fresh_keys.select("query_key").distinct().withColumn("new", F.lit(True))
    both = per_key.join(old, "query_key", "left").join(new, "query_key", "left")
    hit_old = F.col("old").isNotNull()
    hit_new = F.col("new").isNotNull()

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).cast("bigint")

    return both.groupBy("day").agg(
        F.sum("c").cast("bigint").alias("n_valid"),
        total(hit_old).alias("n_answered_existing"),
        total(hit_new).alias("n_answered_fresh"),
        total(hit_new & ~hit_old).alias("n_gained"),
        total(hit_old & ~hit_new).alias("n_lost"))
