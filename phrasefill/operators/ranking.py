"""Learning to rank candidates from the words users picked.

Book frequency says how common a completed phrase is; the words users pick for
a query say which completion they wanted. The model blends the two for every
(query key, candidate):

    score = (picks + alpha * share) / (requests + alpha)

where ``share`` is the candidate's share of its key's book frequency, ``picks``
the requests that picked it and ``requests`` the requests for the key. With no
requests the score is the frequency share, so unseen keys rank as before; with
many requests it approaches the observed pick rate. ``alpha`` is chosen on the
later days of the request log held out from training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasefill.functions import utc_day
from phrasefill.operators.order import running_sum, save_in_ranges

ALPHAS = (0.5, 2.0, 8.0, 32.0, 128.0)


def pick_counts(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests per key, and picks per (key, candidate)."""
    requests = valid.groupBy("query_key").agg(F.count(F.lit(1)).alias("requests"))
    picks = (valid.where(F.col("picked_word").isNotNull())
             .groupBy("query_key", F.col("picked_word").alias("candidate"))
             .agg(F.count(F.lit(1)).alias("picks")))
    return requests, picks


def candidate_features(parsed_cells: DataFrame, valid: DataFrame) -> DataFrame:
    """Every stored candidate with its frequency share, picks and key requests."""
    cells = parsed_cells.select("query_key", F.col("qualifier").alias("candidate"), "freq")
    key_total = cells.groupBy("query_key").agg(F.sum("freq").alias("key_freq"))
    requests, picks = pick_counts(valid)
    return (cells.join(key_total, "query_key")
            .join(requests, "query_key", "left").join(picks, ["query_key", "candidate"], "left")
            .select("query_key", "candidate", "freq",
                    F.when(F.col("key_freq") > 0, F.col("freq") / F.col("key_freq"))
                    .otherwise(F.lit(0.0)).alias("share"),
                    F.coalesce("picks", F.lit(0)).cast("bigint").alias("picks"),
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")))


def score(alpha) -> F.Column:
    """The blended score for a float or column ``alpha``."""
    a = alpha if isinstance(alpha, F.Column) else F.lit(float(alpha))
    return (F.col("picks") + a * F.col("share")) / (F.col("requests") + a)


def rank_model(parsed_cells: DataFrame, valid: DataFrame, alpha: float, work_path: str) -> DataFrame:
    """Candidates with frequency rank and model rank per query key.

    Ranks are counted range by range, so no task holds all candidates of a key.
    The ranges are saved under the new folder ``work_path``.
    """
    ranked = candidate_features(parsed_cells, valid).withColumn("score", score(alpha))
    for name, order in (("freq_rank", [F.desc("freq"), F.asc("candidate")]),
                        ("model_rank", [F.desc("score"), F.desc("freq"), F.asc("candidate")])):
        ranges = save_in_ranges(ranked, ["query_key", *order], f"{work_path}/{name}")
        ranked = running_sum(ranges, ["query_key"], order, F.lit(1), name).withColumn(name, F.col(name).cast("int"))
    return ranked.withColumn("alpha", F.lit(float(alpha)))


def split_by_day(valid: DataFrame, holdout_share: float = 0.25) -> tuple[DataFrame, DataFrame]:
    """Earlier days train, the last ``holdout_share`` of days test."""
    day_n = F.unix_date(utc_day("asked_at"))
    bounds = valid.agg(F.min(day_n).alias("lo"), F.max(day_n).alias("hi"))
    cut = bounds.select((F.col("hi") - F.floor((F.col("hi") - F.col("lo") + 1) * holdout_share))
                        .alias("c")).scalar()
    return valid.where(day_n <= cut), valid.where(day_n > cut)


def evaluate(parsed_cells: DataFrame, train: DataFrame, test: DataFrame,
             alphas=ALPHAS) -> DataFrame:
    """Held-out top-1 accuracy of the frequency ranking and of the model for
    each ``alpha``: the share of test picks (of a stored candidate) that equal
    the first candidate. One row per alpha: ``alpha, n_test, model_top1, freq_top1``."""
    feats = candidate_features(parsed_cells, train)
    scored = feats.select("*", F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha")).withColumn(
        "score", score(F.col("alpha")))
    first = scored.groupBy("alpha", "query_key").agg(
        F.min_by("candidate", F.struct(-F.col("score"), -F.col("freq"), "candidate")).alias("model_first"),
        F.min_by("candidate", F.struct(-F.col("freq"), "candidate")).alias("freq_first"))
    asked = (test.where(F.col("picked_word").isNotNull())
             .select("query_key", F.col("picked_word").alias("candidate"))
             .join(feats.select("query_key", "candidate"), ["query_key", "candidate"], "left_semi")
             .groupBy("query_key", "candidate").agg(F.count("*").alias("n")))
    right = lambda c: F.sum(F.when(F.col("candidate") == F.col(c), F.col("n")).otherwise(0))
    hits = lambda c: (right(c) / F.sum("n")).alias(c)
    found = asked.join(first, "query_key").groupBy("alpha").agg(
        F.sum("n").alias("n_test"), hits("model_first"), hits("freq_first"))
    grid = parsed_cells.sparkSession.createDataFrame([(float(a),) for a in alphas], "alpha double")
    return grid.join(found, "alpha", "left").select(
        "alpha", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("model_first", F.lit(0.0)).alias("model_top1"),
        F.coalesce("freq_first", F.lit(0.0)).alias("freq_top1"))


def choose_alpha(parsed_cells: DataFrame, valid: DataFrame, alphas=ALPHAS) -> float:
    """The alpha that ranks best on the last days of ``valid`` when fitted to the days before."""
    scores = evaluate(parsed_cells, *split_by_day(valid), alphas)
    return scores.orderBy(F.desc("model_top1"), F.desc("alpha")).first()["alpha"]


def held_out_gain(parsed_cells: DataFrame, valid: DataFrame) -> DataFrame:
    """``evaluate`` on the last days, with an alpha chosen on earlier ones only."""
    earlier, last = split_by_day(valid)
    return evaluate(parsed_cells, earlier, last, (choose_alpha(parsed_cells, earlier),))


def fit(parsed_cells: DataFrame, valid: DataFrame, work_path: str) -> DataFrame:
    """Choose alpha on the latest days, then rank with all requests."""
    return rank_model(parsed_cells, valid, choose_alpha(parsed_cells, valid), work_path)
