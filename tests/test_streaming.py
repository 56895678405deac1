"""Streaming jobs over small files: restarts neither lose nor repeat rows."""

from phrasefill.operators import counts
from phrasefill.streaming import jobs
from phrasefill.streaming.sinks import run_until_done
from tests import fixtures as fx


def test_ngram_totals_survive_restart(spark, tmp_path):
    src, out, cp = f"{tmp_path}/src", f"{tmp_path}/out", f"{tmp_path}/cp"
    first = fx.records_df(spark, fx.RAW_VALUES[:6], "2gram-a")
    first.write.mode("append").parquet(src)
    first.write.mode("append").parquet(src)          # the same records delivered twice
    run_until_done(*jobs.start_ngram_totals(spark, src, out, cp))
    second = fx.records_df(spark, fx.RAW_VALUES[6:], "2gram-b")
    second.write.mode("append").parquet(src)
    run_until_done(*jobs.start_ngram_totals(spark, src, out, cp))   # restart from the checkpoint
    got = {r["ngram"]: r["freq"] for r in jobs.read_ngram_totals(spark, out).collect()}
    assert got == fx.EXPECTED_TOTALS
    batch = {r["ngram"]: r["freq"] for r in counts.ngram_totals(first.unionByName(second)).collect()}
    assert got == batch


def test_store_updates_keep_newest(spark, tmp_path):
    import datetime as dt

    from phrasefill.sources.tables import STORE_CELLS

    src, out, cp = f"{tmp_path}/src", f"{tmp_path}/out", f"{tmp_path}/cp"
    newer = dt.datetime(2026, 2, 2)
    older = dt.datetime(2026, 1, 1)
    spark.createDataFrame([("1:a,_", "a", "x", "9,00:1", newer)], STORE_CELLS).write.mode("append").parquet(src)
    run_until_done(*jobs.start_store_updates(spark, src, out, cp))
    spark.createDataFrame([("1:a,_", "a", "x", "1,00:1", older)], STORE_CELLS).write.mode("append").parquet(src)
    run_until_done(*jobs.start_store_updates(spark, src, out, cp))
    got = [(r["value"], r["version"]) for r in jobs.read_store_updates(spark, out).collect()]
    assert got == [("9,00:1", newer)]


def test_streaming_lookups_answer_once_and_quarantine(spark, tmp_path):
    import datetime as dt

    from phrasefill.sources.tables import PHRASE_LOOKUPS, STORE_CELLS
    from phrasefill.operators import store

    src, out, cp = f"{tmp_path}/src", f"{tmp_path}/out", f"{tmp_path}/cp"
    t = dt.datetime(2026, 3, 1)
    cells = spark.createDataFrame([("97:different,_,them", "a", "from", "100,44:2000000", t),
                                   ("97:different,_,them", "a", "to", "10,12:3000000", t)], STORE_CELLS)
    parsed = store.parse_cells(store.latest_cells(cells))
    scored = spark.createDataFrame([(2000000, 5), (3000000, None)], "sentence_id bigint, score_e12 bigint")
    # Requests made up for the test; request 1 arrives twice, request 2 has no blank.
    rows = [(1, "s1", "different ___ them", t, t, None), (2, "s1", "no blank", t, t, None)]
    spark.createDataFrame(rows, PHRASE_LOOKUPS).write.mode("append").parquet(src)
    run_until_done(*jobs.start_phrase_lookup(spark, src, parsed, scored, out, cp))
    spark.createDataFrame(rows[:1], PHRASE_LOOKUPS).write.mode("append").parquet(src)
    run_until_done(*jobs.start_phrase_lookup(spark, src, parsed, scored, out, cp))
    got = sorted((r["lookup_id"], r["rank"], r["candidate"], r["examples"])
                 for r in jobs.read_phrase_lookup(spark, out).collect())
    assert got == [(1, 1, "from", "2000000"), (1, 2, "to", "3000000")]
    assert [(r["lookup_id"], r["reason"]) for r in jobs.read_invalid_lookups(spark, out).collect()] == [
        (2, "no_blank")]


def test_watermark_frees_old_hours(spark, tmp_path):
    import datetime as dt

    from phrasefill.sources.tables import PHRASE_LOOKUPS

    src = f"{tmp_path}/src"
    held = []
    for day in (1, 2, 3, 4):
        t = dt.datetime(2026, 3, day)
        # Requests made up for the test.
        rows = [(day * 100 + i, f"s{i}", "the ___ of", t + dt.timedelta(minutes=i), t, None) for i in range(50)]
        spark.createDataFrame(rows, PHRASE_LOOKUPS).coalesce(1).write.mode("append").parquet(src)
        started = jobs.start_query_popularity(spark, src, f"{tmp_path}/out", f"{tmp_path}/cp", watermark="1 hour")
        run_until_done(*started)
        held.append([sum(s["numRowsTotal"] for s in q.lastProgress["stateOperators"]) for q in started])
    assert all(total < 110 for total in held[-1])  # one day's ids and hours, not four
    got = jobs.read_query_popularity(spark, f"{tmp_path}/out").collect()
    assert sorted((r["window_start"].day, r["n_requests"], r["n_sessions"]) for r in got) == [
        (day, 50, 50) for day in (1, 2, 3, 4)]


def test_state_is_kept_on_disk_in_any_session(spark, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    plain = spark.newSession()
    plain.conf.unset(provider)
    fx.records_df(plain, fx.RAW_VALUES, "2gram-a").write.parquet(f"{tmp_path}/src")
    query, = jobs.start_ngram_totals(plain, f"{tmp_path}/src", f"{tmp_path}/out", f"{tmp_path}/cp")
    run_until_done(query)
    metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics)
    assert plain.conf.get(provider, None) is None  # the session itself is as it was
