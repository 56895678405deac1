"""Plan properties: no Python in the core pipeline, scans read only what they need."""

from phrasefill import queries
from phrasefill.operators import counts
from phrasefill.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = _plan(queries.lookup_lateness(spark, d))
    assert "ReadSchema: struct<lookup_id:bigint,asked_at:timestamp,arrived_at:timestamp>" in plan


def test_top_candidates_limits_before_shuffle(spark, data_root):
    plan = _plan(queries.top_candidates(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_record_dedupe_shuffles_on_identity(spark, data_root):
    plan = _plan(counts.ngram_totals(read_table(spark, f"{data_root}/sf0.001", "ngram_records")))
    assert "hashpartitioning(shard" in plan
