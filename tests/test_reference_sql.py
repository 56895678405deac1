"""Every query with a reference statement returns the same rows as DuckDB,
on the smallest sample and on the sample with nulls and repeated rows."""

import pytest

from phrasefill import queries
from phrasefill.sql import REFERENCE_SQL
from tests.compare import diff, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    got = spark_rows(getattr(queries, name)(spark, data_dir))
    want = duck_rows(data_dir, REFERENCE_SQL[name])
    assert diff(got, want) == ""
