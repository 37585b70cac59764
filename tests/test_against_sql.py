"""Each counting query equals its SQL statement run by DuckDB over the same tables."""

import pytest

from stormlens.plans import duckdb_sql, queries
from frames import compare

IN_LIBRARY = sorted(n for n in duckdb_sql.BY_QUERY if hasattr(queries, n))


@pytest.mark.parametrize("name", IN_LIBRARY)
def test_query_matches_sql(spark, sf001, name):
    ok, msg = compare(getattr(queries, name)(spark, sf001), sf001, duckdb_sql.BY_QUERY[name])
    assert ok, msg


@pytest.mark.parametrize("name", [ "enriched_incidents",
                                  "condition_frequency", "segment_frequency", "exposure_adjusted_ranking",
                                  "complaint_time_check", "snapped_requests", "rollover_condition_frequency"])
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    ok, msg = compare(getattr(queries, name)(spark, odd), odd, duckdb_sql.BY_QUERY[name])
    assert ok, msg
