"""Every query with a reference statement returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, data_dir, duck_over

from ledgerlens.plans import queries
from ledgerlens.plans.reference_sql import REFERENCE_SQL
from ledgerlens.streaming import queries as stream_queries

BATCH = sorted(n for n in REFERENCE_SQL if hasattr(queries, n))
STREAMING = sorted(n for n in REFERENCE_SQL if hasattr(stream_queries, n))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck_over(folder)


@pytest.mark.parametrize("name", BATCH)
def test_batch_query_matches_reference(spark, tables, name):
    folder, con = tables
    assert_same_rows(getattr(queries, name)(spark, folder), con, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", STREAMING)
def test_streaming_query_matches_reference(spark, tables, name):
    folder, con = tables
    assert_same_rows(getattr(stream_queries, name)(spark, folder), con, REFERENCE_SQL[name])


def test_every_reference_statement_has_a_query():
    built_elsewhere = {"upsert_transfers", "land_raw_log_batches", "stream_restart_from_checkpoint"}
    assert set(REFERENCE_SQL) - set(BATCH) - set(STREAMING) == built_elsewhere
