"""Streams give the same rows as the batch jobs, also after a restart."""

from __future__ import annotations

from shelfwise import jobs
from shelfwise.sources.tables import table_path
from shelfwise.streaming.pages import run_page_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_page_stream_equals_batch_and_survives_restart(spark, small, tmp_path):
    base = str(tmp_path / "pages")
    streamed = run_page_stream(spark, table_path(small, "listing_pages"), base)
    batch = jobs.page_listing_ingest(spark, small)
    assert _rows(streamed) == _rows(batch)
    again = run_page_stream(spark, table_path(small, "listing_pages"), base)
    assert _rows(again) == _rows(batch)
