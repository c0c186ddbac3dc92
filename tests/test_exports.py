"""CSV round trips and text exports."""

from __future__ import annotations

import datetime as dt

import pytest


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_catalog_export_round_trip(spark, table_set):
    from shelfwise import jobs

    from .conftest import data_dir
    root = data_dir(table_set)
    back = jobs.catalog_export_csv(spark, root)
    direct = jobs.catalog_refresh(spark, root).select(*back.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, direct.collect()))
