"""Test that queries match their reference SQL, where it exists, and that all queries handle empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cabyield.catalog import QUERY_PACKAGES, get_all_queries, discover_queries
from cabyield.session import changed_settings
from cabyield.sql_twins import load_sql_equivalent, list_sql_equivalents
from tests.comparing import assert_same_table, run_sql

QUERIES = get_all_queries()
REFERENCE_SQL = {
    name: load_sql_equivalent(package, name)
    for package in QUERY_PACKAGES
    for name in sorted(list_sql_equivalents(package))
}

# Session config for each extract. odd_extract has trips in the hour that its time zone skips
# when daylight saving time starts in March.
EXTRACT_CONFS = {
    "city_extract": {},
    "odd_extract": {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "3",
    },
    "empty_extract": {},
}


@pytest.mark.parametrize("package", QUERY_PACKAGES)
def test_every_reference_sql_has_matching_query(package):
    assert list_sql_equivalents(package) <= set(discover_queries(package))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - REFERENCE_SQL.keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_extract, name
):
    assert QUERIES[name](spark, empty_extract).collect() == []


@pytest.fixture(scope="class", params=EXTRACT_CONFS)
def results(request, spark):
    """Yield an extract path and a future per selected query. Running queries serially leaves most cores idle."""
    extract_dir = request.getfixturevalue(request.param)
    selected_params = (
        item.callspec.params for item in request.session.items if item.cls is TestTwins
    )
    query_names = [
        params["name"]
        for params in selected_params
        if params["results"] == request.param
    ]

    def run_query(name):
        return QUERIES[name](spark, extract_dir).toArrow()

    with changed_settings(spark, EXTRACT_CONFS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield extract_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


class TestTwins:
    """This class exists only to scope the session config changes made by ``results``."""

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_query_matches_reference_sql(self, results, name):
        extract_dir, futures = results
        assert_same_table(
            futures[name].result(), run_sql(REFERENCE_SQL[name], extract_dir)
        )
