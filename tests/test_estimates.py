"""Tests that sketch estimates are within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from starsmith.analytics import estimates
from starsmith.definitions import expand_sql_references
from tests.support import sql


@pytest.fixture(params=["small_source", "odd_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(source, query):
    return sql(source, expand_sql_references(query))[1]


def test_active_customers(spark, source):
    query = """
        SELECT period, count(*), count(DISTINCT sls_cust_id), count(DISTINCT sls_ord_num)
        FROM (SELECT *, unnest([day[:7], day[:4], 'all']) AS period
              FROM (SELECT *, sls_order_dt::TEXT AS day FROM $silver_sales) WHERE day IS NOT NULL)
        GROUP BY period ORDER BY period
    """
    assert sorted(
        map(tuple, estimates.approx_active_customers(spark, source).collect())
    ) == [
        (
            period,
            n_lines,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for period, n_lines, *distinct_counts in query_exact_rows(source, query)
    ]


def test_order_value_quantiles(spark, source):
    query = """
        SELECT year, list_sort(list(value)) FROM (
            SELECT year(min(sls_order_dt)) AS year, coalesce(sum(sls_sales), 0) AS value
            FROM $silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
        ) GROUP BY year
    """
    values_by_year = dict(query_exact_rows(source, query))
    rows = estimates.approx_order_value_quantiles(spark, source).collect()
    assert len(rows) == len(values_by_year) * len(estimates.PERCENTILES)
    for year, percentile, count, value in rows:
        values = values_by_year[year]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_keys(spark, source):
    query = """
        SELECT name, key, count(*) / (SELECT count(*) FROM crm_sales_details)
        FROM (SELECT unnest(['sls_cust_id', 'sls_prd_key']) AS name,
                     unnest([sls_cust_id::TEXT, sls_prd_key]) AS key FROM crm_sales_details)
        WHERE key IS NOT NULL GROUP BY name, key
    """
    exact_freq = {
        (name, key): value for name, key, value in query_exact_rows(source, query)
    }
    rows = estimates.approx_hot_keys(spark, source).collect()
    approx_freq = {(name, key): n_lines / total for name, key, n_lines, total in rows}
    assert {key for key in exact_freq if exact_freq[key] >= 0.002} <= set(approx_freq)
    assert all(
        exact_freq[key] >= 0.001 and abs(exact_freq[key] - approx_freq[key]) <= 0.001
        for key in approx_freq
    )


def test_key_overlap(spark, source):
    queries = {
        "crm": "SELECT cst_key FROM crm_cust_info",
        "demographics": "SELECT cid FROM $silver_demographics",
        "locations": "SELECT cid FROM $silver_locations",
    }
    keys = {
        name: set(query_exact_rows(source, query)) - {(None,)}
        for name, query in queries.items()
    }
    rows = estimates.approx_key_overlap(spark, source).collect()
    assert len(rows) == 3
    for row in rows:
        a, b = keys[row.source_a], keys[row.source_b]
        assert (row.keys_a, row.keys_b) == pytest.approx((len(a), len(b)), rel=0.03)
        assert row.shared_keys == pytest.approx(len(a & b), abs=0.05 * len(a | b))
