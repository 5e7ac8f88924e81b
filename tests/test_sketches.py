"""Approximate queries stay within their stated error of the exact DuckDB answer."""

from salesplan.jobs import facts
from salesplan.jobs.reference_sql import shared_sql
from tests.helpers import duck


def test_active_partners_within_five_percent(spark, sf001):
    got = {(r["month"], r["company_id"]): r["partners"] for r in facts.approx_active_partners(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.execute(shared_sql() + """
        SELECT CAST(date_trunc('month', day) AS DATE) AS month, company_id, count(DISTINCT partner_id) AS n
        FROM sales_lines WHERE partner_id IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for month, company, n in exact:
        assert abs(got[(month, company)] - n) <= 0.05 * n


def test_line_value_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["company_id"]: r for r in facts.approx_line_value_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    nets = con.execute(shared_sql() + """
        SELECT company_id, list(CAST(net AS DOUBLE)) FROM sales_lines WHERE net IS NOT NULL GROUP BY company_id
    """).fetchall()
    assert len(got) == len(nets)
    for company, values in nets:
        n = len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[company][col]
            at_or_below = sum(1 for x in values if x <= v)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1, (company, col, v, at_or_below, q * n)
