"""Each job with reference SQL returns the same rows as DuckDB over the same tables (sf0.01)."""

import pytest

from salesplan.jobs.reference_sql import job_queries, unstamped_queries
from tests.helpers import assert_same_rows, duck, duck_rows, job, spark_rows, tables_dir

QUERIES = job_queries()


_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


# sf0.01 is the regular sample; "odd" is a small copy with NULLs, repeated rows and repeated keys.
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, scale, name):
    folder = tables_dir(scale)
    df = job(name)(spark, folder)
    got = spark_rows(df)
    want = duck_rows(_con(folder), QUERIES[name], df.columns)
    assert_same_rows(got, want)


STAMPED = {"copy_plan_targets": ("group_seq", "created_at")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(unstamped_queries()))
def test_stamped_job_matches_reference_sql(spark, scale, name):
    """Jobs that stamp run time and fresh sequence numbers: the other columns equal the SQL,
    the numbers run 1..n without gaps and every row carries one run time."""
    folder = tables_dir(scale)
    df = job(name)(spark, folder).cache()
    seq, stamp = STAMPED[name]
    content = [c for c in df.columns if c not in (seq, stamp)]
    assert_same_rows(spark_rows(df, content), duck_rows(_con(folder), unstamped_queries()[name], content))
    seqs = sorted(r[0] for r in df.select(seq).collect())
    assert seqs == list(range(1, len(seqs) + 1))
    stamps = {r[0] for r in df.select(stamp).distinct().collect()}
    assert len(stamps) <= 1 and None not in stamps
    df.unpersist()
