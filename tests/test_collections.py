import pytest

from tests.oracle import assert_matches
from vecferry.operators import collections as c


@pytest.mark.parametrize("job,sql", [
    (c.scan_collection, c.SCAN_COLLECTION_SQL),
    (c.clone_collection, c.CLONE_COLLECTION_SQL),
    (c.append_collection, c.APPEND_COLLECTION_SQL),
    (c.migrate_with_skip, c.MIGRATE_WITH_SKIP_SQL),
], ids=["scan", "clone", "append", "skip"])
def test_collection_jobs_match_sql(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def test_scan_reads_only_declared_columns(spark, small):
    plan = c.scan_collection(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(coll_id), EqualTo(coll_id," in plan
    assert "bvec" not in plan.split("ReadSchema:")[1].split("\n")[0]
