import pytest

from tests.oracle import assert_matches
from vecferry.plans import checks
from vecferry.plans import selectors as s

CATALOG = [("default", "quickstart", 1), ("default", "Scratch", 2), ("default", "scratch", 3),
           ("sales", "orders", 4), ("sales", "customer", 5), ("corpus", "events", 6)]


def names(collections, skip=""):
    return [f"{d}.{c}" for d, c, _ in s.resolve_names(collections, skip, CATALOG)]


def test_wildcards_expand_by_code_point():
    assert names("*") == ["corpus.events", "default.Scratch", "default.quickstart", "default.scratch",
                          "sales.customer", "sales.orders"]
    assert names("sales.*, corpus.events") == ["sales.customer", "sales.orders", "corpus.events"]


def test_bare_name_means_default_and_trailing_comma_is_ignored():
    assert names("quickstart,") == ["default.quickstart"]


def test_duplicates_keep_first_position_and_skip_removes_all():
    assert names("sales.orders,sales.*") == ["sales.orders", "sales.customer"]
    assert names("sales.*,sales.orders", "sales.orders") == ["sales.customer"]
    assert names("*", "sales.*") == ["corpus.events", "default.Scratch", "default.quickstart",
                                     "default.scratch"]
    assert names("sales.*", "sales.orders, sales.customer") == []


def test_names_are_case_sensitive():
    assert names("Scratch") == ["default.Scratch"]
    with pytest.raises(s.SelectorError):
        names("QUICKSTART")


@pytest.mark.parametrize("bad", ["a.b.c", "a.", ".orders", "a,,b", "*.orders", "sales.ord*", "*.*", ",x"])
def test_malformed_items_are_refused(bad):
    with pytest.raises(s.SelectorError):
        names(bad)


def test_missing_named_collection_is_refused():
    with pytest.raises(s.SelectorError):
        names("sales.returns")


ORACLE_CASES = [
    (s.resolve_selectors, checks.RESOLVE_SELECTORS_SQL),
    (checks.check_target_conflicts, checks.CHECK_TARGET_CONFLICTS_SQL),
    (checks.alias_map, checks.ALIAS_MAP_SQL),
    (checks.create_target_databases, checks.CREATE_TARGET_DATABASES_SQL),
    (checks.check_schema_compatibility, checks.CHECK_SCHEMA_COMPATIBILITY_SQL),
    (checks.index_build_plan, checks.INDEX_BUILD_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_plan_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_matches(job(spark, root), root, sql)


def test_conflicts_under_target_db(spark, small):
    got = {(r.source, r.problem) for r in checks.check_target_conflicts(
        spark, small, "helpdesk.faq_chunks,legacy.faq_chunks", target_db="merged").collect()}
    assert ("helpdesk.faq_chunks", "name_clash") in got
    assert ("legacy.faq_chunks", "name_clash") in got
    assert ("helpdesk.faq_chunks", "alias_clash") in got


def test_clone_definitions_lists_every_item(spark, small):
    rows = checks.clone_definitions(spark, small, "sandbox.partition_test", target_db="x").collect()
    parts = sorted(r.name for r in rows if r.kind == "partition")
    assert parts == ["007", "7", "_default"]
    assert {r.target for r in rows} == {"x.partition_test"}
    assert sum(r.kind == "collection" for r in rows) == 1
