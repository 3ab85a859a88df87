import pytest

from tests.oracle import assert_matches
from vecferry.streaming import jobs as s


@pytest.mark.parametrize("job,sql", [
    (s.stream_copy_collections, s.STREAM_COPY_COLLECTIONS_SQL),
    (s.stream_upsert_latest, s.STREAM_UPSERT_LATEST_SQL),
    (s.stream_late_row_drop, s.STREAM_LATE_ROW_DROP_SQL),
    (s.stream_window_counts, s.STREAM_WINDOW_COUNTS_SQL),
    (s.stream_version_counts, s.STREAM_VERSION_COUNTS_SQL),
], ids=["copy", "upsert", "late_drop", "windows", "versions"])
def test_stream_matches_sql(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def _split_export(src, dest, parts, upto=None):
    """Copy the export with entity rows cut into ``parts`` files by export time, oldest first."""
    import os
    import duckdb
    con = duckdb.connect()
    os.makedirs(dest, exist_ok=True)
    for t in ["catalog_dbs", "catalog_colls", "catalog_fields", "catalog_parts", "catalog_aliases",
              "catalog_indexes", "target_colls", "target_rows"]:
        if not os.path.exists(f"{dest}/{t}.parquet"):
            con.execute(f"copy (select * from '{src}/{t}.parquet') to '{dest}/{t}.parquet' (format parquet)")
    cuts = con.execute(f"select quantile_disc(batch_ts, [{', '.join(str(i / parts) for i in range(1, parts))}]) "
                       f"from '{src}/entity_rows.parquet'").fetchone()[0]
    bounds = ["timestamp '1900-01-01'"] + [f"timestamp '{c}'" for c in cuts] + ["timestamp '2999-01-01'"]
    for i in range(parts if upto is None else upto):
        path = f"{dest}/entity_rows-{i:03d}.parquet"
        if os.path.exists(path):
            continue
        con.execute(f"copy (select * from '{src}/entity_rows.parquet' where batch_ts >= {bounds[i]} "
                    f"and batch_ts < {bounds[i + 1]} order by batch_ts) to '{path}' (format parquet)")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize("job,sql", [
    (s.stream_late_row_drop, s.STREAM_LATE_ROW_DROP_SQL),
    (s.stream_window_counts, s.STREAM_WINDOW_COUNTS_SQL),
    (s.stream_copy_collections, s.STREAM_COPY_COLLECTIONS_SQL),
    (s.stream_upsert_latest, s.STREAM_UPSERT_LATEST_SQL),
], ids=["late_drop", "windows", "copy", "upsert"])
def test_stream_survives_restart_across_micro_batches(spark, small, tmp_path, job, sql):
    export = str(tmp_path / "export")
    out = str(tmp_path / "out")
    _split_export(small, export, 4, upto=2)
    job(spark, export, out=out, files_per_batch=1).collect()
    _split_export(small, export, 4)
    assert_matches(job(spark, export, out=out, files_per_batch=1), small, sql)


def test_hourly_windows_do_not_depend_on_the_session_time_zone(spark, small):
    want = sorted(map(tuple, s.stream_window_counts(spark, small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, s.stream_window_counts(spark, small).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job,sql", [
    (s.stream_late_row_drop, s.STREAM_LATE_ROW_DROP_SQL),
    (s.stream_window_counts, s.STREAM_WINDOW_COUNTS_SQL),
], ids=["late_drop", "windows"])
def test_export_time_may_go_on_in_the_next_file(spark, small, tmp_path, job, sql):
    import os
    import duckdb
    export = str(tmp_path / "export")
    _split_export(small, export, 2, upto=0)
    for i in range(1, 6):
        path = f"{export}/entity_rows-{i}.parquet"
        duckdb.execute(f"copy (select * exclude part from (select *, ntile(5) over (order by batch_ts, updated_at desc) as part "
                       f"from '{small}/entity_rows.parquet') where part = {i}) to '{path}' (format parquet)")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    assert_matches(job(spark, export, files_per_batch=1), small, sql)
