"""Plan checks: date filters reach the Parquet scan and no Python function runs in the studies."""

from __future__ import annotations

from stationstats.plans import common, conditions, network, rankings, trends
from stationstats.sources.sinks import write_result


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(rankings.top_stations(spark, small_dir))
    assert "GreaterThanOrEqual(date,2024-01-01)" in plan and "LessThanOrEqual(date,2024-12-31)" in plan
    # The province tells stations of one code apart.
    assert "ReadSchema: struct<date:date,station_id:string,state:string,temp:double>" in plan
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_studies_stay_in_the_jvm(spark, small_dir):
    for job in (network.station_count_by_state_year, conditions.condition_days_by_station_year,
                trends.trend_changes, rankings.ranking_study):
        plan = _plan(job(spark, small_dir))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_top_trend_changes_ranks_each_measure(spark, small_dir):
    rows = rankings.top_trend_changes(spark, small_dir).collect()
    assert rows
    per = {}
    for r in rows:
        per.setdefault((r.measure, r.direction), []).append(r)
    for (measure, direction), group in per.items():
        assert [r.top for r in sorted(group, key=lambda r: r.top)] == list(range(1, len(group) + 1))
        assert len(group) <= 5
        incs = [r.inc for r in sorted(group, key=lambda r: r.top)]
        assert incs == sorted(incs, reverse=(direction == "highest"))


def test_day_records_are_typed_where_they_are_read(spark, small_dir):
    """Raw day records are wide, so none of them is exchanged before the typed table is written."""
    assert "rebalance" not in _plan(common.clean_observations_from_raw(spark, small_dir)).lower()


def test_typed_tables_are_packed_tightly(spark, small_dir, tmp_path):
    written = spark.read.parquet(write_result(spark.range(10), str(tmp_path / "result")))
    for table in (written, common.observations(spark, small_dir)):
        assert all(name.endswith(".zstd.parquet") for name in table.inputFiles())
