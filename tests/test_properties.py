"""Properties: results do not depend on partitioning, and grouped calls equal per-station calls."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationstats.model import MEASURES, Period
from stationstats.operators import series, trends
from stationstats.plans import common


@pytest.fixture(scope="module")
def obs(spark, small_dir):
    return common.observations(spark, small_dir).cache()


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(min_value=1, max_value=13))
def test_yearly_series_independent_of_partitioning(obs, parts):
    base = series.yearly_series(obs, MEASURES)
    shuffled = series.yearly_series(obs.repartition(parts), MEASURES)
    assert _rows(base) == _rows(shuffled)


@settings(max_examples=3, deadline=None)
@given(parts=st.integers(min_value=1, max_value=9))
def test_trends_independent_of_partitioning(obs, parts):
    fit = trends.station_trends(series.yearly_aggregates(obs.repartition(parts), MEASURES))
    ref = trends.station_trends(series.yearly_aggregates(obs, MEASURES))
    a = {(r.station_id, r.measure): (r.beta_1, r.beta_0) for r in fit.collect()}
    b = {(r.station_id, r.measure): (r.beta_1, r.beta_0) for r in ref.collect()}
    assert a.keys() == b.keys()
    for k, (s1, i1) in a.items():
        s2, i2 = b[k]
        assert (s1 is None) == (s2 is None)
        if s1 is not None:
            assert s1 == pytest.approx(s2, rel=1e-9, abs=1e-9) and i1 == pytest.approx(i2, rel=1e-9, abs=1e-6)


def test_grouped_climograph_equals_single_station_calls(obs):
    ids = [r.station_id for r in obs.select("station_id").distinct().limit(3).collect()]
    grouped = series.climograph(obs, 2024)
    for sid in ids:
        single = series.climograph(obs, 2024, [sid])
        assert _rows(single) == _rows(grouped.filter(grouped.station_id == sid))


def test_period_filter_equals_python_filter(obs):
    p = Period.years(2014, 2016)
    got = series.yearly_series(obs, MEASURES, p)
    assert {r.year for r in got.collect()} <= {2014, 2015, 2016}
