"""Every job with a DuckDB statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_frame
from stationstats.plans import (
    cleaning, climate, conditions, ingest, landed, network, normals, rankings, records, roster, spatial, trends)

CASES = [
    (cleaning.harmonize_secondary_daily, cleaning.HARMONIZE_SECONDARY_DAILY_SQL),
    (cleaning.harmonize_secondary_stations, cleaning.HARMONIZE_SECONDARY_STATIONS_SQL),
    (cleaning.clean_observations, cleaning.CLEAN_OBSERVATIONS_SQL),
    (cleaning.clean_stations, cleaning.CLEAN_STATIONS_SQL),
    (ingest.station_cards_json, ingest.STATION_CARDS_JSON_SQL),
    (ingest.ingest_windows, ingest.INGEST_WINDOWS_SQL),
    (network.station_count_by_year, network.STATION_COUNT_BY_YEAR_SQL),
    (network.station_count_by_state, network.STATION_COUNT_BY_STATE_SQL),
    (network.station_count_by_altitude_band, network.STATION_COUNT_BY_ALTITUDE_BAND_SQL),
    (network.altitude_band_shares, network.ALTITUDE_BAND_SHARES_SQL),
    (network.station_count_by_state_year, network.STATION_COUNT_BY_STATE_YEAR_SQL),
    (climate.climograph_cards, climate.CLIMOGRAPH_CARDS_SQL),
    (climate.climograph_monthly, climate.CLIMOGRAPH_MONTHLY_SQL),
    (climate.climograph_all_stations, climate.CLIMOGRAPH_ALL_STATIONS_SQL),
    (conditions.conditions_study, conditions.CONDITIONS_STUDY_SQL),
    (conditions.condition_days_by_station_year, conditions.CONDITION_DAYS_BY_STATION_YEAR_SQL),
    (roster.paired_daily, roster.PAIRED_DAILY_SQL),
    (roster.paired_yearly, roster.PAIRED_YEARLY_SQL),
    (roster.evolution_station_cards, roster.EVOLUTION_STATION_CARDS_SQL),
    (roster.evolution_recent_daily, roster.EVOLUTION_RECENT_DAILY_SQL),
    (roster.evolution_global_yearly, roster.EVOLUTION_GLOBAL_YEARLY_SQL),
    (roster.evolution_trends, roster.EVOLUTION_TRENDS_SQL),
    (trends.yearly_series, trends.YEARLY_SERIES_SQL),
    (trends.station_trends, trends.STATION_TRENDS_SQL),
    (trends.trend_lines, trends.TREND_LINES_SQL),
    (trends.yearly_baseline, trends.YEARLY_BASELINE_SQL),
    (trends.trend_changes, trends.TREND_CHANGES_SQL),
    (rankings.top_stations, rankings.TOP_STATIONS_SQL),
    (rankings.ranking_study, rankings.RANKING_STUDY_SQL),
    (spatial.stations_in_boundaries, spatial.STATIONS_IN_BOUNDARIES_SQL),
    (spatial.land_grid_cells, spatial.LAND_GRID_CELLS_SQL),
    (landed.landed_rejects, landed.LANDED_REJECTS_SQL),
    (landed.ingest_landed_daily, landed.INGEST_LANDED_DAILY_SQL),
    (landed.ingest_landed_stations, landed.INGEST_LANDED_STATIONS_SQL),
    (rankings.daily_series, rankings.DAILY_SERIES_SQL),
    (rankings.station_info, rankings.STATION_INFO_SQL),
    (rankings.station_summary, rankings.STATION_SUMMARY_SQL),
    (conditions.top_stations_by_conditions, conditions.TOP_STATIONS_BY_CONDITIONS_SQL),
    (rankings.top_trend_changes, rankings.TOP_TREND_CHANGES_SQL),
    (spatial.thinned_points, spatial.THINNED_POINTS_SQL),
    (records.station_registry, records.STATION_REGISTRY_SQL),
    (records.record_quality, records.RECORD_QUALITY_SQL),
    (records.condition_spells, records.CONDITION_SPELLS_SQL),
    (normals.monthly_anomalies, normals.MONTHLY_ANOMALIES_SQL),
    (normals.national_anomalies, normals.NATIONAL_ANOMALIES_SQL),
    (normals.rain_return_levels, normals.RAIN_RETURN_LEVELS_SQL),
    (normals.climate_classes, normals.CLIMATE_CLASSES_SQL),
    (roster.evolution_changes, roster.EVOLUTION_CHANGES_SQL),
    (roster.roster_selection, roster.ROSTER_SELECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir).toPandas(), duck_frame(data_dir, sql))
