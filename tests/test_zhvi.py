"""Home value index series and statistics against plain SQL."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, data_dir
from hearth.plans import zhvi as Z

CASES = [
    (Z.zhvi_monthly, Z.ZHVI_MONTHLY_SQL),
    (Z.zhvi_monthly_change, Z.ZHVI_MONTHLY_CHANGE_SQL),
    (Z.zhvi_yoy_change, Z.ZHVI_YOY_CHANGE_SQL),
    (Z.zhvi_trailing_12m_mean, Z.ZHVI_TRAILING_12M_MEAN_SQL),
    (Z.zhvi_latest_value, Z.ZHVI_LATEST_VALUE_SQL),
    (Z.zhvi_cagr_5y, Z.ZHVI_CAGR_5Y_SQL),
    (Z.national_year_stats, Z.NATIONAL_YEAR_STATS_SQL),
    (Z.zip_price_tiers, Z.ZIP_PRICE_TIERS_SQL),
    (Z.top_growth_zips, Z.TOP_GROWTH_ZIPS_SQL),
    (Z.zhvi_state_monthly, Z.ZHVI_STATE_MONTHLY_SQL),
    (Z.zhvi_state_yoy_change, Z.ZHVI_STATE_YOY_CHANGE_SQL),
    (Z.zhvi_volatility_by_year, Z.ZHVI_VOLATILITY_BY_YEAR_SQL),
    (Z.zhvi_jump_alerts, Z.ZHVI_JUMP_ALERTS_SQL),
    (Z.zhvi_max_drawdown, Z.ZHVI_MAX_DRAWDOWN_SQL),
    (Z.zhvi_gap_fill, Z.ZHVI_GAP_FILL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(query(spark, folder), sql, folder)


def test_gap_fill_is_gap_free(spark):
    df = Z.zhvi_gap_fill(spark, data_dir("sf0.01"))
    spans = df.groupBy("zip").agg({"month": "count"}).collect()
    latest = {r["zip"]: r for r in Z.zhvi_latest_value(spark, data_dir("sf0.01")).collect()}
    for r in spans:
        lo, hi = latest[r["zip"]]["first_month"], latest[r["zip"]]["latest_month"]
        months = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
        assert r["count(month)"] == months
