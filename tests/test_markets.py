"""The market ranking equals its DuckDB statement."""

from __future__ import annotations

import pytest

from panelcast.plans.markets import tour_market_ranking
from panelcast.plans.markets_sql import MARKET_RANKING_SQL
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ranking(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches(tour_market_ranking(spark, data), MARKET_RANKING_SQL, data)
