"""Test models and approximate aggregates against brute force, known results and holdout data."""

import math
import random
from itertools import combinations
from pathlib import Path
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, when

from pricemill.conventions import BASKET_DIVISIONS
from pricemill.models import ConvergenceError
from pricemill.models.clusters import cluster_profiles
from pricemill.models.composition import fit_composition_adjusted_trend
from pricemill.models.forecast import backtest, forecast_inflation
from pricemill.models.headline import fit_basket_weights, nowcast
from pricemill.models.peers import find_nearest_peers
from pricemill.models.regression import (
    fit_robust_regression,
    solve_ols,
    solve_on_simplex,
)
from pricemill.operators.cells import get_headline_cells, aggregate_monthly_cells
from pricemill.plans import (
    analytics,
    analytics_sql,
    estimates,
    estimates_sql,
    quality,
    quality_sql,
)
from pricemill.plans.shared_sql import CELL_CHANGES_CTE, CELLS_CTE
from pricemill.session import create_local_df
from pricemill.sources.published import Source
from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.made_up import PANEL_SCHEMA, month

PROFILES_SCHEMA = (
    "state string, food_cpi double, housing_cpi double, transport_cpi double"
)
HEADLINE_CELLS_SCHEMA = "state string, month date, index_value double"

LATEST_MONTH_SQL = "(SELECT max(month) FROM cells)"


def make_profiles(spark, points):
    return create_local_df(
        spark,
        [(f"S{i:05d}", *map(float, point)) for i, point in enumerate(points)],
        PROFILES_SCHEMA,
    )


def make_skewed_points(size):
    """Generate dense points with ties, one third duplicates, and outliers from misplaced decimal points."""
    rng = np.random.default_rng(5)
    points = np.round(rng.normal(130, 4, (size, 3)), 1)
    points[::3] = points[0]
    points[1::50, 0] *= 10
    points[2::150, 2] *= 10_000
    return points


def scale_latest_year(panel):
    is_latest_year = col("date") >= add_months(
        panel.select(F.max("date")).scalar(), -11
    )
    scaled_index = when(
        is_latest_year & (col("division") == "overall"), col("index") * 3
    )
    return panel.withColumn("index", coalesce(scaled_index, "index"))


@pytest.mark.parametrize("size", [1, 4, 17, 1500])
@pytest.mark.parametrize(
    "coalesced", ["true", "false"], ids=["one partition", "many partitions"]
)
def test_nearest_peers_match_brute_force(spark, configure, size, coalesced):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": coalesced})
    points, expected = make_skewed_points(size), []
    for i, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [j for j in np.argsort(distances, kind="stable") if j != i][:5]
        expected += [
            (f"S{i:05d}", rank, f"S{j:05d}", distances[j].item())
            for rank, j in enumerate(nearest, 1)
        ]
    assert_rows(find_nearest_peers(make_profiles(spark, points)), expected)


def assert_good_clusters(rows):
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    num_clusters = min(5, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.99
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize(
    "points",
    [make_skewed_points(600), [(1, 1, 1)] * 9, [(1, 1, 1), (1, 1, 2), (5, 5, 5)] * 3],
    ids=["outliers", "one profile", "three profiles"],
)
def test_clusters_are_non_empty_and_converged(spark, points):
    assert_good_clusters(collect_rows(cluster_profiles(make_profiles(spark, points))))


def test_cluster_states_on_sample_data(spark, medium_dir):
    clusters = estimates.cluster_states(spark, medium_dir)
    assert_matches_sql(
        clusters.drop("cluster_id"), medium_dir, estimates_sql.LATEST_PROFILES
    )
    assert_good_clusters(collect_rows(clusters))


def test_adjusted_trend_matches_least_squares_per_connected_component(spark):
    rng = random.Random(4)
    chain = {f"chain {start}": (start, start + 1) for start in range(10)}
    unbalanced = {
        f"ragged {n}": (20, *rng.sample(range(21, 30), rng.randrange(9)))
        for n in range(12)
    }
    cells, expected = [], []
    for component in (chain, unbalanced, {"alone": (40,)}):
        rows = [
            (state, t, rng.uniform(90, 140))
            for state, reported_months in component.items()
            for t in reported_months
        ]
        months = sorted({t for _, t, _ in rows})
        design = [
            [state == name for name in component] + [t == offset for offset in months]
            for state, t, _ in rows
        ]
        zero_sum = [1] * len(component) + [0] * len(months)
        log_levels = [math.log(level) for *_, level in rows]
        effects = np.linalg.lstsq(
            np.array([*design, zero_sum], float), [*log_levels, 0]
        )[0][len(component) :]
        for offset, effect in zip(months, effects, strict=True):
            levels = [level for _, t, level in rows if t == offset]
            expected.append(
                (
                    month(offset),
                    len(levels),
                    sum(levels) / len(levels),
                    math.exp(effect),
                )
            )
        cells += [(state, month(t), level) for state, t, level in rows]
    assert_rows(
        fit_composition_adjusted_trend(
            create_local_df(spark, cells, HEADLINE_CELLS_SCHEMA)
        ),
        expected,
    )


def test_adjusted_trend_of_balanced_panel_equals_geometric_mean(spark, landing):
    expected = [
        (month(t), 2, 110.0 + t, math.sqrt((100 + t) * (120 + t))) for t in range(14)
    ]
    assert_rows(estimates.composition_adjusted_trend(spark, str(landing)), expected)


def test_forecast_extrapolates_constant_growth_despite_outliers(spark):
    def make_series(state, months, outlier_months=()):
        return [
            (state, month(t), 100 * 1.01**t * (10 if t in outlier_months else 1))
            for t in months
        ]

    months_with_gap = [t for t in range(36) if t != 30]
    cells = (
        make_series("slipped", months_with_gap, (7,))
        + make_series("short", range(13, 36))
        + make_series("stopped", range(35))
    )
    forecasts = forecast_inflation(
        create_local_df(
            spark,
            cells + make_series("ends wrong", range(36), (35,)),
            HEADLINE_CELLS_SCHEMA,
        )
    )

    yoy_change = (1.01**12 - 1) * 100
    expected = [
        (
            "slipped",
            month(35 + h),
            h,
            100 * 1.01 ** (35 + h),
            None if h == 7 else yoy_change,
        )
        for h in range(1, 13)
    ]
    assert_rows(forecasts.filter("state <> 'ends wrong'"), expected)
    first_forecast = forecasts.filter("state = 'ends wrong' AND horizon = 1").first()
    assert first_forecast.forecast_index == pytest.approx(100 * 1.01**36, rel=0.02)


def test_state_forecasts_beat_naive_baseline(spark, medium_dir):
    cells = get_headline_cells(Source(spark, medium_dir).panel())
    actuals = {(state, period): level for state, period, level in collect_rows(cells)}
    latest_month = max(period for _, period in actuals)
    origin = latest_month.replace(year=latest_month.year - 1)
    forecasts = [
        row
        for row in collect_rows(forecast_inflation(cells.filter(cells.month <= origin)))
        if row[:2] in actuals
    ]
    error = median(
        abs(level / actuals[state, period] - 1)
        for state, period, _, level, _ in forecasts
    )
    assert error < median(
        abs(actuals[state, origin] / actuals[state, period] - 1)
        for state, period, *_ in forecasts
    )


def test_every_current_state_with_enough_history_gets_twelve_forecasts(
    spark, awkward_dir
):
    forecasts = estimates.forecast_state_inflation(spark, awkward_dir)
    sql = f"""
        WITH {CELLS_CTE}
        SELECT state, unnest(range(1, 13)) FROM cells WHERE division = 'overall'
        GROUP BY state HAVING count(*) >= 24 AND max(month) = {LATEST_MONTH_SQL}"""
    valid_df = forecasts.filter("forecast_index > 0 AND forecast_index < double('inf')")
    assert_rows(valid_df.select("state", "horizon"), run_sql(awkward_dir, sql))


def test_backtest_beats_baseline_without_holdout_leakage(spark, small_dir):
    backtest_df = estimates.forecast_backtest(spark, small_dir)
    sql = f"""
        WITH {CELLS_CTE},
        counted AS (SELECT *, count(*) OVER (PARTITION BY state, division ORDER BY month) AS n FROM cells)
        SELECT state, division, c.month, date_diff('month', o.month, c.month)::INTEGER AS horizon,
            c.index_value AS actual, o.index_value AS baseline
        FROM counted o JOIN cells c USING (state, division)
        WHERE o.month = {LATEST_MONTH_SQL} - INTERVAL 1 YEAR AND n >= 24 AND c.month > o.month"""
    assert_matches_sql(backtest_df.drop("predicted"), small_dir, sql)
    error_exprs = (
        f"median(abs({column} / actual - 1))" for column in ("predicted", "baseline")
    )
    error, baseline_error = backtest_df.selectExpr(*error_exprs).first()
    assert error <= 0.8 * baseline_error
    perturbed_df = backtest(
        aggregate_monthly_cells(scale_latest_year(Source(spark, small_dir).panel()))
    )
    assert_rows(perturbed_df.drop("actual"), backtest_df.drop("actual"))


def test_nowcast_halves_baseline_error_without_target_leakage(spark, medium_dir):
    nowcast_df = estimates.nowcast_headline(spark, medium_dir)
    sql = f"""
        WITH {CELL_CHANGES_CTE}
        SELECT state, month, max(mom_change) FILTER (division = 'overall') AS actual_mom
        FROM changes WHERE month > {LATEST_MONTH_SQL} - INTERVAL 1 YEAR
        GROUP BY ALL HAVING count(mom_change) FILTER (division IN ('01', '04', '07')) = 3"""
    assert_matches_sql(nowcast_df.drop("predicted_mom"), medium_dir, sql)
    error, baseline_error = nowcast_df.selectExpr(
        "median(abs(predicted_mom - actual_mom))", "median(abs(actual_mom))"
    ).first()
    assert error <= baseline_error / 2
    perturbed_df = nowcast(scale_latest_year(Source(spark, medium_dir).panel()))
    assert_rows(perturbed_df.drop("actual_mom"), nowcast_df.drop("actual_mom"))


def test_known_weights_are_recovered_despite_outliers(spark):
    rng = random.Random(6)
    weights = {"01": 0.6, "02": 0.0, "03": 0.3, "04": 0.1}
    rows = []
    for t in range(400):
        levels = {code: rng.uniform(110, 150) for code in weights}
        levels["overall"] = sum(
            weight * levels[code] for code, weight in weights.items()
        )
        for code, level in levels.items():
            rows.append(
                ("A", month(t), code, level * rng.choices((1, 10, 1e4), (98, 1, 1))[0])
            )
    fitted = collect_rows(
        fit_basket_weights(create_local_df(spark, rows, PANEL_SCHEMA), list(weights))
    )
    assert {code: weight for code, weight, _ in fitted} == pytest.approx(
        weights, abs=0.01
    )


def test_fitted_weights_explain_sample_headline(spark, small_dir, awkward_dir):
    codes, weights, counts = zip(
        *sorted(collect_rows(estimates.implied_basket_weights(spark, small_dir))),
        strict=True,
    )
    sql = f"""
        WITH {CELLS_CTE}
        SELECT list(index_value ORDER BY division) FROM cells WHERE division IN {(*BASKET_DIVISIONS, "overall")}
        GROUP BY state, month HAVING count(*) = 14"""
    observed = np.array([levels for (levels,) in run_sql(small_dir, sql)])
    components = observed[:, :-1]
    headline = observed[:, -1]
    assert codes == BASKET_DIVISIONS
    assert set(counts) == {len(observed)}
    assert min(weights) >= 0
    assert sum(weights) == pytest.approx(1)
    assert (
        np.median(abs(components @ weights - headline))
        <= np.median(abs(components.mean(axis=1) - headline)) / 2
    )
    assert estimates.implied_basket_weights(spark, awkward_dir).isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_simplex_solver_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    design = rng.normal(size=(8, 5)) + rng.normal(size=(8, 1)) * rng.uniform(0, 4, 5)
    gram, min_loss = design.T @ design, math.inf
    for support in (
        subset for size in range(1, 6) for subset in combinations(range(5), size)
    ):
        solution = np.linalg.solve(
            gram[np.ix_(support, support)], np.ones(len(support))
        )
        if solution.min() >= 0:
            min_loss = min(min_loss, 1 / solution.sum())
    weights = solve_on_simplex(gram)
    assert weights.min() >= 0
    assert weights @ gram @ weights == pytest.approx(min_loss)


@pytest.mark.parametrize("batch_rows", ["1", "7"])
def test_smoothing_preserves_state_across_arrow_batches(
    spark, configure, awkward_dir, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    assert_matches_sql(
        analytics.smooth_index_trend(spark, awkward_dir),
        awkward_dir,
        analytics_sql.SMOOTHED_TREND,
    )


@pytest.fixture(params=["awkward", "large"])
def sketched_dir(request, awkward_dir, small_dir):
    """Return the edge-case dataset or the largest sample, needed because sketches are exact on small inputs."""
    return (
        awkward_dir
        if request.param == "awkward"
        else str(Path(small_dir).with_name("sf0.1"))
    )


def test_approximate_coverage_is_within_tolerance(spark, sketched_dir):
    exact = {
        row[:2]: row[2:] for row in run_sql(sketched_dir, quality_sql.EXACT_COVERAGE)
    }
    approximate = {
        row[:2]: row[2:]
        for row in collect_rows(quality.approx_coverage_profile(spark, sketched_dir))
    }
    assert approximate.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert approximate[key][0] == row_count
        assert list(approximate[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_approximate_quantiles_are_within_one_percent_rank_error(spark, sketched_dir):
    exact = {
        row[:2]: row[2]
        for row in run_sql(sketched_dir, analytics_sql.SORTED_INFLATION_RATES)
    }
    approximate = {
        row[:2]: row[2:]
        for row in collect_rows(
            analytics.approx_inflation_quantiles(spark, sketched_dir)
        )
    }
    assert approximate.keys() == exact.keys()
    for key, (size, *quantiles) in approximate.items():
        assert size == len(exact[key])
        for q, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.01) * size), 1)
            max_rank = min(math.ceil((q + 0.01) * size), size)
            assert exact[key][min_rank - 1] <= estimate <= exact[key][max_rank - 1]


def test_iterative_models_raise_when_not_converged(spark):
    rng = random.Random(3)
    profiles = make_profiles(
        spark, [[rng.uniform(100, 200) for _ in range(3)] for _ in range(60)]
    )
    terms = [col(name) for name in profiles.columns[-3:]]
    with pytest.raises(ConvergenceError, match="after 1 passes"):
        cluster_profiles(profiles, max_passes=1)
    with pytest.raises(ConvergenceError, match="after 2 passes"):
        fit_robust_regression(profiles, terms, solve_ols, tolerance=1e-12, max_passes=2)
