"""Least squares, inference and diagnostics against hand-checked values."""

from __future__ import annotations

import math

import numpy as np
import pytest

from playmarts.functions.student_t import t_quantile, t_two_sided_p
from playmarts.operators import regression as reg


@pytest.fixture(scope="module")
def four_points(spark):
    rows = [("A", 2020, 1.0, 2.0), ("B", 2020, 2.0, 4.5), ("A", 2021, 3.0, 5.0), ("B", 2021, 4.0, 9.0)]
    return spark.createDataFrame(rows, "team string, season int, early_epa double, late_epa double")


def test_fit_and_inference(four_points):
    fit = reg.ols_fit(four_points, "early_epa", "late_epa")
    coefs = {r["term"]: r for r in reg.coefficient_table(fit, "early_epa").collect()}
    b, a = coefs["early_epa"], coefs["const"]
    assert b["coef"] == pytest.approx(2.15) and a["coef"] == pytest.approx(-0.25)
    assert b["std_err"] == pytest.approx(0.455522, abs=1e-6)
    assert a["std_err"] == pytest.approx(1.247497, abs=1e-6)
    assert b["p_value"] == pytest.approx(0.042076, abs=1e-6)
    assert a["p_value"] == pytest.approx(0.859697, abs=1e-6)
    t_crit = t_quantile(0.975, 2)
    assert b["ci_low"] == pytest.approx(2.15 - t_crit * b["std_err"])
    assert t_crit == pytest.approx(4.302653, abs=1e-6)


def test_summary(four_points):
    fit = reg.ols_fit(four_points, "early_epa", "late_epa")
    s = reg.summary_from_fit(fit).collect()[0]
    assert (s["n"], s["df_resid"]) == (4, 2)
    assert s["r_squared"] == pytest.approx(0.917618, abs=1e-6)
    assert s["adj_r_squared"] == pytest.approx(0.876427, abs=1e-6)
    assert s["f_stat"] == pytest.approx(22.277108, abs=1e-6)
    assert s["f_p_value"] == pytest.approx(0.042076, abs=1e-6)
    assert s["log_likelihood"] == pytest.approx(-4.363088, abs=1e-6)
    assert s["aic"] == pytest.approx(12.726175, abs=1e-6)
    assert s["bic"] == pytest.approx(11.498764, abs=1e-6)
    assert s["condition_number"] == pytest.approx(7.468740, abs=1e-6)


def test_points_and_diagnostics(four_points):
    fit = reg.ols_fit(four_points, "early_epa", "late_epa")
    points = reg.with_fitted(four_points, fit, "early_epa", "late_epa")
    residuals = [r["residual"] for r in points.orderBy("early_epa").collect()]
    assert residuals == pytest.approx([0.1, 0.45, -1.2, 0.65])
    d = reg.residual_diagnostics(points, ["season", "team"]).collect()[0]
    assert d["skew"] == pytest.approx(-0.910837, abs=1e-6)
    assert d["kurtosis"] == pytest.approx(2.130434, abs=1e-6)
    assert d["jarque_bera"] == pytest.approx(0.679107, abs=1e-6)
    assert d["jb_p_value"] == pytest.approx(math.exp(-0.679107 / 2), abs=1e-6)
    assert d["durbin_watson"] == pytest.approx(3.020482, abs=1e-6)
    assert d["omnibus"] is None and d["omnibus_p_value"] is None


def test_omnibus_against_a_direct_evaluation(spark):
    """D'Agostino-Pearson K² on 30 residual-like values, evaluated directly with NumPy."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=30)
    y = 0.5 * x + rng.standard_t(4, size=30)
    df = spark.createDataFrame([(int(i // 10), f"t{i:02d}", float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                               "season int, team string, early_epa double, late_epa double")
    fit = reg.ols_fit(df, "early_epa", "late_epa")
    d = reg.residual_diagnostics(reg.with_fitted(df, fit, "early_epa", "late_epa"), ["season", "team"]).collect()[0]

    slope, icpt = np.polyfit(x, y, 1)
    e = y - (icpt + slope * x)
    n = len(e)
    c = e - e.mean()
    skew = (c ** 3).mean() / (c ** 2).mean() ** 1.5
    kurt = (c ** 4).mean() / (c ** 2).mean() ** 2
    yv = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    zs = delta * math.log(yv / alpha + math.sqrt((yv / alpha) ** 2 + 1))
    e3 = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xk = (kurt - e3) / math.sqrt(varb2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    aa = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1 ** 2))
    den = 1 + xk * math.sqrt(2 / (aa - 4.0))
    t2 = math.copysign(((1 - 2.0 / aa) / abs(den)) ** (1 / 3), den)
    zk = ((1 - 2 / (9.0 * aa)) - t2) / math.sqrt(2 / (9.0 * aa))
    k2 = zs ** 2 + zk ** 2
    assert d["skew"] == pytest.approx(skew, abs=1e-9)
    assert d["kurtosis"] == pytest.approx(kurt, abs=1e-9)
    assert d["omnibus"] == pytest.approx(k2, rel=1e-9)
    assert d["omnibus_p_value"] == pytest.approx(math.exp(-k2 / 2), rel=1e-9)
    dw = float(np.sum(np.diff(e) ** 2) / np.sum(e ** 2))
    assert d["durbin_watson"] == pytest.approx(dw, rel=1e-9)


def test_tiny_p_values_stay_positive():
    # n = 384 and R² = 0.273 give t around 11.95 on 382 degrees of freedom.
    r2, n = 0.273, 384
    t = math.sqrt(r2 / (1 - r2) * (n - 2))
    p = t_two_sided_p(t, n - 2)
    assert 1e-29 < p < 1e-27


def test_t_tail_matches_known_values():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347, abs=1e-9)
    assert t_two_sided_p(1.0, 1) == pytest.approx(0.5, abs=1e-12)
    assert t_quantile(0.975, 30) == pytest.approx(2.0422724563, abs=1e-8)


def test_undefined_fits_are_null(spark):
    one = spark.createDataFrame([(2020, 1.0, 2.0)], "season int, early_epa double, late_epa double")
    fit = reg.ols_fit(one, "early_epa", "late_epa").collect()[0]
    assert fit["slope"] is None and fit["intercept"] is None and fit["slope_p_value"] is None
    flat = spark.createDataFrame([(2020, 1.0, 2.0), (2020, 1.0, 3.0), (2020, 1.0, 4.0)],
                                 "season int, early_epa double, late_epa double")
    fit = reg.ols_fit(flat, "early_epa", "late_epa").collect()[0]
    assert fit["slope"] is None and fit["slope_std_err"] is None


def test_by_season_fits_equal_separate_fits(spark, four_points):
    by = {r["season"]: r for r in reg.ols_fit(four_points, "early_epa", "late_epa", ["season"]).collect()}
    assert by[2020]["slope"] == pytest.approx(2.5) and by[2020]["n"] == 2
    assert by[2020]["slope_std_err"] is None
    pooled = reg.ols_fit(four_points, "early_epa", "late_epa").collect()[0]
    assert pooled["slope"] == pytest.approx(2.15)


@pytest.mark.parametrize("t,df", [(0.3, 3), (1.7, 5), (2.5, 12), (4.0, 40), (-1.2, 7), (6.0, 200)])
def test_t_tail_against_numerical_integration(t, df):
    """The continued-fraction tail equals the t density integrated numerically."""
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    x = np.linspace(abs(t), abs(t) + 400.0, 2_000_001)
    density = np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df))
    tail = float(np.sum((density[1:] + density[:-1]) * np.diff(x)) / 2)
    assert t_two_sided_p(t, df) == pytest.approx(2 * tail, rel=1e-4, abs=1e-9)


@pytest.mark.parametrize("df", [1, 2, 5, 30, 382])
def test_t_quantile_round_trip(df):
    q = t_quantile(0.975, df)
    assert t_two_sided_p(q, df) == pytest.approx(0.05, rel=1e-9)


def test_pooled_fit_agrees_with_spark_ml(spark, data_root):
    """Coefficients, standard errors and moderate p-values agree with Spark ML's normal-equation fit."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from playmarts.plans import jobs

    data_dir = str(data_root / "sf0.1")
    sample = jobs.regression_sample(spark, data_dir)
    ours = {r["term"]: r for r in jobs.early_late_regression(spark, data_dir).collect()}
    features = VectorAssembler(inputCols=["early_epa"], outputCol="features").transform(sample)
    model = LinearRegression(featuresCol="features", labelCol="late_epa", solver="normal",
                             regParam=0.0).fit(features)
    summary = model.summary
    assert ours["early_epa"]["coef"] == pytest.approx(model.coefficients[0], rel=1e-9)
    assert ours["const"]["coef"] == pytest.approx(model.intercept, rel=1e-9, abs=1e-12)
    assert ours["early_epa"]["std_err"] == pytest.approx(summary.coefficientStandardErrors[0], rel=1e-6)
    assert ours["const"]["std_err"] == pytest.approx(summary.coefficientStandardErrors[1], rel=1e-6)
    assert ours["early_epa"]["p_value"] == pytest.approx(summary.pValues[0], rel=1e-4, abs=1e-12)
    assert ours["const"]["p_value"] == pytest.approx(summary.pValues[1], rel=1e-4, abs=1e-12)
    stats = jobs.regression_summary(spark, data_dir).collect()[0]
    assert stats["r_squared"] == pytest.approx(summary.r2, rel=1e-9)
    assert stats["n"] == summary.numInstances
