"""Ordinary least squares of one variable on another, as Spark aggregations.

One aggregation produces the sufficient moments (n, means, Sxx, Syy, Sxy) per
group with Spark's numerically stable ``regr_*`` aggregates; everything else
is column arithmetic on that one row per group. The fitted values and
residuals come from joining the one-row-per-group fit back to the sample:
that side has exactly one row per group key, so it is broadcast.

Only the Student-t tail needs Python (``functions.student_t``), and it runs on
the aggregated rows, never on the sample.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmarts.functions.student_t import t_critical_975, t_p_value

_POOLED = "_pooled"


def _group(sample: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Give a pooled fit an explicit constant group key so joins stay equi-joins."""
    if keys:
        return sample, list(keys)
    return sample.withColumn(_POOLED, F.lit(0)), [_POOLED]


def ols_moments(sample: DataFrame, x: str, y: str, keys: list[str]) -> DataFrame:
    """n, means, Sxx, Syy and Sxy of (x, y) per group; rows with a NULL side are ignored."""
    return sample.groupBy(*keys).agg(
        F.regr_count(y, x).alias("n"),
        F.regr_avgx(y, x).alias("xbar"),
        F.regr_avgy(y, x).alias("ybar"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
    )


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def fit_from_moments(moments: DataFrame) -> DataFrame:
    """Add slope, intercept, SSE, R² and the residual variance to a moments frame.

    slope and intercept are NULL when n < 2 or Sxx = 0; R² also when Syy = 0;
    the residual variance (and so all inference) when n < 3.
    """
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    defined = (n >= 2) & (sxx != 0)
    slope = F.when(defined, _div(sxy, sxx))
    return (
        moments
        .withColumn("slope", slope)
        .withColumn("intercept", F.col("ybar") - F.col("slope") * F.col("xbar"))
        .withColumn("sse", syy - F.col("slope") * sxy)
        .withColumn("r_squared", F.when(syy != 0, F.lit(1.0) - _div(F.col("sse"), syy)))
        .withColumn("df_resid", (n - 2).cast("bigint"))
        .withColumn("s2", F.when(n >= 3, _div(F.greatest(F.col("sse"), F.lit(0.0)), n - 2)))
        .withColumn("slope_std_err", F.sqrt(_div(F.col("s2"), sxx)))
        .withColumn("intercept_std_err", F.sqrt(
            F.col("s2") * (_div(F.lit(1.0), n) + _div(F.col("xbar") * F.col("xbar"), sxx))))
    )


def _inference(coef: str, se: str) -> list[Column]:
    t = _div(F.col(coef), F.col(se))
    return [t, t_p_value(t, F.col("df_resid").cast("double"))]


def ols_fit(sample: DataFrame, x: str, y: str, keys: list[str] | None = None) -> DataFrame:
    """One row per group: moments, coefficients, standard errors, t values,
    two-sided p-values and the 97.5% t quantile for 95% intervals."""
    keys = list(keys or [])
    fit = fit_from_moments(ols_moments(sample, x, y, keys))
    slope_t, slope_p = _inference("slope", "slope_std_err")
    icpt_t, icpt_p = _inference("intercept", "intercept_std_err")
    return (
        fit.withColumn("slope_t", slope_t).withColumn("slope_p_value", slope_p)
        .withColumn("intercept_t", icpt_t).withColumn("intercept_p_value", icpt_p)
        .withColumn("t_crit", F.when(F.col("s2").isNotNull(),
                                     t_critical_975(F.col("df_resid").cast("double"))))
    )


def coefficient_table(fit: DataFrame, x: str) -> DataFrame:
    """Two rows per fit, ``const`` and ``x``: coef, std_err, t_value, p_value, ci_low, ci_high."""

    def term(name: str, prefix: str) -> Column:
        coef, se = F.col(prefix), F.col(f"{prefix}_std_err")
        half = F.col("t_crit") * se
        return F.struct(
            F.lit(name).alias("term"), coef.alias("coef"), se.alias("std_err"),
            F.col(f"{prefix}_t").alias("t_value"), F.col(f"{prefix}_p_value").alias("p_value"),
            (coef - half).alias("ci_low"), (coef + half).alias("ci_high"),
        )

    return fit.select(F.explode(F.array(term("const", "intercept"), term(x, "slope"))).alias("c")).select("c.*")


def with_fitted(sample: DataFrame, fit: DataFrame, x: str, y: str,
                keys: list[str] | None = None) -> DataFrame:
    """The sample with ``fitted`` and ``residual`` from its group's fit."""
    grouped, gkeys = _group(sample, list(keys or []))
    fit = fit if keys else fit.withColumn(_POOLED, F.lit(0))
    coefs = F.broadcast(fit.select(*gkeys, "slope", "intercept"))
    fitted = F.col("intercept") + F.col("slope") * F.col(x)
    out = (grouped.join(coefs, gkeys, "left")
           .withColumn("fitted", fitted)
           .withColumn("residual", F.col(y) - F.col("fitted")))
    return out.drop("slope", "intercept", *([_POOLED] if not keys else []))


def summary_from_fit(fit: DataFrame) -> DataFrame:
    """Whole-model statistics of a fit row: R², adjusted R², F and its p-value,
    log-likelihood, AIC, BIC and the condition number of X'X."""
    n = F.col("n").cast("double")
    sse = F.col("sse")
    log_lik = F.when((F.col("n") > 0) & (sse > 0), -(n / 2) * (
        F.lit(math.log(2 * math.pi)) + F.log(sse / n) + F.lit(1.0)))
    # X'X = [[n, sum x], [sum x, sum x^2]]; det = n * Sxx, and the small
    # eigenvalue is det / large, which avoids cancellation.
    sum_x = n * F.col("xbar")
    sum_x2 = F.col("sxx") + n * F.col("xbar") * F.col("xbar")
    trace = n + sum_x2
    det = n * F.col("sxx")
    lam_max = (trace + F.sqrt(F.greatest(trace * trace - 4 * det, F.lit(0.0)))) / 2
    cond = F.when(det > 0, lam_max / F.sqrt(det))
    return fit.select(
        F.col("n").cast("bigint").alias("n"),
        F.col("df_resid"),
        F.col("r_squared"),
        F.when(F.col("n") >= 3, F.lit(1.0) - (F.lit(1.0) - F.col("r_squared")) * _div(n - 1, n - 2)).alias("adj_r_squared"),
        _div(F.col("slope") * F.col("slope") * F.col("sxx"), F.col("s2")).alias("f_stat"),
        F.col("slope_p_value").alias("f_p_value"),
        log_lik.alias("log_likelihood"),
        (F.lit(4.0) - 2 * log_lik).alias("aic"),
        (2 * F.log(n) - 2 * log_lik).alias("bic"),
        cond.alias("condition_number"),
    )


def _skew_z(skew: Column, n: Column) -> Column:
    """D'Agostino's z-score of the sample skewness."""
    y = skew * F.sqrt(((n + 1) * (n + 3)) / (6.0 * (n - 2)))
    beta2 = (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.lit(-1.0) + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2 / (w2 - 1))
    return delta * F.log(y / alpha + F.sqrt((y / alpha) * (y / alpha) + 1))


def _kurtosis_z(kurt: Column, n: Column) -> Column:
    """Anscombe and Glynn's z-score of the sample kurtosis (normal = 3)."""
    e = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (kurt - e) / F.sqrt(var_b2)
    sqrt_beta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                  * F.sqrt((6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + F.sqrt(1 + 4.0 / (sqrt_beta1 * sqrt_beta1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1 - 2.0 / a) / F.abs(denom), F.lit(1.0 / 3.0))
    return F.when(denom != 0, (term1 - term2) / F.sqrt(2 / (9.0 * a)))


def residual_diagnostics(points: DataFrame, order: list[str]) -> DataFrame:
    """Skew, kurtosis, Jarque-Bera, omnibus and Durbin-Watson of ``residual``.

    Durbin-Watson needs consecutive residuals in ``order`` (first column is the
    block, e.g. season; the rest order rows within it). Rather than one window
    over every row, differences are taken inside each block and the pairs that
    straddle two consecutive blocks are added from a one-row-per-block summary.
    """
    block, within = order[0], order[1:]
    e = F.col("residual")
    w = Window.partitionBy(block).orderBy(*within)
    inner = (points.where(e.isNotNull())
             .withColumn("_d", e - F.lag(e).over(w))
             .groupBy(block)
             .agg(F.sum(F.col("_d") * F.col("_d")).alias("_ssd"),
                  F.min_by(e, F.struct(*within)).alias("_first"),
                  F.max_by(e, F.struct(*within)).alias("_last")))
    # One row per block (season): a handful of rows, so an unpartitioned window is cheap.
    across = inner.withColumn(
        "_edge", F.col("_first") - F.lag("_last").over(Window.orderBy(block)))
    dw_num = across.groupBy(F.lit(0).alias(_POOLED)).agg(
        (F.coalesce(F.sum("_ssd"), F.lit(0.0))
         + F.coalesce(F.sum(F.col("_edge") * F.col("_edge")), F.lit(0.0))).alias("_dw_num"))

    moments = points.where(e.isNotNull()).groupBy(F.lit(0).alias(_POOLED)).agg(
        F.count(F.lit(1)).alias("_n"),
        F.skewness(e).alias("skew"),
        (F.kurtosis(e) + F.lit(3.0)).alias("kurtosis"),
        F.sum(e * e).alias("_sse"),
    )
    n = F.col("_n").cast("double")
    jb = (n / 6) * (F.col("skew") * F.col("skew") + (F.col("kurtosis") - 3) * (F.col("kurtosis") - 3) / 4)
    big_enough = F.col("_n") >= 8
    k2 = F.when(big_enough, F.pow(_skew_z(F.col("skew"), n), 2) + F.pow(_kurtosis_z(F.col("kurtosis"), n), 2))
    return (
        moments.join(F.broadcast(dw_num), _POOLED, "left")
        .select(
            "skew", "kurtosis",
            jb.alias("jarque_bera"), F.exp(-jb / 2).alias("jb_p_value"),
            k2.alias("omnibus"), F.exp(-k2 / 2).alias("omnibus_p_value"),
            _div(F.col("_dw_num"), F.col("_sse")).alias("durbin_watson"),
        )
    )
