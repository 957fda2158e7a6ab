"""Forecasts of game margins from both teams' form, learned from earlier games only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmarts.functions.expressions import safe_ratio
from playmarts.functions.student_t import t_p_value

#: Sums that ought to be 0 but are not quite, for rounding, are at most this share of their terms.
ROUNDING = 1e-12


def game_forecast(stg_schedules: DataFrame, fct_team_game: DataFrame) -> DataFrame:
    """Expected margin and the home side's chance of winning, one row per scheduled game.

    A team's form is its EPA per play gained less that allowed, over its games of smaller
    weeks in the season. A straight line from the difference in form to the margin is fitted
    for every week over the games before it; what it needs of them are a few sums per week.
    """
    # Games ask for both teams' form, and the facts' rows answer: in one window per team and season.
    side = lambda c, home: F.struct(F.col(c).alias("team"), F.lit(home).alias("home"))
    asked = stg_schedules.select("season", "week", F.struct("game_id", "home_team", "away_team", "home_score", "away_score").alias("game"),
                                 F.inline(F.array(side("home_team", True), side("away_team", False))))
    part = lambda c, attacks: F.struct(F.col(c).alias("team"), F.lit(attacks).alias("attacks"))
    sums = (fct_team_game.select("season", "week", "total_epa", "plays", F.inline(F.array(part("team", True), part("opponent", False))))
            .groupBy("season", "week", "team").agg(*[F.sum(F.when(F.col("attacks") == attacks, F.col(c))).alias(f"{c}_{name}")
                                                     for name, attacks in [("own", True), ("allowed", False)] for c in ["total_epa", "plays"]]))
    before = Window.partitionBy("season", "team").orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    rate = lambda name: safe_ratio(F.sum(f"total_epa_{name}").over(before), F.sum(f"plays_{name}").over(before))
    form = (asked.unionByName(sums, allowMissingColumns=True).withColumn("form", rate("own") - rate("allowed"))
            .where(F.col("game").isNotNull()))
    of = lambda home: F.max(F.when(F.col("home") == home, F.col("form")))
    games = form.groupBy("season", "week", "game").agg((of(True) - of(False)).alias("x")).select(
        "season", "week", "game.*", "x", (F.col("game.home_score") - F.col("game.away_score")).alias("y"))

    known = F.col("x").isNotNull() & F.col("y").isNotNull()
    terms = {"n": F.lit(1), "sx": F.col("x"), "sy": F.col("y"), "sxx": F.col("x") ** 2, "sxy": F.col("x") * F.col("y"), "syy": F.col("y") ** 2}
    weeks = games.groupBy("season", "week").agg(*[F.sum(F.when(known, term)).alias(name) for name, term in terms.items()])
    earlier = Window.orderBy("season", "week").rowsBetween(Window.unboundedPreceding, -1)
    fit = weeks.select("season", "week", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in terms])
    n, xbar, ybar = F.col("n"), safe_ratio("sx", "n"), safe_ratio("sy", "n")
    left = lambda total, mean, of: F.when(total - n * mean * mean > ROUNDING * of, total - n * mean * mean).otherwise(0.0)
    fit = fit.select("season", "week", "n", xbar.alias("xbar"), ybar.alias("ybar"), left(F.col("sxx"), xbar, F.col("sxx")).alias("vx"),
                     left(F.col("syy"), ybar, F.col("syy")).alias("vy"), (F.col("sxy") - n * xbar * ybar).alias("vxy"))
    fit = fit.withColumn("slope", safe_ratio("vxy", F.when(n >= 3, F.col("vx"))))
    error = F.col("vy") - F.col("slope") * F.col("vxy")
    fit = fit.withColumn("sse", F.when(error > ROUNDING * F.col("vy"), error))

    away = F.col("x") - F.col("xbar")
    margin = F.col("ybar") + F.col("slope") * away
    se = F.sqrt(F.col("sse") / (n - 2) * (1 + 1 / n + away * away / F.col("vx")))
    tail = t_p_value(F.col("expected_margin") / F.col("se"), (n - 2).cast("double")) / 2
    # Weeks are few: a season has two dozen.
    return (games.join(F.broadcast(fit), ["season", "week"]).withColumns({"expected_margin": margin, "se": se}).withColumn("tail", tail)
            .select("game_id", "season", "week", "home_team", "away_team", F.col("x").alias("form_gap"), "expected_margin",
                    F.when(F.col("expected_margin") > 0, 1 - F.col("tail")).otherwise(F.col("tail")).alias("home_win_chance"),
                    F.col("y").alias("margin"), n.cast("bigint").alias("sample_size")))
