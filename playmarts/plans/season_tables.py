"""Tables with one row per team, player or load of every season.

Like the analyses, these functions take staged tables and facts and return a
DataFrame; ``plans.jobs`` runs them over a folder of raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmarts.functions.expressions import safe_ratio
from playmarts.operators.dims import DIM_PLAYER_SQL
from playmarts.operators.facts import scrimmage_plays
from playmarts.operators.regression import ols_fit
from playmarts.plans.analyses import _with_facts, regression_sample, regular_season


def season_load_coverage(stg_pbp: DataFrame, stg_schedules: DataFrame) -> DataFrame:
    """Per season, whether the plays of every played game have arrived.

    A played game has both scores. Scheduled games and games with plays are put
    together by ``game_id``, so each table is read once, and plays are reduced to
    one row per game before they are shuffled.
    """
    played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    games = (stg_schedules.select("season", "game_id", F.lit(True).alias("scheduled"), played.alias("played"))
             .unionByName(stg_pbp.select("season", "game_id").distinct().withColumns(
                 {"scheduled": F.lit(False), "played": F.lit(False)})))
    same_game = Window.partitionBy("game_id")
    found = games.withColumns({"on_schedule": F.max("scheduled").over(same_game),
                               "has_plays": ~F.min("scheduled").over(same_game)})
    counts = found.groupBy("season").agg(
        F.count_if("scheduled").alias("scheduled_games"),
        F.count_if("played").alias("played_games"),
        F.count_if(~F.col("scheduled")).alias("loaded_games"),
        F.count_if(F.col("played") & ~F.col("has_plays")).alias("missing_games"),
        F.count_if(~F.col("scheduled") & ~F.col("on_schedule")).alias("unscheduled_games"))
    return counts.withColumn("complete", (F.col("missing_games") == 0) & (F.col("unscheduled_games") == 0))


def season_standings(stg_schedules: DataFrame, fct_team_game: DataFrame) -> DataFrame:
    """Every regular season's standings, with EPA per play gained and allowed."""
    def side(team: str, other: str):
        return F.struct(F.col(f"{team}_team").alias("team"), F.col(f"{team}_score").alias("own"),
                        F.col(f"{other}_score").alias("others"))

    own, others = F.col("side.own"), F.col("side.others")
    records = (
        stg_schedules.where((F.col("game_type") == "REG") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
        .select("season", F.explode(F.array(side("home", "away"), side("away", "home"))).alias("side"))
        .groupBy("season", F.col("side.team").alias("team"))
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(own > others).alias("wins"), F.count_if(own < others).alias("losses"),
             F.count_if(own == others).alias("ties"), F.sum(own).alias("points_for"), F.sum(others).alias("points_against")))

    # A game's row counts for its offence and, as EPA allowed, for the opponent.
    roles = F.array(F.struct("team", F.lit(True).alias("attacks")), F.struct(F.col("opponent").alias("team"), F.lit(False).alias("attacks")))
    sides = regular_season(fct_team_game, "all").select("season", "total_epa", "plays", F.inline(roles))

    def rate(attacks: bool):
        return safe_ratio(*[F.sum(F.when(F.col("attacks") == attacks, F.col(c))) for c in ["total_epa", "plays"]])

    rates = sides.groupBy("season", "team").agg(rate(True).alias("epa_per_play"), rate(False).alias("epa_allowed"))
    return records.join(rates, ["season", "team"], "left")


PLAYER_TOTALS = [
    "pass_attempts", "completions", "passing_yards", "passing_tds", "interceptions", "sacks", "passing_epa",
    "carries", "rushing_yards", "rushing_tds", "rushing_epa",
    "targets", "receptions", "receiving_yards", "receiving_tds", "receiving_epa",
]


def player_season_lines(fct_player_game: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Regular-season totals per player, named as in the player dimension.

    Players without a row there keep the name that the plays give. Totals are
    summed per name and team first, so that only those few rows are sorted.
    """
    stints = regular_season(fct_player_game, "all").groupBy("season", "player_id", "team", "player_name").agg(
        F.count(F.lit(1)).alias("games"), *[F.sum(c).alias(c) for c in PLAYER_TOTALS])
    totals = stints.groupBy("season", "player_id").agg(
        F.max("player_name").alias("short_name"), F.sort_array(F.collect_set("team")).alias("teams"),
        *[F.sum(c).alias(c) for c in ["games", *PLAYER_TOTALS]])
    known = dim_player.select("player_id", F.col("player_name").alias("full_name"), "position")
    return totals.join(known, "player_id", "left").select(
        "season", "player_id", F.coalesce("full_name", "short_name").alias("player_name"), "position", "teams", "games", *PLAYER_TOTALS)


def down_efficiency(stg_pbp: DataFrame) -> DataFrame:
    """EPA, success and first downs per play by team and down, every regular season.

    A play belongs to the season and season type of its team's game, which are the
    greatest among the game's plays; those are found over sums per game and down.
    """
    rates = {"epa_per_play": "epa", "success_rate": "success", "first_down_rate": "first_down"}
    per_game = scrimmage_plays(stg_pbp).groupBy(F.col("posteam").alias("team"), "game_id", "season", "season_type", "down").agg(
        F.count(F.lit(1)).alias("plays"),
        *[f(c).alias(f"{name}_{c}") for c in rates.values() for name, f in [("sum", F.sum), ("n", F.count)]])
    game = Window.partitionBy("team", "game_id")
    placed = per_game.withColumns({c: F.max(c).over(game) for c in ["season", "season_type"]})
    return regular_season(placed, "all").groupBy("season", "team", "down").agg(
        F.sum("plays").alias("plays"),
        *[safe_ratio(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(name) for name, c in rates.items()])


def late_season_projection(splits: DataFrame) -> DataFrame:
    """Late-season EPA per play as the early season lets expect, with a 95% interval.

    ``splits`` is a stored table of the early/late splits. Each season's fit learns
    from the seasons before it alone: a team-season is handed to every later season,
    which is a row per season of play, not per game.
    """
    seasons = sorted(r[0] for r in splits.select("season").distinct().collect())
    later = F.filter(F.array(*map(F.lit, seasons)).cast("array<int>"), lambda s: s > F.col("season"))
    earlier = regression_sample(splits).select("early_epa", "late_epa", F.explode(later).alias("season"))
    fit = ols_fit(earlier, "early_epa", "late_epa", ["season"]).select("season", "n", "xbar", "sxx", "s2", "slope", "intercept", "t_crit")
    projected = F.col("intercept") + F.col("slope") * F.col("early_epa")
    away = F.col("early_epa") - F.col("xbar")
    half = F.col("t_crit") * F.sqrt(F.col("s2") * (1 + safe_ratio(F.lit(1), "n") + safe_ratio(away * away, "sxx")))
    return splits.where((F.col("early_games") >= 3) & F.col("early_epa").isNotNull()).join(fit, "season", "left").select(
        "team", "season", "early_epa", projected.alias("projected_late_epa"), (projected - half).alias("low"),
        (projected + half).alias("high"), "late_epa", F.coalesce("n", F.lit(0)).cast("bigint").alias("sample_size"))


# --- reference SQL (DuckDB dialect) over the raw tables ------------------------------------------

SEASON_LOAD_COVERAGE_SQL = """
with loaded as (select distinct season, game_id from pbp),
seasons as (select season from schedules union select season from pbp),
s as (select season, count(*) as scheduled, count(*) filter (where done) as played,
             count(*) filter (where done and game_id not in (select game_id from pbp)) as missing
      from (select *, home_score is not null and away_score is not null as done from schedules) group by season),
p as (select season, count(*) as loaded,
             count(*) filter (where game_id not in (select game_id from schedules)) as unscheduled
      from loaded group by season)
select season, coalesce(scheduled, 0) as scheduled_games, coalesce(played, 0) as played_games, coalesce(loaded, 0) as loaded_games,
       coalesce(missing, 0) as missing_games, coalesce(unscheduled, 0) as unscheduled_games,
       coalesce(missing, 0) + coalesce(unscheduled, 0) = 0 as complete
from seasons left join s using (season) left join p using (season)"""

SEASON_STANDINGS_SQL = _with_facts("""
done as (select * from schedules where game_type = 'REG' and home_score is not null and away_score is not null),
sides as (select season, home_team as team, home_score as own, away_score as others from done
          union all select season, away_team, away_score, home_score from done),
reg as (select * from fct_team_game where season_type = 'REG')
select season, team, count(*) as games, count(*) filter (where own > others) as wins,
       count(*) filter (where own < others) as losses, count(*) filter (where own = others) as ties,
       sum(own)::bigint as points_for, sum(others)::bigint as points_against,
       (select sum(total_epa) / sum(plays) from reg r where r.season = s.season and r.team = s.team) as epa_per_play,
       (select sum(total_epa) / sum(plays) from reg r where r.season = s.season and r.opponent = s.team) as epa_allowed
from sides s group by season, team""")

_SUMMED = ", ".join(f"sum({c}){'' if c.endswith('_epa') else '::bigint'} as {c}" for c in PLAYER_TOTALS)

PLAYER_SEASON_LINES_SQL = _with_facts(f"""
dim_player as ({DIM_PLAYER_SQL}),
lines as (select season, player_id, max(player_name) as player_name, count(*) as games,
                 coalesce(list(distinct team order by team) filter (where team is not null), []) as teams, {_SUMMED}
          from fct_player_game where season_type = 'REG' group by season, player_id)
select season, player_id, coalesce(d.player_name, l.player_name) as player_name, position, teams, games, {', '.join(PLAYER_TOTALS)}
from lines l left join dim_player d using (player_id)""")

DOWN_EFFICIENCY_SQL = _with_facts("""
plays as (select * from pbp where play_type in ('pass', 'run') and coalesce(two_point_attempt, 0) = 0)
select t.season, t.team, down, count(*) as plays, avg(p.epa) as epa_per_play, avg(success) as success_rate,
       avg(first_down) as first_down_rate
from plays p join fct_team_game t on p.posteam = t.team and p.game_id = t.game_id
where t.season_type = 'REG' group by t.season, t.team, down""")
