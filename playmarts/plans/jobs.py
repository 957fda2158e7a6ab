"""Ready-to-run jobs over a folder of raw source tables.

Each job takes a SparkSession and ``data_dir``, the folder holding the raw
sources as ``pbp.parquet``, ``player_stats.parquet``, ``rosters.parquet`` and
``schedules.parquet``, and returns a lazy DataFrame. Marts are derived from
the raw plays inside the same plan, so Catalyst prunes each scan to the
columns the job needs and pushes filters to it. Jobs over facts also take
``root``, a warehouse whose published marts they read instead.

Jobs that write (loads, mart builds, refreshes, streams) live in
``plans.refresh`` and ``streaming``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmarts.operators import checks as ck
from playmarts.operators import regression as reg
from playmarts.operators.dims import dim_player, dim_team
from playmarts.operators.dims import player_history as history_of_players
from playmarts.operators.drives import drive_outcome_values as outcome_values
from playmarts.operators.facts import fct_player_game, fct_team_game, scrimmage_plays
from playmarts.operators.forecast import game_forecast as forecast_games
from playmarts.operators.lines import game_lines
from playmarts.operators.player_rates import stabilised_player_rates as stabilised_rates
from playmarts.operators.ratings import PENALTY, opponent_adjusted
from playmarts.operators.staging import stg_pbp as stage_pbp
from playmarts.operators.staging import stg_player_stats as stage_player_stats
from playmarts.operators.staging import stg_rosters as stage_rosters
from playmarts.operators.staging import stg_schedules as stage_schedules
from playmarts.plans import analyses as an
from playmarts.plans import season_tables as st
from playmarts.sources.raw import latest_gameday, read_source, season_folders, season_window, source_path
from playmarts.sources.schemas import FIRST_SEASON, PLAYER_STATS_SHOWN_COLUMNS
from playmarts.sources.store import materialized


# --- staged sources and marts --------------------------------------------------------------------


def staged_pbp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw plays in ``data_dir``, conformed and staged (lazy)."""
    return stage_pbp(read_source(spark, data_dir, "pbp"))


def staged_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rosters in ``data_dir``, conformed and staged (lazy)."""
    return stage_rosters(read_source(spark, data_dir, "rosters"))


def staged_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw schedules in ``data_dir``, conformed and staged (lazy)."""
    return stage_schedules(read_source(spark, data_dir, "schedules"))


def marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four marts over the raw tables in ``data_dir``, each built once.

    The checks read every mart several times, so the facts and the player
    dimension are materialized; the team dimension is derived from the
    materialized facts.
    """
    plays = staged_pbp(spark, data_dir)
    # The three writes are independent: submit them together so small jobs overlap.
    with ThreadPoolExecutor(3) as pool:
        fpg = pool.submit(materialized, fct_player_game(plays), "season")
        ftg = pool.submit(materialized, fct_team_game(plays), "season")
        dp = pool.submit(materialized, dim_player(staged_rosters(spark, data_dir)))
        fpg, ftg, dp = fpg.result(), ftg.result(), dp.result()
    return {
        "fct_player_game": fpg,
        "fct_team_game": ftg,
        "dim_player": dp,
        "dim_team": dim_team(fpg, ftg),
    }


def published_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four marts as the warehouse at ``root`` has them."""
    from playmarts.plans.refresh import MARTS, open_store, read_table
    store = open_store(spark, root)
    return {name: read_table(store, name) for name in MARTS}


def register_mart_views(spark: SparkSession, root: str) -> list[str]:
    """Expose the published marts of a warehouse as temporary views for SQL users."""
    found = published_marts(spark, root)
    for name, df in found.items():
        df.createOrReplaceTempView(name)
    return list(found)


def register_staging_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Expose the four staged sources as temporary views for SQL users.

    Views are lazy: a query over ``stg_pbp`` plans straight down to the pruned
    Parquet scan, exactly like the DataFrame form.
    """
    views = {
        "stg_pbp": staged_pbp(spark, data_dir),
        "stg_player_stats": stage_player_stats(read_source(spark, data_dir, "player_stats")),
        "stg_rosters": staged_rosters(spark, data_dir),
        "stg_schedules": staged_schedules(spark, data_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def stg_pbp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged plays: the 51 modelled columns, every row kept."""
    return staged_pbp(spark, data_dir)


def stg_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged box scores, shown with the 50 columns later jobs read."""
    staged = stage_player_stats(read_source(spark, data_dir, "player_stats"))
    return staged.select(*PLAYER_STATS_SHOWN_COLUMNS)


def stg_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rosters, birth_date as a date."""
    return staged_rosters(spark, data_dir)


def stg_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged schedules, gameday as a date and gametime as HH:mm:ss text."""
    return staged_schedules(spark, data_dir)


def player_game_fact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The player-game fact as the warehouse at ``root`` has it, or over the raw plays (lazy; nothing is written)."""
    return published_marts(spark, root)["fct_player_game"] if root else fct_player_game(staged_pbp(spark, data_dir))


def team_game_fact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The team-game fact as the warehouse at ``root`` has it, or over the raw plays (lazy; nothing is written)."""
    return published_marts(spark, root)["fct_team_game"] if root else fct_team_game(staged_pbp(spark, data_dir))


def player_dimension(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The player dimension as the warehouse at ``root`` has it, or over the raw rosters (lazy; nothing is written)."""
    return published_marts(spark, root)["dim_player"] if root else dim_player(staged_rosters(spark, data_dir))


def team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team dimension over both facts (lazy; nothing is written)."""
    plays = staged_pbp(spark, data_dir)
    return dim_team(fct_player_game(plays), fct_team_game(plays))


def passing_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing totals and rates per passer and game from the plays, two-point tries left out
    so the totals agree with official box scores."""
    return game_lines(staged_pbp(spark, data_dir), "passing")


def rushing_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rushing totals and rates per rusher and game from the plays, two-point tries left out."""
    return game_lines(staged_pbp(spark, data_dir), "rushing")


def receiving_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets, receiving totals and rates per receiver and game from the plays, two-point
    tries left out."""
    return game_lines(staged_pbp(spark, data_dir), "receiving")


# --- analyses --------------------------------------------------------------------------------------


def season_plays(spark: SparkSession, data_dir: str, season: int) -> DataFrame:
    """Staged plays of all games played in ``season``, from a source split by season.

    The facts' season comes out of their aggregates, so a filter on it would not
    reach the plays. Here two narrow scans find the games of the season and the
    seasons their plays are filed under, and only those folders are read in full.
    """
    plays = staged_pbp(spark, data_dir)
    games = plays.where(F.col("season") == F.lit(season)).select("game_id").distinct()
    filed = plays.select("season", "game_id").join(games, "game_id", "left_semi").select("season").distinct()
    read = stage_pbp(read_source(spark, data_dir, "pbp", sorted(r[0] for r in filed.collect())))
    return read.join(games, "game_id", "left_semi").select(*read.columns)


def season_facts(spark: SparkSession, data_dir: str, season: int | None,
                 root: str | None = None) -> tuple[DataFrame, DataFrame, int | DataFrame | None]:
    """Both facts for an analysis of one season, and the season (default: the newest with a scrimmage play).

    With ``root`` they are the ones published in that warehouse, whose season
    folders are skipped. Otherwise they are built from the plays: of the season's
    games if the source is split by season, and else of all, since finding the
    games first would only read the same table more often.
    """
    if root is not None:
        return player_game_fact(spark, data_dir, root), team_game_fact(spark, data_dir, root), season
    plays = staged_pbp(spark, data_dir)
    newest = scrimmage_plays(plays).agg(F.max("season").alias("season"))
    if season_folders(spark, source_path(data_dir, "pbp")):
        season = newest.first()[0] if season is None else season
        plays = plays if season is None else season_plays(spark, data_dir, season)
    elif season is None:
        # One row from a narrow scan, found while the facts are built rather than before.
        season = newest
    return fct_player_game(plays), fct_team_game(plays), season


def season_list(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Seasons present in the team-game fact, newest first: the choices a season picker offers."""
    return an.season_list(team_game_fact(spark, data_dir, root))


def team_epa_rankings(spark: SparkSession, data_dir: str, season: int | None = None,
                      root: str | None = None) -> DataFrame:
    """Teams of one regular season (default: the newest) ranked by EPA per play, weighted
    by plays, with success rate and games played."""
    _, ftg, season = season_facts(spark, data_dir, season, root)
    return an.team_epa_rankings(ftg, season)


def team_epa_rankings_all_seasons(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The team rankings of every regular season at once, one row per season and team."""
    return an.team_epa_rankings_all_seasons(team_game_fact(spark, data_dir, root))


def team_defense_rankings(spark: SparkSession, data_dir: str, season: int | None = None,
                          root: str | None = None) -> DataFrame:
    """Defences of one regular season ranked by EPA per play allowed, lowest first."""
    _, ftg, season = season_facts(spark, data_dir, season, root)
    return an.team_defense_rankings(ftg, season)


def team_game_counts(spark: SparkSession, data_dir: str, season: int | None = None,
                     root: str | None = None) -> DataFrame:
    """Regular-season games per team in one season: the denominator of the passer bar."""
    _, ftg, season = season_facts(spark, data_dir, season, root)
    return an.team_game_counts(ftg, season)


def passer_primary_team(spark: SparkSession, data_dir: str, season: int | None = None,
                        root: str | None = None) -> DataFrame:
    """The team each player threw the most official attempts for in one season."""
    fpg, ftg, season = season_facts(spark, data_dir, season, root)
    return an.passer_primary_team(fpg, season, ftg)


def passer_season_totals(spark: SparkSession, data_dir: str, season: int | None = None,
                         root: str | None = None) -> DataFrame:
    """Season passing totals and rates per passer id, across all the passer's teams."""
    fpg, ftg, season = season_facts(spark, data_dir, season, root)
    return an.passer_season_totals(fpg, season, ftg)


def passer_weekly_trend(spark: SparkSession, data_dir: str, season: int | None = None,
                        root: str | None = None) -> DataFrame:
    """Each passer's season to date, week by week, in one regular season."""
    fpg, ftg, season = season_facts(spark, data_dir, season, root)
    return an.passer_weekly_trend(fpg, season, ftg)


def qb_efficiency(spark: SparkSession, data_dir: str, season: int | None = None,
                  root: str | None = None) -> DataFrame:
    """Qualified passers of one regular season ranked by EPA per dropback."""
    fpg, ftg, season = season_facts(spark, data_dir, season, root)
    return an.qb_efficiency(fpg, ftg, season)


def qb_efficiency_all_seasons(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Qualified passers of every regular season, each season computed on its own."""
    # Every season at once: each fact is read once, so nothing is materialized.
    return an.qb_efficiency_all_seasons(player_game_fact(spark, data_dir, root), team_game_fact(spark, data_dir, root))


def qb_qualifier_bounds(spark: SparkSession, data_dir: str, season: int | None = None,
                        root: str | None = None) -> DataFrame:
    """The passer bar of one season as a game range and a display label."""
    fpg, ftg, season = season_facts(spark, data_dir, season, root)
    return an.qb_qualifier_bounds(an.qb_efficiency(fpg, ftg, season))


def rankings_display(spark: SparkSession, data_dir: str, season: int | None = None,
                     root: str | None = None) -> DataFrame:
    """The team and passer tables of one season as a dashboard shows them: ranked on
    unrounded values, then rounded half to even."""
    fpg, ftg, season = season_facts(spark, data_dir, season, root)
    return an.rankings_display(an.team_epa_rankings(ftg, season), an.qb_efficiency(fpg, ftg, season))


def early_late_splits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per team-season, EPA per play in weeks 1-9 and after week 9, with game counts."""
    return an.early_late_splits(team_game_fact(spark, data_dir, root))


def regression_sample(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Team-seasons with at least three games in each half and both rates known."""
    return an.regression_sample(early_late_splits(spark, data_dir, root))


def _pooled_fit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return reg.ols_fit(regression_sample(spark, data_dir, root), "early_epa", "late_epa")


def fitted_points(sample: DataFrame) -> DataFrame:
    """Each team-season of a regression sample with its fitted late-season EPA and residual."""
    # The sample (one row per team-season) feeds the fit and the residuals:
    # materialize it so the plays are scanned once.
    sample = materialized(sample)
    points = reg.with_fitted(sample, reg.ols_fit(sample, "early_epa", "late_epa"), "early_epa", "late_epa")
    return points.select("team", "season", "early_epa", "late_epa", "fitted", "residual")


def early_late_regression(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Late-season EPA per play on early-season EPA per play, pooled over seasons."""
    fit = _pooled_fit(spark, data_dir, root)
    return reg.coefficient_table(fit, "early_epa")


def regression_points(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each sampled team-season with its fitted late-season EPA and residual."""
    return fitted_points(regression_sample(spark, data_dir, root))


def regression_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whole-model statistics of the early-versus-late fit."""
    fit = _pooled_fit(spark, data_dir, root)
    return reg.summary_from_fit(fit)


def regression_diagnostics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Residual skew, kurtosis, Jarque-Bera, omnibus and Durbin-Watson of the fit."""
    return reg.residual_diagnostics(fitted_points(regression_sample(spark, data_dir, root)), ["season", "team"])


def regression_headline(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Slope, R² and the slope's p-value of the fit as display text."""
    from playmarts.functions.display import fixed_text, scientific_text
    fit = _pooled_fit(spark, data_dir, root)
    return fit.select(
        fixed_text(F.col("slope"), F.lit(3)).alias("slope_text"),
        fixed_text(F.col("r_squared"), F.lit(3)).alias("r_squared_text"),
        scientific_text(F.col("slope_p_value"), F.lit(2)).alias("p_value_text"),
        F.col("n").cast("bigint").alias("team_seasons"),
    )


def early_late_regression_by_season(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The early-versus-late fit computed separately for each season."""
    fit = reg.ols_fit(regression_sample(spark, data_dir, root), "early_epa", "late_epa", ["season"])
    return fit.select(
        "season", F.col("n").cast("bigint").alias("n"), "slope", "intercept", "r_squared",
        "slope_std_err", "slope_p_value")


# --- tables of every season ---------------------------------------------------------------------------


def season_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, whether the plays of every played game have arrived."""
    return st.season_load_coverage(staged_pbp(spark, data_dir), staged_schedules(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every regular season's standings, with EPA per play gained and allowed."""
    return st.season_standings(staged_schedules(spark, data_dir), team_game_fact(spark, data_dir, root))


def player_season_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Regular-season totals of every passer, rusher and receiver, with full name and position."""
    return st.player_season_lines(player_game_fact(spark, data_dir, root), player_dimension(spark, data_dir, root))


def down_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """EPA, success and first downs per play by team and down, every regular season."""
    return st.down_efficiency(staged_pbp(spark, data_dir))


def opponent_adjusted_epa(spark: SparkSession, data_dir: str, penalty: float = PENALTY,
                          root: str | None = None) -> DataFrame:
    """Every team's offence and defence per regular season, net of the opponents it faced."""
    return opponent_adjusted(an.regular_season(team_game_fact(spark, data_dir, root), "all"), penalty)


def late_season_projection(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each team's late-season EPA per play as projected from its early season and from earlier seasons."""
    return st.late_season_projection(materialized(early_late_splits(spark, data_dir, root)))


def drive_outcome_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of each way a drive can end, by down, distance and field position."""
    return outcome_values(staged_pbp(spark, data_dir))


def stabilised_player_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """EPA per play of every passer, rusher and receiver, small samples drawn towards their role's average."""
    return stabilised_rates(staged_pbp(spark, data_dir))


def game_forecast(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Expected margin and the home side's chance of winning for every scheduled game, from earlier games only."""
    return forecast_games(staged_schedules(spark, data_dir), materialized(team_game_fact(spark, data_dir, root)))


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player dimension with one row per version: when each player's team or attributes changed."""
    return history_of_players(staged_rosters(spark, data_dir))


# --- checks -----------------------------------------------------------------------------------------


def check_play_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays that were delivered more than once: plain repeats have one version, corrections more."""
    return ck.play_repeats(staged_pbp(spark, data_dir))


def check_keys_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL keys in the four marts, one row per checked column."""
    return ck.keys_not_null(marts(spark, data_dir))


def check_dim_keys_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension key values that occur more than once."""
    plays = staged_pbp(spark, data_dir)
    return ck.dim_keys_unique({
        "dim_player": dim_player(staged_rosters(spark, data_dir)),
        "dim_team": dim_team(fct_player_game(plays), fct_team_game(plays)),
    })


def check_fact_grain_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated grains in both facts."""
    plays = staged_pbp(spark, data_dir)
    return ck.fact_grain_unique({"fct_player_game": fct_player_game(plays),
                                 "fct_team_game": fct_team_game(plays)})


def check_fact_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys with no row in their dimension, with how many fact rows carry each."""
    return ck.fact_relationships(marts(spark, data_dir))


def check_season_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged play season types outside REG and POST."""
    return ck.season_type_values(staged_pbp(spark, data_dir))


def check_game_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged schedule game types outside the regular season and four playoff rounds."""
    return ck.game_type_values(staged_schedules(spark, data_dir))


def check_success_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rates outside 0 to 1 in both facts, one row per checked column."""
    plays = staged_pbp(spark, data_dir)
    return ck.success_rate_range({"fct_player_game": fct_player_game(plays),
                                  "fct_team_game": fct_team_game(plays)})


def check_completions_lte_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-games with more completions than pass attempts."""
    return ck.completions_lte_attempts(game_lines(staged_pbp(spark, data_dir), "passing"))


def check_receptions_lte_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-games with more receptions than targets."""
    return ck.receptions_lte_targets(game_lines(staged_pbp(spark, data_dir), "receiving"))


def quality_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All 21 checks of a refresh, one row each with its failure count.

    With ``root`` the marts are checked as that warehouse has them, without building any.
    """
    return ck.quality_report(published_marts(spark, root) if root else marts(spark, data_dir), staged_pbp(spark, data_dir),
                             staged_schedules(spark, data_dir))


# --- loading window and reconciliation -------------------------------------------------------------


def current_season_window(spark: SparkSession, data_dir: str, as_of: str | None = None,
                          first: int = FIRST_SEASON) -> DataFrame:
    """Seasons ``first`` through the one current on ``as_of`` (default: latest gameday)."""
    if as_of is None:
        bounds = latest_gameday(staged_schedules(spark, data_dir))
    else:
        bounds = spark.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    return season_window(bounds, first)


def official_stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-games whose dropbacks from plays differ from official attempts plus sacks.

    Both sides are keyed by (player_id, game_id), so this is one shuffle join
    of the fact's passers with the box scores.
    """
    fpg = game_lines(staged_pbp(spark, data_dir), "passing").where(F.col("pass_attempts").isNotNull())
    official = stage_player_stats(read_source(spark, data_dir, "player_stats")).select(
        "player_id", "game_id",
        F.col("attempts").alias("official_attempts"),
        F.col("sacks_suffered").alias("official_sacks"),
        F.lit(True).alias("_matched"))
    joined = fpg.select("player_id", "game_id", F.col("pass_attempts").alias("dropbacks")).join(
        official, ["player_id", "game_id"], "left")
    official_total = (F.coalesce(F.col("official_attempts"), F.lit(0))
                      + F.coalesce(F.col("official_sacks"), F.lit(0))).cast("bigint")
    difference = F.when(F.col("_matched"), F.col("dropbacks") - official_total)
    return (joined.withColumn("difference", difference)
            .where(F.col("_matched").isNull() | (F.col("difference") != 0))
            .select("player_id", "game_id", "dropbacks", "official_attempts", "official_sacks",
                    "difference"))


# --- reference SQL (DuckDB dialect) over the raw tables ---------------------------------------------

CURRENT_SEASON_WINDOW_SQL = """
with a as (select max(try_cast(gameday as date)) as as_of from schedules),
k as (select as_of, year(as_of) as y,
             make_date(year(as_of), 9, 1)
               + to_days(((8 - isodow(make_date(year(as_of), 9, 1))) % 7)::int) + to_days(3) as kickoff
      from a),
c as (select case when as_of >= kickoff then y else y - 1 end as last from k)
select unnest(range(2014, last + 1))::int as season from c where last >= 2014"""


def _reconciliation_sql() -> str:
    from playmarts.operators.facts import FCT_PLAYER_GAME_SQL
    return f"""
with f as (select * from ({FCT_PLAYER_GAME_SQL}) where pass_attempts is not null)
select f.player_id, f.game_id, f.pass_attempts as dropbacks, s.attempts as official_attempts,
       s.sacks_suffered as official_sacks,
       (case when s.player_id is not null
             then f.pass_attempts - (coalesce(s.attempts, 0) + coalesce(s.sacks_suffered, 0)) end)::bigint
           as difference
from f left join player_stats s on f.player_id = s.player_id and f.game_id = s.game_id
where s.player_id is null
   or f.pass_attempts <> coalesce(s.attempts, 0) + coalesce(s.sacks_suffered, 0)"""


OFFICIAL_STATS_RECONCILIATION_SQL = _reconciliation_sql()
