"""The two fact tables, built from staged plays.

``fct_player_game``: one row per (player_id, game_id) for every passer,
rusher and receiver, with the passing, rushing and receiving lines side by
side. A role the player did not fill leaves its columns NULL, never 0.

``fct_team_game``: one row per offence and game over scrimmage plays.

Both read the plays once. Every aggregate is algebraic (sums, counts,
maxima), so Spark combines partial results map-side and a hot team or game
never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmarts.functions.expressions import not_two_point
from playmarts.operators.lines import (
    CONTEXT,
    PASSING_GAME_LINES_SQL,
    PASSING_MEASURES,
    RECEIVING_GAME_LINES_SQL,
    RECEIVING_MEASURES,
    ROLES,
    RUSHING_GAME_LINES_SQL,
    RUSHING_MEASURES,
    measure_agg,
)

FCT_PLAYER_GAME_COLUMNS = [
    "player_id", "game_id", *CONTEXT,
    *[name for _, _, measures in ROLES.values() for name, _, _ in measures],
]

FCT_TEAM_GAME_COLUMNS = [
    "team", "game_id", "season", "week", "season_type", "opponent", "home_team", "away_team",
    "plays", "total_yards", "pass_attempts", "completions", "passing_yards", "rush_attempts",
    "rushing_yards", "turnovers", "touchdowns", "first_downs", "total_epa", "epa_per_play",
    "pass_epa", "rush_epa", "success_rate",
]


def role_rows(stg_pbp: DataFrame) -> DataFrame:
    """One row per (play, role) for each role whose player id is set.

    The role's id and name become ``player_id`` and ``player_name``; the play's
    other columns ride along so one aggregation can compute every role.
    """
    role_structs = [
        F.struct(F.lit(i).alias("role"), F.col(id_col).alias("player_id"),
                 F.col(name_col).alias("player_name"))
        for i, (id_col, name_col, _) in enumerate(ROLES.values())
    ]
    inputs = sorted({src for _, _, ms in ROLES.values() for _, _, src in ms if src})
    # Roles without a player are dropped inside the array, before the rows are generated.
    filled = F.filter(F.array(*role_structs), lambda r: r["player_id"].isNotNull())
    exploded = stg_pbp.where(not_two_point()).select(
        "game_id", "season", "week", "season_type",
        F.col("posteam").alias("team"), F.col("defteam").alias("opponent"),
        *inputs,
        F.explode(filled).alias("r"),
    )
    return exploded.select(
        F.col("r.player_id").alias("player_id"), "game_id",
        F.col("r.role").alias("role"), F.col("r.player_name").alias("player_name"),
        *[c for c in exploded.columns if c not in ("game_id", "r")],
    )


# Text attributes kept with ``max``. Spark cannot hold text in a hash-aggregation
# buffer, so a ``max`` over text turns the whole aggregate into a sort-based one
# that sorts every raw play. The facts therefore aggregate in two phases: first
# hash-aggregate numeric partial results per (key, text attributes), then roll
# those few partial rows up per key, sorting only them.
_PLAYER_TEXT = ["player_name", "season_type", "team", "opponent"]
_PLAY_COLUMNS = sorted({src for _, _, ms in ROLES.values() for _, _, src in ms if src})
_PLAY_AVERAGED = {src for _, _, ms in ROLES.values() for _, kind, src in ms if kind == "avg"}


def _partials(columns: list[str], averaged: set[str]) -> list:
    """Per-group sums of ``columns``, non-NULL counts of the ``averaged`` ones
    (a mean is rolled up as total sum over total count), and a row count."""
    out = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        out.append(F.sum(c).alias(f"_sum_{c}"))
        if c in averaged:
            out.append(F.count(c).alias(f"_n_{c}"))
    return out


def _rolled(kind: str, src: str | None, where=None):
    """Combine partial sums/counts into a final sum, mean or line count."""
    def part(name):
        return F.col(name) if where is None else F.when(where, F.col(name))
    if kind == "count":
        return F.sum(part("_rows")).cast("bigint")
    total = F.sum(part(f"_sum_{src}"))
    if kind == "sum":
        return total
    return F.try_divide(total.cast("double"), F.sum(part(f"_n_{src}")).cast("double"))


def fct_player_game(stg_pbp: DataFrame, two_phase: bool = True) -> DataFrame:
    """Passing, rushing and receiving lines merged into one row per player and game.

    Rather than three aggregates joined by two full outer joins (three scans
    and five shuffles), each play is exploded into one row per role and
    aggregated by player, game and role; the roles are then merged with
    conditional aggregates. Each context column comes from the first role that
    has a value for it in that game, in the order passing, rushing, receiving.

    ``two_phase=False`` does it in one aggregation over the role rows, the
    form a streaming query needs (it allows one stateful aggregate).
    """
    if two_phase:
        per_role = role_rows(stg_pbp).groupBy("player_id", "game_id", "role", *_PLAYER_TEXT).agg(
            F.max("season").alias("season"), F.max("week").alias("week"),
            *_partials(_PLAY_COLUMNS, _PLAY_AVERAGED))
    else:
        per_role = role_rows(stg_pbp)
    aggs = []
    for i, (role, (_, _, measures)) in enumerate(ROLES.items()):
        in_role = F.col("role") == i
        aggs += [F.max(F.when(in_role, F.col(c))).alias(f"_{role}_{c}") for c in CONTEXT]
        if two_phase:
            aggs += [_rolled(kind, src, in_role).alias(name) for name, kind, src in measures]
        else:
            aggs += [measure_agg(kind, F.when(in_role, F.col(src) if src else F.lit(1))).alias(name)
                     for name, kind, src in measures]
    merged = per_role.groupBy("player_id", "game_id").agg(*aggs)

    def first_role(c: str):
        return F.coalesce(*[f"_{role}_{c}" for role in ROLES]).alias(c)

    return merged.select(
        "player_id", "game_id", *[first_role(c) for c in CONTEXT],
        *FCT_PLAYER_GAME_COLUMNS[2 + len(CONTEXT):],
    )


def fct_player_game_by_joins(stg_pbp: DataFrame) -> DataFrame:
    """The player-game fact as three role aggregates merged by two full outer joins.

    Same rows as ``fct_player_game`` but three scans and several shuffles; kept
    as an independent cross-check of the single-aggregation form. The second
    join matches on the keys coalesced from the first, so a rusher who also
    catches passes gets one row.
    """
    from playmarts.operators.lines import game_lines
    passing, rushing, receiving = (
        game_lines(stg_pbp, role).select(
            *[F.col(c).alias(f"{role}_{c}") for c in ["player_id", "game_id", *CONTEXT]],
            *[name for name, _, _ in ROLES[role][2]])
        for role in ROLES)
    first = passing.join(
        rushing,
        (F.col("passing_player_id") == F.col("rushing_player_id"))
        & (F.col("passing_game_id") == F.col("rushing_game_id")),
        "full")
    key_id = F.coalesce("passing_player_id", "rushing_player_id")
    key_game = F.coalesce("passing_game_id", "rushing_game_id")
    merged = first.join(
        receiving,
        (key_id == F.col("receiving_player_id")) & (key_game == F.col("receiving_game_id")),
        "full")

    def first_role(c: str):
        return F.coalesce(*[f"{role}_{c}" for role in ROLES]).alias(c)

    return merged.select(
        F.coalesce("passing_player_id", "rushing_player_id", "receiving_player_id").alias("player_id"),
        F.coalesce("passing_game_id", "rushing_game_id", "receiving_game_id").alias("game_id"),
        *[first_role(c) for c in CONTEXT],
        *FCT_PLAYER_GAME_COLUMNS[2 + len(CONTEXT):],
    )


def scrimmage_plays(stg_pbp: DataFrame) -> DataFrame:
    """Pass and run plays that have an offence, two-point tries excluded."""
    return stg_pbp.where(
        F.col("posteam").isNotNull()
        & F.col("play_type").isin("pass", "run")
        & not_two_point()
    )


_TEAM_TEXT = ["season_type", "defteam", "home_team", "away_team"]
_TEAM_COLUMNS = ["yards_gained", "pass_attempt", "complete_pass", "passing_yards", "rush_attempt",
                 "rushing_yards", "interception", "touchdown", "first_down", "epa", "success",
                 "_own_fumble", "_pass_epa", "_rush_epa"]


def fct_team_game(stg_pbp: DataFrame, two_phase: bool = True) -> DataFrame:
    """Offensive line per team and game over scrimmage plays.

    A lost fumble is a turnover only when the offence itself fumbled
    (``fumbled_1_team`` equals ``posteam``); ``fumble_lost`` is set on the
    play whoever lost the ball. Aggregated in two phases like the player
    fact, so only partial rows are sorted for the text maxima;
    ``two_phase=False`` gives the single aggregation a streaming query needs.
    """
    if not two_phase:
        return _fct_team_game_one_pass(stg_pbp)
    plays = scrimmage_plays(stg_pbp).select(
        F.col("posteam").alias("team"), "game_id", "season", "week", *_TEAM_TEXT,
        *[c for c in _TEAM_COLUMNS if not c.startswith("_")],
        F.when(F.col("fumbled_1_team") == F.col("posteam"), F.col("fumble_lost")).otherwise(0)
        .alias("_own_fumble"),
        F.when(F.col("pass_attempt") == 1, F.col("epa")).alias("_pass_epa"),
        F.when(F.col("rush_attempt") == 1, F.col("epa")).alias("_rush_epa"),
    )
    partial = plays.groupBy("team", "game_id", *_TEAM_TEXT).agg(
        F.max("season").alias("season"), F.max("week").alias("week"),
        *_partials(_TEAM_COLUMNS, {"epa", "success"}))

    def total(c: str):
        return _rolled("sum", c)

    return partial.groupBy("team", "game_id").agg(
        F.max("season").alias("season"),
        F.max("week").alias("week"),
        F.max("season_type").alias("season_type"),
        F.max("defteam").alias("opponent"),
        F.max("home_team").alias("home_team"),
        F.max("away_team").alias("away_team"),
        F.sum("_rows").alias("plays"),
        total("yards_gained").alias("total_yards"),
        total("pass_attempt").alias("pass_attempts"),
        total("complete_pass").alias("completions"),
        total("passing_yards").alias("passing_yards"),
        total("rush_attempt").alias("rush_attempts"),
        total("rushing_yards").alias("rushing_yards"),
        (total("interception") + total("_own_fumble")).alias("turnovers"),
        total("touchdown").alias("touchdowns"),
        total("first_down").alias("first_downs"),
        total("epa").alias("total_epa"),
        _rolled("avg", "epa").alias("epa_per_play"),
        total("_pass_epa").alias("pass_epa"),
        total("_rush_epa").alias("rush_epa"),
        _rolled("avg", "success").alias("success_rate"),
    ).select(*FCT_TEAM_GAME_COLUMNS)


def _fct_team_game_one_pass(stg_pbp: DataFrame) -> DataFrame:
    own_fumble = F.when(F.col("fumbled_1_team") == F.col("posteam"), F.col("fumble_lost")).otherwise(0)
    return (
        scrimmage_plays(stg_pbp)
        .groupBy(F.col("posteam").alias("team"), "game_id")
        .agg(
            F.max("season").alias("season"),
            F.max("week").alias("week"),
            F.max("season_type").alias("season_type"),
            F.max("defteam").alias("opponent"),
            F.max("home_team").alias("home_team"),
            F.max("away_team").alias("away_team"),
            F.count(F.lit(1)).alias("plays"),
            F.sum("yards_gained").alias("total_yards"),
            F.sum("pass_attempt").alias("pass_attempts"),
            F.sum("complete_pass").alias("completions"),
            F.sum("passing_yards").alias("passing_yards"),
            F.sum("rush_attempt").alias("rush_attempts"),
            F.sum("rushing_yards").alias("rushing_yards"),
            (F.sum("interception") + F.sum(own_fumble)).alias("turnovers"),
            F.sum("touchdown").alias("touchdowns"),
            F.sum("first_down").alias("first_downs"),
            F.sum("epa").alias("total_epa"),
            F.avg("epa").alias("epa_per_play"),
            F.sum(F.when(F.col("pass_attempt") == 1, F.col("epa"))).alias("pass_epa"),
            F.sum(F.when(F.col("rush_attempt") == 1, F.col("epa"))).alias("rush_epa"),
            F.avg("success").alias("success_rate"),
        )
    )


# Reference SQL over the raw ``pbp`` table (DuckDB dialect): the join form of the
# player-game fact, three role aggregates merged by two full outer joins.
FCT_PLAYER_GAME_SQL = f"""
with passing as ({PASSING_GAME_LINES_SQL}),
rushing as ({RUSHING_GAME_LINES_SQL}),
receiving as ({RECEIVING_GAME_LINES_SQL}),
merged as (
    select coalesce(passing.player_id, rushing.player_id) as pr_player_id,
           coalesce(passing.game_id, rushing.game_id) as pr_game_id,
           passing, rushing
    from passing full outer join rushing
      on passing.player_id = rushing.player_id and passing.game_id = rushing.game_id
)
select
    coalesce(m.pr_player_id, receiving.player_id) as player_id,
    coalesce(m.pr_game_id, receiving.game_id) as game_id,
    {", ".join(
        f"coalesce(m.passing.{c}, m.rushing.{c}, receiving.{c}) as {c}" for c in CONTEXT)},
    {", ".join(f"m.passing.{name} as {name}" for name, _, _ in PASSING_MEASURES)},
    {", ".join(f"m.rushing.{name} as {name}" for name, _, _ in RUSHING_MEASURES)},
    {", ".join(f"receiving.{name} as {name}" for name, _, _ in RECEIVING_MEASURES)}
from merged m
full outer join receiving
  on m.pr_player_id = receiving.player_id and m.pr_game_id = receiving.game_id
"""

FCT_TEAM_GAME_SQL = """
select posteam as team, game_id, max(season) as season, max(week) as week,
       max(season_type) as season_type, max(defteam) as opponent, max(home_team) as home_team,
       max(away_team) as away_team, count(*) as plays,
       sum(yards_gained)::bigint as total_yards, sum(pass_attempt)::bigint as pass_attempts,
       sum(complete_pass)::bigint as completions, sum(passing_yards)::bigint as passing_yards,
       sum(rush_attempt)::bigint as rush_attempts, sum(rushing_yards)::bigint as rushing_yards,
       (sum(interception)
        + sum(case when fumbled_1_team = posteam then fumble_lost else 0 end))::bigint as turnovers,
       sum(touchdown)::bigint as touchdowns, sum(first_down)::bigint as first_downs,
       sum(epa) as total_epa, avg(epa) as epa_per_play,
       sum(case when pass_attempt = 1 then epa end) as pass_epa,
       sum(case when rush_attempt = 1 then epa end) as rush_epa,
       avg(success) as success_rate
from pbp
where posteam is not null and play_type in ('pass', 'run') and coalesce(two_point_attempt, 0) = 0
group by posteam, game_id
"""
