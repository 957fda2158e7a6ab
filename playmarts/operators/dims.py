"""The player and team dimensions.

The latest roster row per player is chosen with a ``min`` over a struct whose
leading fields encode the ordering, instead of ``row_number`` over a window.
The aggregate is computed partially on each map task, so a player id with a
huge number of roster rows (or a NULL-heavy hot key) is reduced before the
shuffle rather than sorted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIM_PLAYER_COLUMNS = [
    "player_id", "player_name", "position", "birth_date", "college", "height", "weight",
    "entry_year", "rookie_year", "draft_club", "draft_number",
]


def latest_roster_row(stg_rosters: DataFrame) -> DataFrame:
    """One roster row per ``gsis_id``: greatest season, then greatest week (NULL
    week lowest), then smallest team; remaining ties go to the row whose output
    columns, in order, sort lowest (NULL first).

    All attributes come from the chosen row; nothing is filled from other rows.
    """
    attrs = [
        F.col("full_name").alias("player_name"), "position", "birth_date", "college", "height",
        "weight", "entry_year", "rookie_year", "draft_club", "draft_number",
    ]
    order_and_row = F.struct(
        (-F.col("season").cast("bigint")).alias("k_season"),
        F.col("week").isNull().alias("k_week_missing"),
        (-F.col("week").cast("bigint")).alias("k_week"),
        F.col("team").alias("k_team"),
        *attrs,
    )
    chosen = (
        stg_rosters.where(F.col("gsis_id").isNotNull())
        .groupBy(F.col("gsis_id").alias("player_id"))
        .agg(F.min(order_and_row).alias("row"))
    )
    return chosen.select("player_id", *[F.col(f"row.{c}").alias(c) for c in DIM_PLAYER_COLUMNS[1:]])


def dim_player(stg_rosters: DataFrame) -> DataFrame:
    """Latest descriptive attributes per player id; team is deliberately absent."""
    return latest_roster_row(stg_rosters)


def player_history(stg_rosters: DataFrame) -> DataFrame:
    """The player dimension with one row per version: a stretch of roster rows with the same team and attributes.

    Rows are put in the order by which the dimension finds the latest one, so the current
    version has its attributes. A player who comes back to an earlier team gets a new version.
    """
    attributes = DIM_PLAYER_COLUMNS[1:]
    rows = stg_rosters.where(F.col("gsis_id").isNotNull()).select(
        F.col("gsis_id").alias("player_id"), "season", "week", "team", F.col("full_name").alias("player_name"), *attributes[1:])
    order = [F.asc("season"), F.asc_nulls_first("week"), *[F.desc_nulls_last(c) for c in ["team", *attributes]]]
    in_order = Window.partitionBy("player_id").orderBy(*order)
    same = F.struct("team", *attributes).eqNullSafe(F.lag(F.struct("team", *attributes)).over(in_order))
    numbered = (rows.withColumns({"place": F.row_number().over(in_order), "begins": (~same).cast("int")})
                .withColumn("version", F.sum("begins").over(Window.partitionBy("player_id").orderBy("place")).cast("int")))
    at = F.struct("place", "season", "week")
    versions = numbered.groupBy("player_id", "version", "team", *attributes).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    newest = F.max("version").over(Window.partitionBy("player_id"))
    return versions.select(
        "player_id", "version", *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ["first", "last"] for c in ["season", "week"]],
        (F.col("version") == newest).alias("is_current"), "team", *attributes)


def dim_team(fct_player_game: DataFrame, fct_team_game: DataFrame) -> DataFrame:
    """Every non-NULL team code used by either fact, compared exactly, never remapped."""
    return (
        fct_player_game.select("team")
        .unionByName(fct_team_game.select("team"))
        .where(F.col("team").isNotNull())
        .distinct()
    )


# Reference SQL (DuckDB dialect) over the raw ``rosters`` table.
DIM_PLAYER_SQL = """
select player_id, player_name, position, birth_date, college, height, weight, entry_year,
       rookie_year, draft_club, draft_number
from (
    select gsis_id as player_id, full_name as player_name, position,
           try_cast(birth_date as date) as birth_date, college, height, weight, entry_year,
           rookie_year, draft_club, draft_number,
           row_number() over (
               partition by gsis_id
               order by season desc, week desc nulls last, team asc nulls first,
                        full_name nulls first, position nulls first,
                        try_cast(birth_date as date) nulls first, college nulls first,
                        height nulls first, weight nulls first, entry_year nulls first,
                        rookie_year nulls first, draft_club nulls first, draft_number nulls first
           ) as rn
    from rosters
    where gsis_id is not null
)
where rn = 1
"""


_ATTRIBUTES = ", ".join(DIM_PLAYER_COLUMNS[1:])

PLAYER_HISTORY_SQL = f"""
with r as (
    select gsis_id as player_id, season, week, team, full_name as player_name, position, try_cast(birth_date as date) as birth_date,
           college, height, weight, entry_year, rookie_year, draft_club, draft_number
    from rosters where gsis_id is not null),
o as (select *, row_number() over (partition by player_id order by season, week nulls first, team desc nulls last,
                                   {", ".join(f"{c} desc nulls last" for c in DIM_PLAYER_COLUMNS[1:])}) as place from r),
b as (select *, row(team, {_ATTRIBUTES}) is distinct from lag(row(team, {_ATTRIBUTES})) over (partition by player_id order by place) as begins from o),
v as (select *, (sum(begins::int) over (partition by player_id order by place))::int as version from b)
select player_id, version, arg_min(season, place) as first_season, first(week order by place) as first_week,
       arg_max(season, place) as last_season, last(week order by place) as last_week,
       version = max(version) over (partition by player_id) as is_current, team, {_ATTRIBUTES}
from v group by player_id, version, team, {_ATTRIBUTES}"""


def _dim_team_sql() -> str:
    from playmarts.operators.facts import FCT_PLAYER_GAME_SQL, FCT_TEAM_GAME_SQL
    return f"""
select team from (
    select team from ({FCT_PLAYER_GAME_SQL})
    union
    select team from ({FCT_TEAM_GAME_SQL})
)
where team is not null
"""


DIM_TEAM_SQL = _dim_team_sql()
