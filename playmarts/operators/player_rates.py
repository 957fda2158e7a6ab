"""Players' EPA per play, drawn towards their role's average where there are few plays.

What a player's average says about the player depends on how many plays it has and on how
much players differ. Both are estimated from the same season and role: the spread of plays
around each player's own average, and the spread of averages beyond what that alone would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmarts.functions.expressions import safe_ratio
from playmarts.operators.facts import role_rows

ROLE_NAMES = ["passer", "rusher", "receiver"]


def stabilised_player_rates(stg_pbp: DataFrame) -> DataFrame:
    """One row per regular season, role and player with plays of known EPA.

    A game's season, season type and name are those of the player-game fact. The plays are summed
    per player, game and role first; all that follows works on those few rows.
    """
    context = ["season", "season_type", "player_name"]
    games = role_rows(stg_pbp).groupBy("player_id", "game_id", "role").agg(
        *[F.max(c).alias(c) for c in context], F.count("epa").alias("n"), F.avg("epa").alias("mean"),
        (F.var_pop("epa") * F.count("epa")).alias("within"))
    game = Window.partitionBy("player_id", "game_id")

    def of_fact(c: str) -> Column:
        """The value of the first role that has one in the game."""
        return F.coalesce(*[F.max(F.when(F.col("role") == i, F.col(c))).over(game) for i in range(len(ROLE_NAMES))])

    named = (games.repartition("player_id").select("player_id", "role", "n", "mean", "within", *[of_fact(c).alias(c) for c in context])
             .where("season_type = 'REG'")
             .withColumn("player_name", F.max("player_name").over(Window.partitionBy("player_id", "season"))).where("n > 0"))
    own = Window.partitionBy("player_id", "season", "role")
    rate = F.sum(F.col("n") * F.col("mean")).over(own) / F.sum("n").over(own)
    players = (named.withColumn("r", rate).groupBy("season", "role", "player_id")
               .agg(F.first("player_name").alias("player_name"), F.first("r").alias("r"), F.sum("n").alias("n"),
                    F.sum(F.col("within") + F.col("n") * (F.col("mean") - F.col("r")) ** 2).alias("within")))

    role = Window.partitionBy("season", "role")
    n, r, k, total = F.col("n"), F.col("r"), F.count(F.lit(1)).over(role), F.sum("n").over(role)
    spread = players.withColumns({"k": k, "total": total, "m": F.sum(n * r).over(role) / total,
                                  "s2": safe_ratio(F.sum("within").over(role), total - k)})
    between = F.sum(n * (r - F.col("m")) ** 2).over(role) - (F.col("k") - 1) * F.col("s2")
    known = spread.withColumn("t2", safe_ratio(between, F.col("total") - F.sum(n * n).over(role) / F.col("total")))
    t2 = F.when(F.col("t2") < 0, 0.0).otherwise(F.col("t2"))
    weight = safe_ratio(t2, t2 + F.col("s2") / n)
    return known.select(
        "season", F.get(F.array(*map(F.lit, ROLE_NAMES)), F.col("role")).alias("role"), "player_id", "player_name", n.alias("plays"),
        r.alias("epa_per_play"), weight.alias("reliability"), (F.col("m") + weight * (r - F.col("m"))).alias("adjusted_epa"))


def _sql() -> str:
    from playmarts.operators.facts import FCT_PLAYER_GAME_SQL
    roles = " union all ".join(
        f"select '{role}' as role, {role}_player_id as player_id, game_id, epa from pbp where epa is not null and coalesce(two_point_attempt, 0) = 0"
        for role in ROLE_NAMES)
    return f"""
with f as (select * from ({FCT_PLAYER_GAME_SQL}) where season_type = 'REG'),
names as (select season, player_id, max(player_name) as player_name from f group by all),
lines as (select season, role, player_id, epa from ({roles}) join f using (player_id, game_id)),
p as (select season, role, player_id, count(*) as n, avg(epa) as r, var_pop(epa) * count(*) as ss from lines group by all),
a as (select season, role, count(*) as k, sum(n) as total, sum(n * r) / sum(n) as m, sum(ss) / nullif(sum(n) - count(*), 0) as s2,
             sum(n) - sum(n * n) / sum(n) as spread from p group by all),
b as (select season, role, any_value(m) as m, any_value(s2) as s2,
             (sum(n * (r - m) ** 2) - (any_value(k) - 1) * any_value(s2)) / nullif(any_value(spread), 0) as t2
      from p join a using (season, role) group by all),
w as (select *, case when t2 < 0 then 0 else t2 end as t from b)
select season, role, player_id, player_name, n as plays, r as epa_per_play, t / nullif(t + s2 / n, 0) as reliability,
       m + t / nullif(t + s2 / n, 0) * (r - m) as adjusted_epa
from p join w using (season, role) join names using (season, player_id)"""


#: Reference SQL (DuckDB dialect) over the raw ``pbp`` table.
STABILISED_PLAYER_RATES_SQL = _sql()
