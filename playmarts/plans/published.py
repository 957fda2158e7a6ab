"""Jobs over the marts of a warehouse as they are stored, without rebuilding them.

Each job takes the warehouse's ``root``. Without one, it first publishes the marts
it needs from the raw tables in ``data_dir`` to a new warehouse.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmarts.operators import checks as ck
from playmarts.operators.staging import stg_pbp
from playmarts.plans import analyses as an
from playmarts.plans import jobs, refresh
from playmarts.plans.refresh import MARTS, open_store, read_table
from playmarts.sources.raw import read_source
from playmarts.sources.store import TableStore

log = logging.getLogger(__name__)

#: Doubles this close, or this close for their size, are the same.
CLOSE = 1e-9


def _warehouse(spark: SparkSession, data_dir: str, root: str | None, builds: list) -> TableStore:
    """The warehouse at ``root``; without one, a new warehouse that ``builds`` have written to."""
    if root is None:
        root = open_store(spark).root
        for build in builds:
            build(spark, data_dir, root)
    return open_store(spark, root)


def dashboard_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store what the dashboard shows for every season; one row per data set and season with its size and leader.

    The warehouse gets the tables ``dashboard_teams``, ``dashboard_passers`` and
    ``dashboard_early_late``, replaced together.
    """
    store = _warehouse(spark, data_dir, root, [refresh.build_fct_player_game, refresh.build_fct_team_game])
    players, teams = (read_table(store, t) for t in ["fct_player_game", "fct_team_game"])
    shown = {
        "teams": (an.team_epa_rankings_all_seasons(teams), "team", "epa_per_play"),
        "passers": (an.qb_efficiency_all_seasons(players, teams), "player_name", "epa_per_dropback"),
        "early_late": (jobs.fitted_points(an.regression_sample(an.early_late_splits(teams))), "team", "late_epa"),
    }
    store.commit_many({f"dashboard_{name}": store.write(f"dashboard_{name}", df, by_season=True) for name, (df, _, _) in shown.items()})

    rows = reduce(DataFrame.unionByName, [
        store.read(f"dashboard_{name}", df.schema).select(
            F.lit(name).alias("dataset"), "season", F.col(leader).alias("leader"), F.col(value).alias("value"))
        for name, (df, leader, value) in shown.items()])
    first = F.min(F.when(F.col("value").isNotNull(), F.struct(-F.col("value"), F.col("leader").isNull(), "leader", "value")))
    found = rows.groupBy("dataset", "season").agg(F.count(F.lit(1)).alias("entries"), first.alias("first"))
    wanted = teams.select("season").distinct().select(F.explode(F.array(*map(F.lit, shown))).alias("dataset"), "season")
    return wanted.join(found, ["dataset", "season"], "left").select(
        "dataset", "season", F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.col("first.leader").alias("leader"), F.col("first.value").alias("leader_value"))


def audit_published_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The 19 checks on marts, run on the stored ones; failed checks are logged as errors.

    A check that needs a mart which isn't stored has no failure count and doesn't pass.
    """
    store = _warehouse(spark, data_dir, root, [refresh.build_dim_team, refresh.build_dim_player])
    stored = {t: read_table(store, t) for t in MARTS}
    missing = [t for t in MARTS if not store.exists(t)]
    blind = [(child, column) for child, column, parent, _ in ck.RELATIONSHIPS if parent in missing]
    rows = []
    for r in ck.fact_checks(stored).unionByName(ck.remaining_checks(stored)).collect():
        if r["table_name"] in missing or (r["check_name"] == "relationships" and (r["table_name"], r["column_name"]) in blind):
            r = (*r[:3], None, False)
        if not r[4]:
            log.error("check %s of %s (%s) failed: %s", r[1], r[0], r[2], "not stored" if r[3] is None else r[3])
        rows.append(tuple(r))
    return spark.createDataFrame(rows, "table_name string, check_name string, column_name string, failures bigint, passed boolean")


def refresh_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows of the two published facts that a reload of the plays in ``data_dir`` would add, remove or correct.

    Nothing is written to the warehouse. Without a ``root``, the facts to compare with are first published
    from the plays with exact repeats left out, so the rows show what those repeats change.
    """
    plays = read_source(spark, data_dir, "pbp")
    if root is None:
        store = open_store(spark)
        once = stg_pbp(plays.distinct())
        store.commit_many({t: store.write(t, build(once), by_season=True) for t, build in refresh.FACTS.items()})
    else:
        store = open_store(spark, root)
    ids = {"fct_player_game": "player_id", "fct_team_game": "team"}
    return reduce(DataFrame.unionByName, [
        fact_changes(read_table(store, t), build(stg_pbp(plays)), ids[t]).select(F.lit(t).alias("table_name"), "*")
        for t, build in refresh.FACTS.items()])


def fact_changes(before: DataFrame, after: DataFrame, id_col: str) -> DataFrame:
    """``id``, ``game_id``, the ``change`` and the ``changed_columns`` of rows that differ between two states of a fact."""
    keys = [id_col, "game_id"]
    values = [(c, t) for c, t in after.dtypes if c not in keys]
    old, new = (df.select(*keys, F.struct(*[c for c, _ in values]).alias(name)) for df, name in [(before, "old"), (after, "new")])

    def same(c: str, data_type: str) -> Column:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        if data_type != "double":
            return a.eqNullSafe(b)
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= CLOSE * F.greatest(F.lit(1.0), F.abs(a), F.abs(b)), F.lit(False))

    differing = F.filter(F.array(*[F.when(~same(c, t), F.lit(c)) for c, t in values]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("differing") > 0, "changed")
    return (old.join(new, keys, "full").withColumn("differing", differing).withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.col(id_col).alias("id"), "game_id", "change",
                    F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns")))


def warehouse_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Make the staged tables and stored marts available to SQL by name; one row per column, with its NULLs.

    The staged tables are views of the raw ones and store nothing. NaN counts as NULL.
    """
    store = _warehouse(spark, data_dir, root, [refresh.build_dim_team, refresh.build_dim_player])
    kinds = dict.fromkeys(jobs.register_staging_views(spark, data_dir), "view")
    kinds |= dict.fromkeys(jobs.register_mart_views(spark, store.root), "table")
    return reduce(DataFrame.unionByName, [_described(spark.table(name), name, kind) for name, kind in kinds.items()])


def _described(table: DataFrame, name: str, kind: str) -> DataFrame:
    def known(column: str, data_type: str):
        return F.count(F.nanvl(column, F.lit(None).cast("double")) if data_type == "double" else column)

    counts = table.agg(F.count(F.lit(1)).alias("row_count"), *[known(c, t).alias(f"known_{i}") for i, (c, t) in enumerate(table.dtypes)])
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"known_{i}").alias("known"))
                        for i, (c, t) in enumerate(table.dtypes)])
    return counts.select("row_count", F.inline(columns)).select(
        F.lit(name).alias("table_name"), "column_name", F.lit(kind).alias("kind"), "data_type", "row_count",
        (F.col("row_count") - F.col("known")).alias("null_count"))


# Reference SQL (DuckDB dialect) over the raw tables.
DASHBOARD_SNAPSHOT_SQL = f"""
with shown as (
    select 'teams' as dataset, season, team as leader, epa_per_play as value from ({an.TEAM_EPA_RANKINGS_ALL_SEASONS_SQL})
    union all select 'passers', season, player_name, epa_per_dropback from ({an.QB_EFFICIENCY_ALL_SEASONS_SQL})
    union all select 'early_late', season, team, late_epa from ({an.REGRESSION_POINTS_SQL})),
wanted as (select unnest(['teams', 'passers', 'early_late']) as dataset, season from ({an.SEASON_LIST_SQL}))
select dataset, season, count(shown.season) as entries,
       first(leader order by value desc, leader nulls last) filter (where value is not null) as leader, max(value) as leader_value
from wanted left join shown using (dataset, season) group by dataset, season"""

AUDIT_PUBLISHED_MARTS_SQL = f"select * from ({ck.QUALITY_REPORT_SQL}) where check_name <> 'accepted_values'"
