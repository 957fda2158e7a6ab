"""Loading, building and publishing the warehouse.

A warehouse is a ``TableStore`` folder with four raw tables (``pbp``,
``player_stats``, ``rosters``, ``schedules``) and four marts
(``fct_player_game``, ``fct_team_game``, ``dim_player``, ``dim_team``).

* Loads conform each source to its declared schema and replace the raw table
  with one commit; plays are loaded one season at a time into a season-split
  table, so a season is the unit of memory and of replacement.
* Marts are written to uncommitted versions, read back (which also cuts the
  lineage), checked, and committed only when the checks on their inputs pass.
* ``refresh_seasons`` replaces chosen seasons of raw plays and both facts and
  leaves the other seasons' files untouched.

Every job returns a small status or result DataFrame; the data itself never
passes through the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmarts.operators import checks as ck
from playmarts.operators.dims import DIM_PLAYER_COLUMNS, dim_player, dim_team
from playmarts.operators.drives import fct_drive
from playmarts.operators.facts import (
    FCT_PLAYER_GAME_COLUMNS,
    FCT_TEAM_GAME_COLUMNS,
    fct_player_game,
    fct_team_game,
)
from playmarts.operators.staging import stg_pbp, stg_rosters, stg_schedules
from playmarts.session import shared_dir
from playmarts.sources.raw import read_source, season_folders, seasons_through, source_path
from playmarts.sources.schemas import (
    PLAYER_STATS_SHOWN_COLUMNS,
    RAW_SCHEMAS,
    STAGED_PBP_COLUMNS,
)
from playmarts.sources.store import Entry, TableStore, materialized, new_id

log = logging.getLogger(__name__)

RAW_TABLES = ["pbp", "player_stats", "rosters", "schedules"]
# Independent loads and mart writes are submitted from this many threads at once,
# so small jobs overlap instead of queueing; Spark shares the executors among them.
BUILD_THREADS = 4
STATUS = "table_name string, rows bigint, published boolean, run_ok boolean"
MARTS = ["fct_player_game", "fct_team_game", "dim_player", "dim_team"]


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """The warehouse at ``root``; without one, a new warehouse in the shared folder."""
    if root is None:
        root = f"{shared_dir(spark)}/playmarts-warehouse-{new_id()}"
    return TableStore(spark, root)


# --- schemas of the stored marts -----------------------------------------------------------------

def _schema_of(df: DataFrame, columns: list[str]) -> T.StructType:
    fields = {f.name: f for f in df.schema.fields}
    return T.StructType([T.StructField(c, fields[c].dataType, True) for c in columns])


_MART_SCHEMAS: dict[str, T.StructType] = {}


def mart_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Schemas of the four marts, derived once from their definitions over an empty input."""
    if not _MART_SCHEMAS:
        _MART_SCHEMAS.update(_derive_mart_schemas(spark))
    return dict(_MART_SCHEMAS)


def _derive_mart_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    plays = stg_pbp(spark.createDataFrame([], RAW_SCHEMAS["pbp"]))
    rosters = stg_rosters(spark.createDataFrame([], RAW_SCHEMAS["rosters"]))
    fpg, ftg = fct_player_game(plays), fct_team_game(plays)
    return {
        "fct_player_game": _schema_of(fpg, FCT_PLAYER_GAME_COLUMNS),
        "fct_team_game": _schema_of(ftg, FCT_TEAM_GAME_COLUMNS),
        "dim_player": _schema_of(dim_player(rosters), DIM_PLAYER_COLUMNS),
        "dim_team": _schema_of(dim_team(fpg, ftg), ["team"]),
    }


def read_table(store: TableStore, table: str, seasons: list[int] | None = None) -> DataFrame:
    schema = RAW_SCHEMAS.get(table) or mart_schemas(store.spark)[table]
    return store.read(table, schema, seasons)


# --- loads ---------------------------------------------------------------------------------------

def default_seasons(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> list[int]:
    """2014 through the season current on ``as_of`` (default: the latest scheduled gameday)."""
    if as_of is None:
        latest = (read_source(spark, data_dir, "schedules")
                  .agg(F.max(F.col("gameday").try_cast("date")).alias("d")).first()["d"])
        if latest is None:
            return []
        as_of = latest
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return seasons_through(as_of)


def load_plays(store: TableStore, data_dir: str, seasons: list[int], commit: bool = True) -> list[Entry]:
    """Load raw plays one season at a time into a new version, then commit them all.

    The commit replaces the whole table, so seasons outside ``seasons`` and any
    earlier partial load disappear together; a stop before the commit leaves
    the previous table in place. A source that isn't split by season is split
    once, so that it isn't read anew for every season.
    """
    spark = store.spark
    whole = read_source(spark, data_dir, "pbp", seasons)
    if len(seasons) > 1 and not season_folders(spark, source_path(data_dir, "pbp")):
        whole = materialized(whole, "season")
    version = new_id()
    entries = []
    total = 0
    for season in seasons:
        entry = store.write_season("pbp", whole.where(F.col("season") == season), season, version)
        total += entry.rows
        log.info("pbp %s: %d rows, running total %d", season, entry.rows, total)
        if entry.rows:
            entries.append(entry)
    log.info("pbp: %d rows written", total)
    if commit:
        store.commit("pbp", entries)
    return entries


def load_whole(store: TableStore, data_dir: str, name: str, seasons: list[int],
               commit: bool = True) -> list[Entry]:
    """Load one non-play source for ``seasons`` and replace its raw table whole."""
    entries = store.write(name, read_source(store.spark, data_dir, name, seasons), by_season=False)
    log.info("%s: %d rows written", name, sum(e.rows for e in entries))
    if commit:
        store.commit(name, entries)
    return entries


def load_raw(spark: SparkSession, data_dir: str, name: str, seasons: list[int] | None = None,
             as_of: dt.date | str | None = None, root: str | None = None) -> TableStore:
    store = open_store(spark, root)
    seasons = default_seasons(spark, data_dir, as_of) if seasons is None else list(seasons)
    if name == "pbp":
        load_plays(store, data_dir, seasons)
    else:
        load_whole(store, data_dir, name, seasons)
    return store


def load_raw_pbp(spark: SparkSession, data_dir: str, seasons: list[int] | None = None,
                 as_of: dt.date | str | None = None, root: str | None = None) -> DataFrame:
    """Load raw plays and return the stored table's 51 modelled columns."""
    store = load_raw(spark, data_dir, "pbp", seasons, as_of, root)
    return read_table(store, "pbp").select(*STAGED_PBP_COLUMNS)


def load_raw_player_stats(spark: SparkSession, data_dir: str, seasons: list[int] | None = None,
                          as_of: dt.date | str | None = None, root: str | None = None) -> DataFrame:
    """Load raw box scores and return the stored table's shown columns."""
    store = load_raw(spark, data_dir, "player_stats", seasons, as_of, root)
    return read_table(store, "player_stats").select(*PLAYER_STATS_SHOWN_COLUMNS)


def load_raw_rosters(spark: SparkSession, data_dir: str, seasons: list[int] | None = None,
                     as_of: dt.date | str | None = None, root: str | None = None) -> DataFrame:
    """Load raw rosters and return the stored table."""
    return read_table(load_raw(spark, data_dir, "rosters", seasons, as_of, root), "rosters")


def load_raw_schedules(spark: SparkSession, data_dir: str, seasons: list[int] | None = None,
                       as_of: dt.date | str | None = None, root: str | None = None) -> DataFrame:
    """Load raw schedules and return the stored table."""
    return read_table(load_raw(spark, data_dir, "schedules", seasons, as_of, root), "schedules")


def pbp_load_counts(spark: SparkSession, data_dir: str, seasons: list[int] | None = None,
                    as_of: dt.date | str | None = None, root: str | None = None) -> DataFrame:
    """Load raw plays and report rows per season with a running total, as the commit has them."""
    entries = sorted(load_raw(spark, data_dir, "pbp", seasons, as_of, root).entries("pbp") or [], key=lambda e: e.season)
    totals = accumulate(e.rows for e in entries)
    return spark.createDataFrame([(e.season, e.rows, n) for e, n in zip(entries, totals)],
                                 "season int, rows bigint, running_total bigint")


# --- building and publishing marts ------------------------------------------------------------

@dataclass
class Published:
    table: str
    published: bool


def _written(store: TableStore, table: str, df: DataFrame, by_season: bool) -> tuple[list[Entry], DataFrame]:
    """Write a mart to an uncommitted version and read it back from there.

    Checks then run on the written files rather than recomputing the mart, and
    the read-back frame has no lineage back to the plays.
    """
    entries = store.write(table, df, by_season)
    schema = _schema_of(df, df.columns)
    if not entries:
        return entries, store.spark.createDataFrame([], schema)
    return entries, store.spark.read.schema(schema).parquet(entries[0].path).select(*df.columns)


def _all_pass(report: DataFrame) -> bool:
    return report.where(~F.col("passed")).limit(1).count() == 0


def publish_marts(store: TableStore, plays: DataFrame, rosters: DataFrame,
                  schedules: DataFrame | None = None) -> tuple[list[Published], bool]:
    """Build, check and publish the four marts from staged plays and rosters.

    Gates: a bad play ``season_type`` publishes neither fact nor ``dim_team``;
    ``dim_team`` also needs both facts to pass their own checks; ``dim_player``
    has no input check. The checks on dimensions, relationships and (if given)
    schedules run last, over whatever is published then, and only fail the run.
    Every check runs once. Returns what was published and whether all passed.
    """
    with ThreadPoolExecutor(BUILD_THREADS) as pool:
        player_dim = pool.submit(_written, store, "dim_player", dim_player(rosters), False)
        staging = pool.submit(_all_pass, ck.season_type_check(plays))
        dp_entries, _ = player_dim.result()
        staging_ok = staging.result()
    store.commit("dim_player", dp_entries)

    facts_ok = False
    if staging_ok:
        with ThreadPoolExecutor(BUILD_THREADS) as pool:
            player_fact = pool.submit(_written, store, "fct_player_game", fct_player_game(plays), True)
            team_fact = pool.submit(_written, store, "fct_team_game", fct_team_game(plays), True)
            (fpg_entries, fpg), (ftg_entries, ftg) = player_fact.result(), team_fact.result()
        store.commit_many({"fct_player_game": fpg_entries, "fct_team_game": ftg_entries})
        facts_ok = _all_pass(ck.fact_checks({"fct_player_game": fpg, "fct_team_game": ftg}))
    if facts_ok:
        dt_entries, _ = _written(store, "dim_team", dim_team(fpg, ftg), by_season=False)
        store.commit("dim_team", dt_entries)

    rest_ok = _all_pass(ck.remaining_checks({t: read_table(store, t) for t in MARTS}, schedules))
    published = {"dim_player": True, "fct_player_game": staging_ok, "fct_team_game": staging_ok, "dim_team": facts_ok}
    return [Published(t, p) for t, p in published.items()], staging_ok and facts_ok and rest_ok


def _status_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def gated_publish_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish each mart only when the checks on its inputs pass.

    One row per mart: whether this run published it and its stored row count.
    """
    store = open_store(spark, root)
    plays = stg_pbp(read_source(spark, data_dir, "pbp"))
    rosters = stg_rosters(read_source(spark, data_dir, "rosters"))
    status, ok = publish_marts(store, plays, rosters)
    if not ok:
        log.error("checks failed; unpublished marts keep their last version: %s",
                  [s.table for s in status if not s.published])
    published = {s.table: s.published for s in status}
    return _status_frame(spark, [(t, published[t], store.rows(t)) for t in MARTS],
                         "table_name string, published boolean, rows bigint")


def refresh_warehouse(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                      root: str | None = None) -> DataFrame:
    """Full refresh: load the four sources, build and gate the marts, run all 21 checks.

    One row per stored table with its row count, whether this run wrote it,
    and ``run_ok``: every load succeeded and every check passed. A failed load
    publishes no mart.
    """
    store = open_store(spark, root)
    try:
        seasons = default_seasons(spark, data_dir, as_of)
    except Exception:
        log.exception("no seasons to load: the schedules can't be read")
        return _status_frame(spark, [(t, store.rows(t), False, False) for t in RAW_TABLES + MARTS], STATUS)
    loaded: dict[str, bool] = {}
    written: dict[str, list[Entry]] = {}

    def load(name: str) -> list[Entry]:
        if name == "pbp":
            return load_plays(store, data_dir, seasons, commit=False)
        return load_whole(store, data_dir, name, seasons, commit=False)

    with ThreadPoolExecutor(BUILD_THREADS) as pool:
        pending = {name: pool.submit(load, name) for name in RAW_TABLES}
        for name, future in pending.items():
            try:
                written[name] = future.result()
                loaded[name] = True
            except Exception:
                log.exception("loading %s failed", name)
                loaded[name] = False
    load_ok = all(loaded.values())
    if load_ok:
        # The four raw tables are replaced together, or not at all.
        store.commit_many(written)
    else:
        loaded = {name: False for name in RAW_TABLES}
    published = {t: False for t in MARTS}
    checks_ok = False
    if load_ok:
        plays = stg_pbp(read_table(store, "pbp"))
        rosters = stg_rosters(read_table(store, "rosters"))
        status, checks_ok = publish_marts(store, plays, rosters, stg_schedules(read_table(store, "schedules")))
        published = {s.table: s.published for s in status}
    run_ok = load_ok and checks_ok
    if not run_ok:
        log.error("refresh failed: loads %s, checks passed %s", loaded, checks_ok)
    rows = [(t, store.rows(t), loaded[t], run_ok) for t in RAW_TABLES]
    rows += [(t, store.rows(t), published[t], run_ok) for t in MARTS]
    return _status_frame(spark, rows, STATUS)


# --- building single marts -----------------------------------------------------------------------

def _stored_facts(store: TableStore, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Build both facts from the raw plays, write them partitioned by season, commit, read back."""
    plays = stg_pbp(read_source(store.spark, data_dir, "pbp"))
    entries = {t: store.write(t, build(plays), by_season=True)
               for t, build in [("fct_player_game", fct_player_game), ("fct_team_game", fct_team_game)]}
    store.commit_many(entries)
    return read_table(store, "fct_player_game"), read_table(store, "fct_team_game")


def build_fct_player_game(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the player-game fact whole, store it partitioned by season, return the stored rows."""
    store = open_store(spark, root)
    plays = stg_pbp(read_source(spark, data_dir, "pbp"))
    store.commit("fct_player_game", store.write("fct_player_game", fct_player_game(plays), by_season=True))
    return read_table(store, "fct_player_game")


def build_fct_team_game(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the team-game fact whole, store it partitioned by season, return the stored rows."""
    store = open_store(spark, root)
    plays = stg_pbp(read_source(spark, data_dir, "pbp"))
    store.commit("fct_team_game", store.write("fct_team_game", fct_team_game(plays), by_season=True))
    return read_table(store, "fct_team_game")


def build_fct_drive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the drive fact whole, store it partitioned by season, return the stored rows."""
    store = open_store(spark, root)
    drives = fct_drive(stg_pbp(read_source(spark, data_dir, "pbp")))
    store.commit("fct_drive", store.write("fct_drive", drives, by_season=True))
    return store.read("fct_drive", _schema_of(drives, drives.columns))


def build_dim_player(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the player dimension whole, store it, return the stored rows."""
    store = open_store(spark, root)
    rosters = stg_rosters(read_source(spark, data_dir, "rosters"))
    store.commit("dim_player", store.write("dim_player", dim_player(rosters), by_season=False))
    return read_table(store, "dim_player")


def build_dim_team(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store both facts, then the team dimension built from the stored facts; return it."""
    store = open_store(spark, root)
    fpg, ftg = _stored_facts(store, data_dir)
    store.commit("dim_team", store.write("dim_team", dim_team(fpg, ftg), by_season=False))
    return read_table(store, "dim_team")


# --- replacing chosen seasons --------------------------------------------------------------------

FACTS = {"fct_player_game": fct_player_game, "fct_team_game": fct_team_game}


def refresh_seasons(spark: SparkSession, data_dir: str, seasons: list[int] | None = None,
                    root: str | None = None) -> DataFrame:
    """Reload chosen seasons of plays and replace only those seasons in raw plays and both facts.

    ``seasons`` defaults to the newest season in the source plays. A warehouse
    without raw plays is loaded in full instead. The facts of the chosen seasons
    are rebuilt from every stored play of the games that touch those seasons,
    so they equal a full build; other seasons keep their files. A season that
    the source no longer has disappears. The three tables change in one commit,
    so a refresh that stops can simply run again. Returns the stored team-game
    rows of the chosen seasons.
    """
    store = open_store(spark, root)
    source = read_source(spark, data_dir, "pbp")
    if seasons is None:
        newest = source.agg(F.max("season")).first()[0]
        seasons = [] if newest is None else [newest]
    seasons = [int(s) for s in seasons]
    if not store.exists("pbp"):
        every = sorted(r[0] for r in source.select("season").distinct().collect() if r[0] is not None)
        raw = load_plays(store, data_dir, every, commit=False)
        plays = stg_pbp(store.read("pbp", RAW_SCHEMAS["pbp"], entries=raw))
        store.commit_many({"pbp": raw} | {t: store.write(t, build(plays), by_season=True) for t, build in FACTS.items()})
        return read_table(store, "fct_team_game", seasons)

    # Raw plays: new files for the chosen seasons, old files for the rest.
    kept = {t: [e for e in store.entries(t) or [] if e.season not in seasons] for t in ["pbp", *FACTS]}
    raw = kept["pbp"] + load_plays(store, data_dir, seasons, commit=False)

    def stored(which: list[int] | None = None) -> DataFrame:
        return store.read("pbp", RAW_SCHEMAS["pbp"], which, raw)

    # Facts: the games that have a play in a chosen season, and the seasons where their plays lie.
    games = stored(seasons).select("game_id").distinct()
    touched = stored().select("season", "game_id").join(games, "game_id", "left_semi").select("season").distinct()
    plays = stg_pbp(stored([r[0] for r in touched.collect()])).join(games, "game_id", "left_semi")
    fresh = {t: store.write(t, build(plays).where(F.col("season").isin(seasons)), by_season=True) for t, build in FACTS.items()}
    store.commit_many({"pbp": raw} | {t: kept[t] + fresh[t] for t in FACTS})
    return read_table(store, "fct_team_game", seasons)


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m playmarts.plans.refresh DATA_DIR ROOT [AS_OF]``.

    Exits non-zero when a load or a check fails.
    """
    import sys
    from playmarts.session import local_session
    args = sys.argv[1:] if argv is None else argv
    spark = SparkSession.getActiveSession() or local_session()
    status = refresh_warehouse(spark, args[0], args[2] if len(args) > 2 else None, args[1])
    rows = status.collect()
    for r in rows:
        print(f"{r['table_name']}: rows={r['rows']} published={r['published']}")
    return 0 if rows and rows[0]["run_ok"] else 1


if __name__ == "__main__":
    raise SystemExit(main())


# --- reference SQL (DuckDB dialect) over the raw tables ------------------------------------------

def _loaded_sql(table: str, columns: list[str]) -> str:
    from playmarts.plans.jobs import CURRENT_SEASON_WINDOW_SQL
    return (f"with window_seasons as ({CURRENT_SEASON_WINDOW_SQL})\n"
            f"select {', '.join(columns)} from {table} "
            f"where season in (select season from window_seasons)")


LOAD_RAW_PBP_SQL = _loaded_sql("pbp", STAGED_PBP_COLUMNS)
LOAD_RAW_PLAYER_STATS_SQL = _loaded_sql("player_stats", PLAYER_STATS_SHOWN_COLUMNS)
LOAD_RAW_ROSTERS_SQL = _loaded_sql("rosters", RAW_SCHEMAS["rosters"].fieldNames())
LOAD_RAW_SCHEDULES_SQL = _loaded_sql("schedules", RAW_SCHEMAS["schedules"].fieldNames())

PBP_LOAD_COUNTS_SQL = f"""
with loaded as ({LOAD_RAW_PBP_SQL})
select season, count(*) as rows, (sum(count(*)) over (order by season))::bigint as running_total
from loaded group by season"""


def _refresh_seasons_sql() -> str:
    from playmarts.operators.facts import FCT_TEAM_GAME_SQL
    return (f"select * from ({FCT_TEAM_GAME_SQL}) "
            f"where season = (select max(season) from pbp)")


REFRESH_SEASONS_SQL = _refresh_seasons_sql()
