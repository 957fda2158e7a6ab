"""Data-quality checks over the staged tables and marts.

Each check returns its violations as a DataFrame; empty means it passed.
The checks are plain filters, anti-joins and grouped counts, so a check over a
large fact is one scan plus at most one shuffle on the checked key, and a
report of many checks over the same fact reuses that fact's exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmarts.sources.schemas import STAGED_PBP_COLUMNS

# Accepted season types of staged plays.
SEASON_TYPES = ["REG", "POST"]
# Accepted game types of staged schedules: regular season and the four playoff rounds.
GAME_TYPES = ["REG", "WC", "DIV", "CON", "SB"]


def not_null(table: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return table.where(F.col(column).isNull())


def unique(table: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their count ``n``."""
    return (table.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def unique_combination(table: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations of ``columns`` that occur more than once (NULLs group together)."""
    return (table.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no equal ``field`` in ``parent``."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def orphan_values(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL values of ``column`` with no equal ``field`` in ``parent``, with ``rows``.

    Child rows are counted per value before the anti-join, so the join sees
    one row per distinct value: a team holding a large share of the fact
    never sends all its rows through one join task.
    """
    per_value = (child.where(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return per_value.join(keys, F.col("value") == F.col("_parent_key"), "left_anti")


def accepted_values(table: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` with their row count ``n``."""
    return (table.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))


def outside_range(column: str, lo: float, hi: float) -> Column:
    """True where ``column`` is below ``lo`` or above ``hi``; NULL passes."""
    return F.coalesce((F.col(column) < lo) | (F.col(column) > hi), F.lit(False))


def accepted_range(table: DataFrame, column: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Rows whose ``column`` is outside ``lo``..``hi`` (both allowed); NULL passes."""
    return table.where(outside_range(column, lo, hi))


def completions_lte_attempts(fct_player_game: DataFrame) -> DataFrame:
    """Player-games with more completions than pass attempts."""
    return (fct_player_game.where(F.col("completions") > F.col("pass_attempts"))
            .select("player_id", "game_id", "completions", "pass_attempts"))


def receptions_lte_targets(fct_player_game: DataFrame) -> DataFrame:
    """Player-games with more receptions than targets."""
    return (fct_player_game.where(F.col("receptions") > F.col("targets"))
            .select("player_id", "game_id", "receptions", "targets"))


# --- the checks of a refresh, each as one tidy result -------------------------------------------

NOT_NULL_KEYS = [
    ("fct_player_game", "player_id"), ("fct_player_game", "game_id"),
    ("fct_team_game", "team"), ("fct_team_game", "game_id"),
    ("dim_player", "player_id"), ("dim_team", "team"),
]
SUCCESS_RATES = [
    ("fct_player_game", "passing_success_rate"), ("fct_player_game", "rushing_success_rate"),
    ("fct_player_game", "receiving_success_rate"), ("fct_team_game", "success_rate"),
]
FACT_GRAINS = [("fct_player_game", "player_id"), ("fct_team_game", "team")]
RELATIONSHIPS = [
    ("fct_player_game", "player_id", "dim_player", "player_id"),
    ("fct_player_game", "team", "dim_team", "team"),
    ("fct_team_game", "team", "dim_team", "team"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _by_table(pairs: list[tuple[str, str]], check_name: str, condition) -> dict[str, list]:
    grouped: dict[str, list] = {}
    for t, c in pairs:
        grouped.setdefault(t, []).append((check_name, c, condition(c)))
    return grouped


def keys_not_null(marts: dict[str, DataFrame]) -> DataFrame:
    """NULL keys per checked column of the four marts: failures and passed."""
    groups = _by_table(NOT_NULL_KEYS, "not_null", lambda c: F.col(c).isNull())
    return _union([_row_checks(marts[t], t, checks) for t, checks in groups.items()]).select(
        "table_name", "column_name", "failures", "passed")


def success_rate_range(marts: dict[str, DataFrame]) -> DataFrame:
    """Success rates outside 0..1 per checked column of both facts."""
    groups = _by_table(SUCCESS_RATES, "accepted_range", lambda c: outside_range(c, 0.0, 1.0))
    return _union([_row_checks(marts[t], t, checks) for t, checks in groups.items()]).select(
        "table_name", "column_name", "failures", "passed")


def dim_keys_unique(marts: dict[str, DataFrame]) -> DataFrame:
    """Dimension key values occurring more than once: (table_name, value, n)."""
    return _union([
        unique(marts[t], c).select(F.lit(t).alias("table_name"), F.col(c).alias("value"), "n")
        for t, c in [("dim_player", "player_id"), ("dim_team", "team")]
    ])


def fact_grain_unique(marts: dict[str, DataFrame]) -> DataFrame:
    """Repeated fact grains: (table_name, key_1, key_2, n); NULL keys group together."""
    return _union([
        unique_combination(marts[t], [k, "game_id"]).select(
            F.lit(t).alias("table_name"), F.col(k).alias("key_1"), F.col("game_id").alias("key_2"), "n")
        for t, k in FACT_GRAINS
    ])


def fact_relationships(marts: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL fact keys with no dimension row: (check_name, value, rows)."""
    return _union([
        orphan_values(marts[child], col, marts[parent], field)
        .select(F.lit(f"{child}.{col}").alias("check_name"), "value", "rows")
        for child, col, parent, field in RELATIONSHIPS
    ])


def season_type_values(stg_pbp: DataFrame) -> DataFrame:
    """Staged play season types outside REG and POST: (value, n)."""
    return accepted_values(stg_pbp, "season_type", SEASON_TYPES)


def game_type_values(stg_schedules: DataFrame) -> DataFrame:
    """Staged schedule game types outside the accepted five: (value, n)."""
    return accepted_values(stg_schedules, "game_type", GAME_TYPES)


def play_repeats(stg_pbp: DataFrame) -> DataFrame:
    """Plays on more than one row: how many rows, how many different ones, and the range of their EPA.

    Repeats are found in the two key columns; only their rows are then read whole and compared.
    """
    play = ["game_id", "play_id"]
    repeated = stg_pbp.groupBy(*play).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1).select(*play)
    versions = stg_pbp.join(repeated, play, "left_semi").groupBy(*stg_pbp.columns).agg(F.count(F.lit(1)).alias("copies"))
    return versions.groupBy(*play).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"),
                                       F.min("epa").alias("epa_low"), F.max("epa").alias("epa_high"))


REPORT_COLUMNS = ["table_name", "check_name", "column_name", "failures", "passed"]


def _row_checks(table: DataFrame, table_name: str,
                checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Several row-level checks of one table in a single pass: one ``count_if``
    per check, then one report row per check."""
    counted = table.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                 F.col(f"_c{i}").alias("failures"))
        for i, (check, column, _) in enumerate(checks)
    ])
    return counted.select(F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.check_name", "r.column_name",
        F.col("r.failures").cast("bigint").alias("failures"), (F.col("r.failures") == 0).alias("passed"))


def fact_checks(facts: dict[str, DataFrame]) -> DataFrame:
    """The checks on the two facts alone (keys, grains, rates, completions, receptions),
    in report form: what must pass before anything built from the facts is published."""
    def gt(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) > F.col(b), F.lit(False))

    per_table: dict[str, list] = {"fct_player_game": [], "fct_team_game": []}
    for t, c in NOT_NULL_KEYS:
        if t in per_table:
            per_table[t].append(("not_null", c, F.col(c).isNull()))
    for t, c in SUCCESS_RATES:
        per_table[t].append(("accepted_range", c, outside_range(c, 0.0, 1.0)))
    per_table["fct_player_game"] += [
        ("completions_lte_attempts", "completions,pass_attempts", gt("completions", "pass_attempts")),
        ("receptions_lte_targets", "receptions,targets", gt("receptions", "targets")),
    ]
    rows = [_row_checks(facts[t], t, checks) for t, checks in per_table.items()]
    rows += [
        _distinct_failures(unique_combination(facts[t], [k, "game_id"]), t, "unique_combination",
                           f"{k},game_id")
        for t, k in FACT_GRAINS
    ]
    return _union(rows)


def _distinct_failures(violations: DataFrame, table_name: str, check_name: str,
                       column_name: str) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"),
        F.lit(column_name).alias("column_name"), F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"))


def quality_report(marts: dict[str, DataFrame], stg_pbp: DataFrame, stg_schedules: DataFrame) -> DataFrame:
    """All 21 checks of a refresh, one row each with its failure count.

    Failures count violating rows, except unique, unique_combination and
    accepted_values, which count violating distinct values. Row-level checks
    of a table share one pass over it.
    """
    return _union([fact_checks(marts), season_type_check(stg_pbp), remaining_checks(marts, stg_schedules)])


def season_type_check(stg_pbp: DataFrame) -> DataFrame:
    """The check that the facts wait for, in report form."""
    return _distinct_failures(season_type_values(stg_pbp), "stg_pbp", "accepted_values", "season_type")


def remaining_checks(marts: dict[str, DataFrame], stg_schedules: DataFrame | None = None) -> DataFrame:
    """What a report needs beside the fact and season-type checks: the dimensions,
    the relationships and, if given, the schedules."""
    rows = [_row_checks(marts[t], t, [("not_null", c, F.col(c).isNull()) for u, c in NOT_NULL_KEYS if u == t])
            for t in ["dim_player", "dim_team"]]
    rows += [
        _distinct_failures(unique(marts[t], c), t, "unique", c)
        for t, c in [("dim_player", "player_id"), ("dim_team", "team")]
    ]
    rows += [
        orphan_values(marts[child], col, marts[parent], field)
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("failures"))
        .select(F.lit(child).alias("table_name"), F.lit("relationships").alias("check_name"),
                F.lit(col).alias("column_name"), "failures", (F.col("failures") == 0).alias("passed"))
        for child, col, parent, field in RELATIONSHIPS
    ]
    if stg_schedules is not None:
        rows.append(_distinct_failures(game_type_values(stg_schedules), "stg_schedules", "accepted_values", "game_type"))
    return _union(rows)


# --- reference SQL (DuckDB dialect) over the raw tables, used to test the checks ---------------

def _with_marts(body: str) -> str:
    from playmarts.operators.dims import DIM_PLAYER_SQL
    from playmarts.operators.facts import FCT_PLAYER_GAME_SQL, FCT_TEAM_GAME_SQL
    return f"""with fct_player_game as ({FCT_PLAYER_GAME_SQL}),
fct_team_game as ({FCT_TEAM_GAME_SQL}),
dim_player as ({DIM_PLAYER_SQL}),
dim_team as (select distinct team from (select team from fct_player_game union all
                                        select team from fct_team_game) where team is not null),
{body}"""


def _union_sql(parts: list[str]) -> str:
    return "\nunion all\n".join(parts)


CHECK_KEYS_NOT_NULL_SQL = _with_marts("x as (select 1)\n" + _union_sql([
    f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where {c} is null) as failures, "
    f"count(*) filter (where {c} is null) = 0 as passed from {t}"
    for t, c in NOT_NULL_KEYS]))

CHECK_DIM_KEYS_UNIQUE_SQL = _with_marts("x as (select 1)\n" + _union_sql([
    f"select '{t}' as table_name, {c} as value, count(*) as n from {t} where {c} is not null "
    f"group by {c} having count(*) > 1"
    for t, c in [("dim_player", "player_id"), ("dim_team", "team")]]))

CHECK_FACT_GRAIN_UNIQUE_SQL = _with_marts("x as (select 1)\n" + _union_sql([
    f"select '{t}' as table_name, {k} as key_1, game_id as key_2, count(*) as n from {t} "
    f"group by {k}, game_id having count(*) > 1"
    for t, k in FACT_GRAINS]))

CHECK_FACT_RELATIONSHIPS_SQL = _with_marts("x as (select 1)\n" + _union_sql([
    f"select '{child}.{col}' as check_name, {col} as value, count(*) as rows from {child} c "
    f"where {col} is not null and not exists (select 1 from {parent} p where p.{field} = c.{col}) "
    f"group by {col}"
    for child, col, parent, field in RELATIONSHIPS]))

CHECK_SEASON_TYPE_VALUES_SQL = """
select season_type as value, count(*) as n from pbp
where season_type is not null and season_type not in ('REG', 'POST') group by season_type"""

CHECK_GAME_TYPE_VALUES_SQL = """
select game_type as value, count(*) as n from schedules
where game_type is not null and game_type not in ('REG', 'WC', 'DIV', 'CON', 'SB') group by game_type"""

CHECK_PLAY_REPEATS_SQL = f"""
with versions as (select {', '.join(STAGED_PBP_COLUMNS)}, count(*) as copies from pbp group by all)
select game_id, play_id, sum(copies)::bigint as copies, count(*) as versions, min(epa) as epa_low, max(epa) as epa_high
from versions group by game_id, play_id having sum(copies) > 1"""

CHECK_SUCCESS_RATE_RANGE_SQL = _with_marts("x as (select 1)\n" + _union_sql([
    f"select '{t}' as table_name, '{c}' as column_name, "
    f"count(*) filter (where {c} < 0 or {c} > 1) as failures, "
    f"count(*) filter (where {c} < 0 or {c} > 1) = 0 as passed from {t}"
    for t, c in SUCCESS_RATES]))

CHECK_COMPLETIONS_LTE_ATTEMPTS_SQL = _with_marts("""x as (select 1)
select player_id, game_id, completions, pass_attempts from fct_player_game
where completions > pass_attempts""")

CHECK_RECEPTIONS_LTE_TARGETS_SQL = _with_marts("""x as (select 1)
select player_id, game_id, receptions, targets from fct_player_game where receptions > targets""")


def _report_sql(table: str, check: str, column: str, failures_sql: str) -> str:
    return (f"select '{table}' as table_name, '{check}' as check_name, '{column}' as column_name, "
            f"f::bigint as failures, f = 0 as passed from ({failures_sql}) as t(f)")


QUALITY_REPORT_SQL = _with_marts("x as (select 1)\n" + _union_sql(
    [_report_sql(t, "not_null", c, f"select count(*) filter (where {c} is null) from {t}")
     for t, c in NOT_NULL_KEYS]
    + [_report_sql(t, "unique", c, f"select count(*) from (select {c} from {t} where {c} is not null "
                                   f"group by {c} having count(*) > 1)")
       for t, c in [("dim_player", "player_id"), ("dim_team", "team")]]
    + [_report_sql(t, "unique_combination", f"{k},game_id",
                   f"select count(*) from (select 1 from {t} group by {k}, game_id having count(*) > 1)")
       for t, k in FACT_GRAINS]
    + [_report_sql(child, "relationships", col,
                   f"select count(*) from {child} c where {col} is not null and not exists "
                   f"(select 1 from {parent} p where p.{field} = c.{col})")
       for child, col, parent, field in RELATIONSHIPS]
    + [_report_sql("stg_pbp", "accepted_values", "season_type",
                   f"select count(*) from ({CHECK_SEASON_TYPE_VALUES_SQL})"),
       _report_sql("stg_schedules", "accepted_values", "game_type",
                   f"select count(*) from ({CHECK_GAME_TYPE_VALUES_SQL})")]
    + [_report_sql(t, "accepted_range", c, f"select count(*) filter (where {c} < 0 or {c} > 1) from {t}")
       for t, c in SUCCESS_RATES]
    + [_report_sql("fct_player_game", "completions_lte_attempts", "completions,pass_attempts",
                   "select count(*) from fct_player_game where completions > pass_attempts"),
       _report_sql("fct_player_game", "receptions_lte_targets", "receptions,targets",
                   "select count(*) from fct_player_game where receptions > targets")]))
