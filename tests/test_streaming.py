"""The streamed facts equal the batch build, across restarts and late files."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import assert_same_rows
from playmarts.operators.facts import fct_player_game, fct_team_game
from playmarts.operators.staging import stg_pbp
from playmarts.streaming.facts_stream import compact_fact, current_fact, run_fact_stream


def test_stream_restarts_and_late_games(spark, data_root, tmp_path):
    plays = spark.read.parquet(f"{data_root}/odd/pbp.parquet")
    landing = tmp_path / "landing"
    late_game = plays.select(F.min("game_id")).first()[0]
    on_time = plays.where(F.col("game_id") != late_game)
    for i, part in enumerate([on_time.where("week <= 8"), on_time.where("week > 8")]):
        part.write.parquet(str(landing / f"batch{i}"))
        for p in (landing / f"batch{i}").glob("*.parquet"):
            p.rename(landing / f"b{i}-{p.name}")

    tables = {fact: str(tmp_path / fact) for fact in ["fct_team_game", "fct_player_game"]}
    for fact, table_dir in tables.items():
        run_fact_stream(spark, fact, str(landing), table_dir, file_glob="*.parquet", max_files_per_trigger=1)
        compact_fact(spark, fact, table_dir)

    # The late game arrives after later games; its rows must update the facts.
    plays.where(F.col("game_id") == late_game).write.parquet(str(tmp_path / "late"))
    for p in (tmp_path / "late").glob("*.parquet"):
        p.rename(landing / f"late-{p.name}")
    for fact, table_dir in tables.items():
        run_fact_stream(spark, fact, str(landing), table_dir, file_glob="*.parquet")
        # A restart with nothing new changes nothing.
        run_fact_stream(spark, fact, str(landing), table_dir, file_glob="*.parquet")

    staged = stg_pbp(plays)
    for fact, build in [("fct_team_game", fct_team_game), ("fct_player_game", fct_player_game)]:
        assert_same_rows(current_fact(spark, fact, tables[fact]).toPandas(), build(staged).toPandas())
