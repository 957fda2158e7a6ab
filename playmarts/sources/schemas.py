"""Declared schemas of the four raw sources and the column lists of the staged tables.

Raw loads never infer types: a column that is NULL for a whole season would
otherwise be typed from nothing and the next season could not be appended.
Every batch is conformed to these declarations instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}


def struct_of(columns: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type, ..."`` text."""
    fields = []
    for entry in columns.split(","):
        entry = entry.strip()
        if entry:
            name, type_name = entry.split()
            fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw play-by-play: one row per play, all 73 columns the source delivers, in source order.
RAW_PBP = struct_of("""
    game_id string, play_id bigint, season int, week int, season_type string, posteam string,
    defteam string, home_team string, away_team string, play_type string, down int, ydstogo int,
    yardline_100 int, qtr int, goal_to_go int, drive int, epa double, wpa double, qb_epa double,
    air_epa double, yac_epa double, cpoe double, ep double, success int, passer_player_id string,
    passer_player_name string, passing_yards int, pass_attempt int, complete_pass int,
    incomplete_pass int, interception int, pass_touchdown int, air_yards int, yards_after_catch int,
    sack int, qb_hit int, rusher_player_id string, rusher_player_name string, rushing_yards int,
    rush_attempt int, rush_touchdown int, receiver_player_id string, receiver_player_name string,
    receiving_yards int, yards_gained int, touchdown int, first_down int, fumble_lost int,
    fumbled_1_team string, penalty int, two_point_attempt int, desc string, game_date string,
    quarter_seconds_remaining int, shotgun int, no_huddle int, score_differential int, wp double,
    play_clock string, game_seconds_remaining int, total_home_score int, total_away_score int,
    vegas_wp double, cp double, xpass double, pass_oe double, xyac_epa double, def_wp double,
    home_wp double, away_wp double, total_home_epa double, total_away_epa double, weather string
""")

# Raw official box scores: one row per player and game, 150 columns.
RAW_PLAYER_STATS = struct_of("""
    player_id string, player_name string, player_display_name string, position string,
    position_group string, headshot_url string, season int, week int, season_type string,
    game_id string, team string, opponent_team string, completions int, attempts int,
    passing_yards int, passing_tds int, passing_interceptions int, sacks_suffered int,
    sack_yards_lost int, sack_fumbles int, sack_fumbles_lost int, passing_air_yards int,
    passing_yards_after_catch int, passing_first_downs int, passing_epa double, passing_cpoe double,
    passing_2pt_conversions int, pacr double, passing_10 int, passing_16 int, passing_20 int,
    passing_40 int, carries int, rushing_yards int, rushing_tds int, rushing_fumbles int,
    rushing_fumbles_lost int, rushing_first_downs int, rushing_epa double, rushing_2pt_conversions int,
    rushing_10 int, rushing_12 int, rushing_20 int, rushing_40 int, receptions int, targets int,
    receiving_yards int, receiving_tds int, receiving_fumbles int, receiving_fumbles_lost int,
    receiving_air_yards int, receiving_yards_after_catch int, receiving_first_downs int,
    receiving_epa double, receiving_2pt_conversions int, receiving_10 int, receiving_16 int,
    receiving_20 int, receiving_40 int, racr double, target_share double, air_yards_share double,
    wopr double, special_teams_tds int, def_tackles_solo int, def_tackles_with_assist int,
    def_tackle_assists int, def_tackles_for_loss int, def_tackles_for_loss_yards int,
    def_fumbles_forced int, def_sacks double, def_sack_yards double, def_qb_hits int,
    def_interceptions int, def_interception_yards int, def_pass_defended int, def_tds int,
    def_fumbles int, def_safeties int, def_punt_blocks int, def_pat_blocks int, def_fg_blocks int,
    def_2pt_atts int, def_2pt_made int, misc_yards int, fumble_recovery_own int,
    fumble_recovery_yards_own int, fumble_recovery_opp int, fumble_recovery_yards_opp int,
    fumble_recovery_tds int, penalties int, penalty_yards int, fumbles_forced_by_opp int,
    fumbles_not_forced int, fumbles_out_of_bounds int, fumbles_total int, fumbles_lost_total int,
    punt_returns int, punt_return_yards int, kickoff_returns int, kickoff_return_yards int,
    fg_made int, fg_att int, fg_missed int, fg_blocked int, fg_long int, fg_pct double,
    fg_made_0_19 int, fg_made_20_29 int, fg_made_30_39 int, fg_made_40_49 int, fg_made_50_59 int,
    fg_made_60_ int, fg_missed_0_19 int, fg_missed_20_29 int, fg_missed_30_39 int, fg_missed_40_49 int,
    fg_missed_50_59 int, fg_missed_60_ int, fg_made_list string, fg_missed_list string,
    fg_blocked_list string, fg_made_distance int, fg_missed_distance int, fg_blocked_distance int,
    pat_made int, pat_att int, pat_missed int, pat_blocked int, pat_pct double, gwfg_made int,
    gwfg_att int, gwfg_missed int, gwfg_blocked int, gwfg_distance int, pt_att int, pt_blocked int,
    pt_long int, pt_yards int, pt_inside_20 int, pt_out_of_bounds int, pt_downed int, pt_touchback int,
    pt_fair_caught int, pt_returned int, pt_return_yards int, pt_return_tds int, pt_net_yards int,
    fantasy_points double, fantasy_points_ppr double
""")

# Raw rosters: one row per player, team and season. birth_date stays text until staging.
RAW_ROSTERS = struct_of("""
    season int, team string, position string, depth_chart_position string, jersey_number int,
    status string, full_name string, first_name string, last_name string, birth_date string,
    height int, weight int, college string, gsis_id string, espn_id string, sportradar_id string,
    yahoo_id string, rotowire_id string, pff_id string, pfr_id string, fantasy_data_id string,
    sleeper_id string, years_exp int, headshot_url string, ngs_position string, week int,
    game_type string, status_description_abbr string, football_name string, esb_id string,
    gsis_it_id string, smart_id string, entry_year int, rookie_year int, draft_club string,
    draft_number int
""")

# Raw schedules: one row per game. gameday and gametime stay text until staging.
RAW_SCHEDULES = struct_of("""
    game_id string, season int, game_type string, week int, gameday string, weekday string,
    gametime string, away_team string, away_score int, home_team string, home_score int,
    location string, result int, total int, overtime int, old_game_id string, gsis string,
    nfl_detail_id string, pfr string, pff string, espn string, ftn string, away_rest int,
    home_rest int, away_moneyline int, home_moneyline int, spread_line double, away_spread_odds int,
    home_spread_odds int, total_line double, under_odds int, over_odds int, div_game int, roof string,
    surface string, temp int, wind int, away_qb_id string, home_qb_id string, away_qb_name string,
    home_qb_name string, away_coach string, home_coach string, referee string, stadium_id string,
    stadium string
""")

RAW_SCHEMAS = {
    "pbp": RAW_PBP,
    "player_stats": RAW_PLAYER_STATS,
    "rosters": RAW_ROSTERS,
    "schedules": RAW_SCHEDULES,
}

# The 51 play columns the models read; every other raw play column is dropped at staging.
STAGED_PBP_COLUMNS = [
    "game_id", "play_id", "season", "week", "season_type", "posteam", "defteam", "home_team",
    "away_team", "play_type", "down", "ydstogo", "yardline_100", "qtr", "goal_to_go", "drive",
    "epa", "wpa", "qb_epa", "air_epa", "yac_epa", "cpoe", "ep", "success", "passer_player_id",
    "passer_player_name", "passing_yards", "pass_attempt", "complete_pass", "incomplete_pass",
    "interception", "pass_touchdown", "air_yards", "yards_after_catch", "sack", "qb_hit",
    "rusher_player_id", "rusher_player_name", "rushing_yards", "rush_attempt", "rush_touchdown",
    "receiver_player_id", "receiver_player_name", "receiving_yards", "yards_gained", "touchdown",
    "first_down", "fumble_lost", "fumbled_1_team", "penalty", "two_point_attempt",
]

# The box-score columns shown when a stored or staged player_stats table is read back:
# identity, the passing, rushing and receiving counts, a few defence, kicking and punting
# figures, the doubles and the unparsed field-goal lists.
PLAYER_STATS_SHOWN_COLUMNS = [
    "player_id", "player_name", "player_display_name", "position", "position_group",
    "headshot_url", "season", "week", "season_type", "game_id", "team", "opponent_team",
    "completions", "attempts", "passing_yards", "passing_tds", "passing_interceptions",
    "sacks_suffered", "passing_epa", "passing_cpoe", "pacr", "carries", "rushing_yards",
    "rushing_tds", "rushing_epa", "receptions", "targets", "receiving_yards", "receiving_tds",
    "receiving_epa", "racr", "target_share", "air_yards_share", "wopr", "def_tackles_solo",
    "def_sacks", "def_interceptions", "fg_made", "fg_att", "fg_long", "fg_pct", "fg_made_list",
    "fg_missed_list", "fg_blocked_list", "pat_made", "pat_att", "pt_att", "pt_yards",
    "fantasy_points", "fantasy_points_ppr",
]

# First season the warehouse covers.
FIRST_SEASON = 2014
