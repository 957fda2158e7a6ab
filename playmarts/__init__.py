"""playmarts: a football play-by-play warehouse on Spark.

Raw plays, box scores, rosters and schedules are loaded under declared
schemas, staged, and turned into player-game and team-game facts with player
and team dimensions; data-quality checks gate what gets published; and season
analyses (team EPA rankings, passer efficiency, early-versus-late regression)
are DataFrame functions over the facts.
"""
