"""Column names and declared schemas of the input tables and the season table."""

ALL_SITUATIONS = "all"
GAME_SITUATIONS = ("5on5", "5on4", "4on5", "other")
SITUATIONS = (ALL_SITUATIONS, *GAME_SITUATIONS)

# The statistics provider's metrics, in source column order. "penality" is the provider's spelling.
_USAGE_METRICS = """
    icetime shifts gamescore onice_xgoalspercentage office_xgoalspercentage onice_corsipercentage
    office_corsipercentage onice_fenwickpercentage office_fenwickpercentage icetimerank
""".split()
_INDIVIDUAL_METRICS = """
    i_f_xongoal i_f_xgoals i_f_xrebounds i_f_xfreeze i_f_xplaystopped i_f_xplaycontinuedinzone
    i_f_xplaycontinuedoutsidezone i_f_flurryadjustedxgoals i_f_scorevenueadjustedxgoals
    i_f_flurryscorevenueadjustedxgoals i_f_primaryassists i_f_secondaryassists i_f_shotsongoal
    i_f_missedshots i_f_blockedshotattempts i_f_shotattempts i_f_points i_f_goals i_f_rebounds
    i_f_reboundgoals i_f_freeze i_f_playstopped i_f_playcontinuedinzone
    i_f_playcontinuedoutsidezone i_f_savedshotsongoal i_f_savedunblockedshotattempts penalties
    i_f_penalityminutes i_f_faceoffswon i_f_hits i_f_takeaways i_f_giveaways i_f_lowdangershots
    i_f_mediumdangershots i_f_highdangershots i_f_lowdangerxgoals i_f_mediumdangerxgoals
    i_f_highdangerxgoals i_f_lowdangergoals i_f_mediumdangergoals i_f_highdangergoals
    i_f_scoreadjustedshotsattempts i_f_unblockedshotattempts
    i_f_scoreadjustedunblockedshotattempts i_f_dzonegiveaways i_f_xgoalsfromxreboundsofshots
    i_f_xgoalsfromactualreboundsofshots i_f_reboundxgoals i_f_xgoals_with_earned_rebounds
    i_f_xgoals_with_earned_rebounds_scoreadjusted
    i_f_xgoals_with_earned_rebounds_scoreflurryadjusted i_f_shifts i_f_ozoneshiftstarts
    i_f_dzoneshiftstarts i_f_neutralzoneshiftstarts i_f_flyshiftstarts i_f_ozoneshiftends
    i_f_dzoneshiftends i_f_neutralzoneshiftends i_f_flyshiftends faceoffswon faceoffslost
    timeonbench penalityminutes penalityminutesdrawn penaltiesdrawn shotsblockedbyplayer
""".split()
_ON_ICE_METRICS = """
    xongoal xgoals flurryadjustedxgoals scorevenueadjustedxgoals flurryscorevenueadjustedxgoals
    shotsongoal missedshots blockedshotattempts shotattempts goals rebounds reboundgoals
    lowdangershots mediumdangershots highdangershots lowdangerxgoals mediumdangerxgoals
    highdangerxgoals lowdangergoals mediumdangergoals highdangergoals scoreadjustedshotsattempts
    unblockedshotattempts scoreadjustedunblockedshotattempts xgoalsfromxreboundsofshots
    xgoalsfromactualreboundsofshots reboundxgoals xgoals_with_earned_rebounds
    xgoals_with_earned_rebounds_scoreadjusted xgoals_with_earned_rebounds_scoreflurryadjusted
""".split()
_OFF_ICE_METRICS = """
    office_f_xgoals office_a_xgoals office_f_shotattempts office_a_shotattempts
    xgoalsforaftershifts xgoalsagainstaftershifts corsiforaftershifts corsiagainstaftershifts
    fenwickforaftershifts fenwickagainstaftershifts
""".split()

METRICS = (
    *_USAGE_METRICS,
    *_INDIVIDUAL_METRICS,
    *(f"onice_{side}_{metric}" for side in ("f", "a") for metric in _ON_ICE_METRICS),
    *_OFF_ICE_METRICS,
)

# Columns that the statistics provider repeats on every situation row of a player-season.
PLAYER_SEASON_COLUMNS = (
    "player_id",
    "season",
    "player_name",
    "team",
    "pos",
    "games_played",
)

# Composite key of a line in a provider's files.
LINE_KEY = ("file_name", "line_no")

# Box-score columns, in file order.
BOX_LABELS = ("player_name", "team", "pos")
BOX_COUNTS = tuple("""
    games goals assists pts plus_minus pim sog gwg pp_goals pp_assists sh_goals sh_assists hits
    blocked_shots
    """.split())

# Scoring categories available to a league, in the column order of the season table.
CATEGORIES = tuple("""
    goals assists plus_minus pim pp_goals pp_assists sh_goals sh_assists faceoffs_won
    faceoffs_lost hits blocked_shots
    """.split())

# Season table categories sourced from the statistics provider, mapped to their source metrics.
METRIC_CATEGORIES = {
    "goals": "i_f_goals",
    "pim": "i_f_penalityminutes",
    "faceoffs_won": "faceoffswon",
    "faceoffs_lost": "faceoffslost",
    "hits": "i_f_hits",
    "blocked_shots": "shotsblockedbyplayer",
}
BOX_CATEGORIES = tuple(name for name in CATEGORIES if name not in METRIC_CATEGORIES)

SITUATION_ROW_TYPES = {
    "player_id": "bigint",
    "season": "int",
    "player_name": "string",
    "team": "string",
    "pos": "string",
    "situation": "string",
    "games_played": "int",
}

SEASON_TABLE_SCHEMA = ", ".join(
    [
        *(f"{name} {SITUATION_ROW_TYPES[name]}" for name in PLAYER_SEASON_COLUMNS),
        *(
            f"{name} {'int' if name in BOX_CATEGORIES else 'double'}"
            for name in CATEGORIES
        ),
        "points double",
    ]
)

_SITUATION_STATS_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in (SITUATION_ROW_TYPES | dict.fromkeys(METRICS, "double")).items()
)
_LINE_KEY_SCHEMA = "file_name string, line_no bigint"

TABLE_SCHEMAS = {
    "situation_stats": _SITUATION_STATS_SCHEMA,
    "situation_updates": (
        f"update_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz, {_SITUATION_STATS_SCHEMA}"
    ),
    "box_scores": ", ".join(
        [_LINE_KEY_SCHEMA, *(f"{name} string" for name in BOX_LABELS + BOX_COUNTS)]
    ),
    "situation_csv_lines": f"{_LINE_KEY_SCHEMA}, raw_line string",
    "box_csv_lines": f"{_LINE_KEY_SCHEMA}, raw_line string",
    "situation_history_lines": f"{_LINE_KEY_SCHEMA}, raw_line string",
    "box_history_lines": f"{_LINE_KEY_SCHEMA}, raw_line string",
    "member_predictions": (
        "player_id bigint, player_name string, prediction double, run_season int, "
        "file_path string, written_at timestamp_ntz"
    ),
    "saved_models": (
        "model_path string, intercept double, "
        "units array<struct<bias: double, out_weight: double, "
        "terms: array<struct<feature: string, weight: double>>>>, "
        "trees array<array<struct<feature: string, threshold: double, estimate: double>>>"
    ),
    "injuries": "injury_id bigint, player_id bigint, season int, games_missed int",
    "scoring_rules": "league_id bigint, category string, weight double",
    "ranked_list_lines": "draft_id bigint, list_kind string, line_no bigint, raw_line string",
}
