"""Settings that vary by league or year: season range, scoring weights and team codes."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from rinkcast.schemas import METRICS, SITUATION_ROW_TYPES

# Points per unit. Power-play and short-handed weights are bonuses on top of goals and assists.
STANDARD_WEIGHTS = {
    "goals": 5,
    "assists": 3,
    "plus_minus": 1.5,
    "pim": -0.25,
    "pp_goals": 4,
    "pp_assists": 2,
    "sh_goals": 6,
    "sh_assists": 4,
    "faceoffs_won": 0.25,
    "faceoffs_lost": -0.15,
    "hits": 0.5,
    "blocked_shots": 0.75,
}

# Weights for a league that also rewards shooting, puck handling and special teams.
ALL_ROUND_WEIGHTS = STANDARD_WEIGHTS | {
    "all_i_f_shotsongoal": 0.4,
    "all_i_f_takeaways": 0.5,
    "all_i_f_giveaways": -0.5,
    "5on5_i_f_xgoals": 2,
    "5on4_icetime": 0.01,
    "4on5_shotsblockedbyplayer": 0.25,
    "other_i_f_goals": 1,
}

# Additional weights on season totals and game-winning goals for a league keyed by name and team.
METRIC_LEAGUE_WEIGHTS = {"i_f_takeaways": 0.5, "i_f_xgoals": 2, "gwg": 1}

# Metrics that the statistics provider introduced in later seasons.
LATER_METRICS = ("i_f_zoneentries", "skatingdistance")

# Terms of the early scoring formula, which uses only box scores. It counts plus_minus twice.
BOX_ONLY_TERMS = (
    ("goals", 5),
    ("assists", 3),
    ("plus_minus", 1.5),
    ("pim", -0.25),
    ("pp_goals", 4),
    ("pp_assists", 2),
    ("sh_goals", 6),
    ("sh_assists", 4),
    ("plus_minus", 5),
)

# Maps former and provider-specific team codes to the franchise's current code.
TEAM_ALIASES = {
    "ANH": "ANA",
    "ARI": "UTA",
    "ATL": "WPG",
    "CLS": "CBJ",
    "L.A": "LAK",
    "LA": "LAK",
    "MON": "MTL",
    "N.J": "NJD",
    "NJ": "NJD",
    "S.J": "SJS",
    "SJ": "SJS",
    "T.B": "TBL",
    "TB": "TBL",
    "WAS": "WSH",
}

# The only alias applied when building name-team keys.
NAME_KEY_ALIASES = {"ARI": "UTA"}

# Supported lookback window lengths, in consecutive seasons.
LOOKBACKS = (1, 2, 3)

NEURAL_NETS = "neural_nets"
RANDOM_FORESTS = "random_forests"
FAMILIES = (NEURAL_NETS, RANDOM_FORESTS)
MODEL_TYPES = tuple((lookback, family) for lookback in LOOKBACKS for family in FAMILIES)

# Replicas of each model type in the name-keyed ensemble.
MODELS_PER_TYPE = 3

FULL_SCHEDULE_GAMES = 82


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the jobs. A season is identified by its starting year.

    ``current_year`` is the season to forecast. The input is the completed seasons from
    ``first_season`` through ``current_year - 1``. ``seed`` seeds every random split and model.

    A ``weights`` key may be ``games_played``, a scoring category or any ``<situation>_<metric>``.
    The name-keyed jobs only have season totals and accept any box count or unprefixed metric.
    ``extra_metrics`` are statistics columns to treat like the provider's 147 standard metrics.
    ``season_as_feature`` adds the year of each season in a history as a model feature, and
    ``id_as_feature`` adds the player id.
    """

    current_year: int = 2025
    first_season: int = 2010
    weights: Mapping[str, float] = field(default_factory=STANDARD_WEIGHTS.copy)
    team_aliases: Mapping[str, str] = field(default_factory=TEAM_ALIASES.copy)
    seed: int = 0
    extra_metrics: tuple[str, ...] = ()
    season_as_feature: bool = False
    id_as_feature: bool = False

    def __post_init__(self) -> None:
        if self.first_season >= self.current_year:
            raise ValueError("first_season must lie before current_year")
        column_names = [name.lower() for name in (*SITUATION_ROW_TYPES, *self.metrics)]
        all_names_valid = all(
            re.fullmatch("[a-z][a-z0-9_]*", name) for name in column_names
        )
        if len(set(column_names)) < len(column_names) or not all_names_valid:
            raise ValueError(
                f"extra metrics need new, plain names, not {self.extra_metrics}"
            )

    @property
    def metrics(self) -> tuple[str, ...]:
        """The standard metrics followed by ``extra_metrics``."""
        return (*METRICS, *self.extra_metrics)

    @property
    def last_season(self) -> int:
        """The latest completed season."""
        return self.current_year - 1

    @property
    def seasons(self) -> range:
        """All completed seasons."""
        return range(self.first_season, self.current_year)

    @property
    def training_seasons(self) -> range:
        """The seasons that have labels because the following season is also complete."""
        return range(self.first_season, self.last_season)

    def with_metrics(self, metrics: Sequence[str]) -> "Settings":
        """Return a copy with ``metrics`` added to ``extra_metrics``."""
        return replace(
            self, extra_metrics=tuple(dict.fromkeys([*self.extra_metrics, *metrics]))
        )

    def since(self, season: int) -> "Settings":
        """Return a copy that excludes seasons before ``season`` but always keeps the last one."""
        return replace(
            self, first_season=min(max(season, self.first_season), self.last_season)
        )


DEFAULTS = Settings()
