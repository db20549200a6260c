"""Box scores: plays aggregated to one row per player and game, with fantasy points."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.arithmetic import sum_nulls_as_zero, sum_or_null
from draftlens.functions.scoring import (
    BONUS_PPR,
    FULL_PPR,
    HALF_PPR,
    MILESTONES,
    fantasy_points,
    milestone_flags,
)
from draftlens.operators.joins import lookup_join, null_safe_join
from draftlens.operators.ranking import add_row_numbers
from draftlens.plans.players import enrich_with_roster

# Placeholder for a null player, team or game key in a box score.
UNKNOWN_KEY = "0"

TEAM_GAME_KEYS = ["season", "posteam", "game_id"]
_ROLE_KEYS = ["posteam", "player_id", "season", "week", "game_id"]

# Box score measure columns, in output order.
MEASURES = [
    "attempts",
    "completions",
    "pass_yards",
    "pass_air_yards",
    "pass_tds",
    "ints",
    "sacks",
    "sack_yards",
    "carries",
    "rush_yards",
    "rush_tds",
    "targets",
    "catches",
    "rec_yards",
    "rec_tds",
    "rec_air_yards",
    "yac",
    "fum_lost",
]


@dataclass(frozen=True)
class PlayScope:
    """Filter criteria for plays. ``seasons=None`` selects all seasons, processed separately."""

    seasons: Sequence[int] | None = (2020,)
    max_week: int = 16
    excluded_games: Sequence[str] = ("2011120406",)

    def loaded(self, plays: DataFrame) -> DataFrame:
        """Filter plays by season and ``max_week``, without removing excluded games."""
        filtered = plays.filter(f"week <= {self.max_week}")
        return (
            filtered
            if self.seasons is None
            else filtered.filter(F.col("season").isin(*self.seasons))
        )

    def in_scope(self) -> Column:
        """Return a predicate that is true when the game id is null or not excluded."""
        return F.col("game_id").isNull() | ~F.col("game_id").isin(
            list(self.excluded_games)
        )

    def counted(self, plays: DataFrame) -> DataFrame:
        """Return the plays used in box scores, applying the season, week and game filters."""
        return self.loaded(plays).filter(self.in_scope())


DEFAULT_SCOPE = PlayScope()
ALL_SEASONS = PlayScope(seasons=None)


@dataclass(frozen=True)
class Role:
    """A player's role in a play and the totals aggregated for it.

    ``lenient`` and ``strict`` map each output column to the play column it sums. Lenient totals
    treat nulls as 0, while strict totals are null if any input is null.
    """

    count: str
    player: str
    applies: str
    lenient: Mapping[str, str]
    strict: Mapping[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """The output column names of the role's totals."""
        return [self.count, *self.lenient, *self.strict]

    def totals(self) -> list[Column]:
        """Build this role's aggregate expressions. The input must have a ``role`` column."""
        is_role = f"role = '{self.count}'"
        return [
            F.expr(f"count_if({is_role}) AS {self.count}"),
            *(
                sum_nulls_as_zero(column, is_role).alias(name)
                for name, column in self.lenient.items()
            ),
            *(
                sum_or_null(column, is_role).alias(name)
                for name, column in self.strict.items()
            ),
        ]


PASSING = Role(
    count="attempts",
    player="passer_player_id",
    applies="passer_player_id IS NOT NULL AND sack != 1",
    lenient={
        "completions": "complete_pass",
        "pass_yards": "yards_gained",
        "pass_air_yards": "air_yards",
        "pass_yac": "yards_after_catch",
    },
    strict={"pass_tds": "pass_touchdown", "ints": "interception"},
)
SACKED = Role(
    count="sacks",
    player="passer_player_id",
    applies="passer_player_id IS NOT NULL AND sack = 1",
    lenient={"sack_yards": "yards_gained", "sack_fum": "fumble_lost"},
)
RUSHING = Role(
    count="carries",
    player="rusher_player_id",
    applies="play_type = 'run'",
    lenient={"rush_yards": "yards_gained"},
    strict={"rush_tds": "rush_touchdown", "rush_fum": "fumble_lost"},
)
RECEIVING = Role(
    count="targets",
    player="receiver_player_id",
    applies="receiver_player_id IS NOT NULL",
    lenient={
        "rec_yards": "yards_gained",
        "rec_air_yards": "air_yards",
        "yac": "yards_after_catch",
    },
    strict={
        "catches": "complete_pass",
        "rec_tds": "pass_touchdown",
        "rec_fum": "fumble_lost",
    },
)


def build_game_inventory(
    plays: DataFrame, scope: PlayScope = DEFAULT_SCOPE
) -> DataFrame:
    """Count rows, distinct plays and teams per loaded game, and flag games used in box scores."""
    games = scope.loaded(plays).groupBy("season", "week", "game_id")
    return games.agg(
        F.expr("count(*) AS plays"),
        F.expr("count(DISTINCT play_id) AS distinct_plays"),
        F.expr("count(DISTINCT posteam) AS teams"),
    ).withColumn("in_scope", scope.in_scope())


def aggregate_role_totals(plays: DataFrame, roles: Sequence[Role]) -> DataFrame:
    """Aggregate totals for all ``roles`` per player, team and game, in one scan and one shuffle.

    Plays without a down, such as kickoffs and conversion attempts, are excluded.
    """
    stack_args = ", ".join(
        f"'{role.count}', {role.player}, {role.applies}" for role in roles
    )
    has_any_role = " OR ".join(f"({role.applies})" for role in roles)
    return (
        plays.filter(f"down IS NOT NULL AND ({has_any_role})")
        .selectExpr(
            "*", f"stack({len(roles)}, {stack_args}) AS (role, player_id, applies)"
        )
        .filter("applies")
        .groupBy(*_ROLE_KEYS)
        .agg(*(total for role in roles for total in role.totals()))
    )


def aggregate_team_totals(plays: DataFrame) -> DataFrame:
    """Aggregate carries, targets and air yards per team and game. Carries do not require a down."""
    is_target = "play_type = 'pass' AND down IS NOT NULL AND sack != 1"
    return plays.groupBy(*TEAM_GAME_KEYS).agg(
        F.expr("count_if(play_type = 'run') AS team_carries"),
        F.expr(f"count_if({is_target}) AS team_targets"),
        sum_nulls_as_zero("air_yards", is_target).alias("team_air_yards"),
    )


def assign_game_numbers(games: DataFrame) -> DataFrame:
    """Number each team's games within a season by game id, so that bye weeks leave no gaps."""
    team_games = games.filter("posteam IS NOT NULL")
    return add_row_numbers(team_games, ["season", "posteam"], ["game_id"], "game_num")


def build_passing_box_score(plays: DataFrame) -> DataFrame:
    """Build passing and sack totals per passer and game, omitting passers with no attempts."""
    join_keys = ["player_id", "season", "game_id"]
    totals = null_safe_join(
        aggregate_role_totals(plays, [PASSING]),
        aggregate_sacks(plays),
        join_keys,
        "left",
    )
    return totals.fillna(0, SACKED.names).selectExpr(
        *_ROLE_KEYS,
        "attempts",
        "completions",
        "pass_yards AS yards",
        "pass_tds AS tds",
        "ints",
        "pass_air_yards AS air_yards",
        "pass_yac AS yac",
        *SACKED.names,
    )


def aggregate_sacks(plays: DataFrame) -> DataFrame:
    """Aggregate sacks, sack yards and lost fumbles per passer and game, even with no attempts."""
    games = aggregate_role_totals(plays, [SACKED]).groupBy(
        "player_id", "season", "game_id"
    )
    return games.agg(*(F.expr(f"sum({name}) AS {name}") for name in SACKED.names))


def build_rushing_box_score(plays: DataFrame) -> DataFrame:
    """Build totals per rusher and game, with team carries and a rank within the team's season."""
    totals = null_safe_join(
        aggregate_role_totals(plays, [RUSHING]),
        aggregate_team_totals(plays),
        TEAM_GAME_KEYS,
        "left",
    )
    box_score = totals.selectExpr(
        *_ROLE_KEYS,
        "carries",
        "rush_yards AS yards",
        "rush_tds AS tds",
        "rush_fum",
        "team_carries",
    )
    order = ["-carries", "-yards", "-tds", "player_id", "week", "game_id"]
    return add_row_numbers(box_score, ["season", "posteam"], order, "team_order")


def build_receiving_box_score(plays: DataFrame) -> DataFrame:
    """Build totals per receiver and game, with team totals (null if the team threw no passes)."""
    passing_teams = aggregate_team_totals(plays).filter("team_targets > 0")
    totals = null_safe_join(
        aggregate_role_totals(plays, [RECEIVING]), passing_teams, TEAM_GAME_KEYS, "left"
    )
    return totals.selectExpr(
        *_ROLE_KEYS,
        "targets",
        "catches",
        "rec_yards AS yards",
        "rec_tds AS tds",
        "rec_fum",
        "rec_air_yards AS air_yards",
        "yac",
        "team_targets",
        "team_air_yards",
    )


def build_player_games(plays: DataFrame) -> DataFrame:
    """Build one row per season, player and game with :data:`MEASURES`, milestones and points.

    Null totals become 0 and null keys become :data:`UNKNOWN_KEY`. If a player appears under several
    teams or weeks in one game, only the first record by team and week is kept.
    """
    string_keys = ["player_id", "posteam", "game_id"]
    totals = aggregate_role_totals(plays, [PASSING, SACKED, RUSHING, RECEIVING])
    filled = totals.withColumn("no_game", F.expr("game_id IS NULL")).fillna(
        UNKNOWN_KEY, string_keys
    )
    totals_sql = ", ".join(
        f"coalesce({name}, 0) AS {name}"
        for name in PASSING.names + RUSHING.names + RECEIVING.names
    )
    has_usage = "attempts + carries + targets > 0"
    games = filled.groupBy("player_id", "game_id", "season").agg(
        F.expr(
            f"min(struct(posteam, week, no_game, {totals_sql})) FILTER (WHERE {has_usage}) AS kept"
        ),
        *(sum_nulls_as_zero(name, "NOT no_game").alias(name) for name in SACKED.names),
        *(
            sum_nulls_as_zero(name, "no_game").alias(f"no_game_{name}")
            for name in SACKED.names
        ),
    )
    # A row with a pass attempt gets all of the passer's sacks in that game, regardless of team.
    sacks_template = (
        "CASE WHEN attempts = 0 THEN 0 WHEN no_game THEN no_game_{0} ELSE {0} END"
    )
    return (
        games.filter("kept IS NOT NULL")
        .select("*", "kept.*")
        .withColumns(
            {name: F.expr(sacks_template.format(name)) for name in SACKED.names}
        )
        .withColumn("fum_lost", F.expr("sack_fum + rush_fum + rec_fum"))
        .selectExpr(*string_keys, "season", "week", *MEASURES)
        .withColumns(
            {
                **milestone_flags(),
                "half_ppr": fantasy_points(HALF_PPR) / 100,
                "full_ppr": fantasy_points(FULL_PPR) / 100,
            }
        )
    )


def build_game_box_score(
    plays: DataFrame, roster: DataFrame, scope: PlayScope = DEFAULT_SCOPE
) -> DataFrame:
    """Enrich :func:`build_player_games` with roster data, team totals and game numbers.

    Excluded games have no rows in the published box score but still count towards game numbers.
    """
    team_totals = assign_game_numbers(aggregate_team_totals(scope.loaded(plays)))
    games = lookup_join(
        build_player_games(scope.counted(plays)), team_totals, TEAM_GAME_KEYS
    )
    box_score = games.selectExpr(
        "player_id",
        "posteam",
        "game_id",
        "season",
        "week",
        *MEASURES,
        "team_targets",
        "team_air_yards",
        *MILESTONES,
        "half_ppr",
        "full_ppr",
        "game_num",
    )
    return enrich_with_roster(
        box_score.fillna(0, ["team_targets", "team_air_yards"]), roster
    )


def compute_bonus_points(games: DataFrame) -> DataFrame:
    """Score the output of :func:`build_player_games` with yardage milestone bonuses."""
    return games.select(
        "player_id",
        "game_id",
        "week",
        F.expr(" + ".join(MILESTONES)).alias("milestones"),
        "half_ppr",
        (fantasy_points(BONUS_PPR) / 100).alias("bonus_ppr"),
    )
