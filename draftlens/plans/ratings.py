"""Iterative rating models: Plackett-Luce player strengths and opponent-adjusted team ratings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.arithmetic import sum_nulls_as_zero
from draftlens.operators.grouped import ship_library
from draftlens.operators.joins import lookup_join
from draftlens.operators.linear import solve_conjugate_gradient
from draftlens.operators.ranking import SkewAwareGroups
from draftlens.plans.bundles import BUCKET_KEYS, DraftBuckets
from draftlens.plans.drafts import DRAFT_KEYS, first_picks
from draftlens.sources.schemas import MARKET_PLAYER_KEYS
from draftlens.workspace import materialize, stored, temporary_stages

STRENGTH_ITERATIONS = 10

# Ridge penalty: ratings shrink toward 0 as if each team had also played this many average games.
RATING_PENALTY = 4
# Maximum absolute error of a team rating, in yards, compared with the exact solution.
RATING_TOLERANCE = 0.002

# ``places`` concatenates a bucket's pick lists, shortest first, as indices into its ``players``.
_PACKED_SCHEMA = """
    market_id long, bundle long, players array<string>, sizes array<long>, places binary"""
_EXPOSURE_SCHEMA = "market_id long, player string, drafts long, exposure double"


def fit_plackett_luce(
    picks: DataFrame, updates: int = STRENGTH_ITERATIONS
) -> DataFrame:
    """Estimate each player's Plackett-Luce ``strength`` per market. Higher means more preferred.

    Each pick is modelled as a choice among the players its draft had yet to take. A player's
    exposure is the sum of 1 / (total remaining strength) over the picks where they were available.
    Strengths start at 1 and follow Hunter's (2004) update, with a prior of one pick and one unit of
    exposure.

    Pick lists are packed once per bucket into one or two bytes per pick. Each iteration then
    shuffles one strength and one sum per player and bucket, regardless of market size. Drafts too
    large for a single task are aggregated in slices instead.
    """
    update_exprs = [
        F.expr("sum(drafts) AS drafts"),
        F.expr("(1 + sum(drafts)) / (1 + sum(exposure)) AS strength"),
    ]
    ship_library()
    with temporary_stages(picks.sparkSession) as keep:
        drafts = SkewAwareGroups(picks, DRAFT_KEYS)
        small_drafts, large_drafts = drafts.split(
            picks.select(*DRAFT_KEYS, "player", "pick")
        )
        buckets = DraftBuckets(small_drafts)
        lists = first_picks(buckets.colocate(buckets.label(small_drafts)), "bundle")
        packed = stored(
            lists.groupBy(*BUCKET_KEYS).applyInArrow(_pack_lists, _PACKED_SCHEMA)
        )
        large_drafts = None if drafts.all_small else stored(first_picks(large_drafts))
        strengths = None
        for remaining in reversed(range(updates)):
            exposures = _compute_packed_exposures(packed, strengths)
            if large_drafts is not None:
                exposures = exposures.unionByName(
                    _compute_sliced_exposures(large_drafts, drafts, strengths)
                )
            updated = exposures.groupBy(*MARKET_PLAYER_KEYS).agg(*update_exprs)
            strengths = (
                stored(updated, replacing=[strengths]) if remaining else keep(updated)
            )
        return strengths


def fit_team_ratings(plays: DataFrame, penalty: float = RATING_PENALTY) -> DataFrame:
    """Estimate each team's ``offence`` and ``defence`` per season, in yards per game above the mean.

    Fits a ridge regression of a team's yards in a game on its own offence and its opponent's
    defence, so a positive defence rating means more yards allowed.
    """
    matchups = stored(_aggregate_matchups(plays))
    season_means = matchups.groupBy("season").agg(
        F.expr("sum(gained) / sum(games) AS season_mean")
    )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in ("games", "gained", "allowed")
    ]
    teams = matchups.groupBy("season", "team").agg(*sum_exprs)
    teams = materialize(lookup_join(teams, season_means, ["season"]))

    def build_rating_key(team_col: str, attacking_expr: str) -> str:
        return f"struct(season, {team_col} AS team, {attacking_expr} AS attacking)"

    both_sides = F.expr("explode(array(true, false))")
    team_key = build_rating_key("team", "attacking")
    opponent_key = build_rating_key("opponent", "NOT attacking")
    sides = teams.withColumn("attacking", both_sides)
    diagonal = sides.selectExpr(
        f"{team_key} equation", f"{team_key} unknown", f"games + {penalty}D weight"
    )
    off_diagonal = matchups.withColumn("attacking", both_sides).selectExpr(
        team_key, opponent_key, "games"
    )
    targets = sides.selectExpr(
        f"{team_key} AS unknown",
        "if(attacking, gained, allowed) - games * season_mean AS target",
    )
    # The matrix is diagonally dominant by a margin of the penalty, which bounds the error.
    solution = solve_conjugate_gradient(
        diagonal.union(off_diagonal), targets, RATING_TOLERANCE * penalty
    )
    ratings = solution.groupBy("unknown.season", "unknown.team").agg(
        F.expr("max(value) FILTER (WHERE unknown.attacking) AS offence"),
        F.expr("max(value) FILTER (WHERE NOT unknown.attacking) AS defence"),
    )
    return teams.join(ratings, ["season", "team"]).drop("gained", "allowed")


def _pack_lists(lists: pa.Table) -> pa.Table:
    _, draft_indices, sizes = np.unique(
        lists["draft_id"], return_inverse=True, return_counts=True
    )
    order = np.lexsort([lists["pick"].to_numpy(), draft_indices, sizes[draft_indices]])
    encoded = lists["player"].combine_chunks().dictionary_encode()
    player_indices = encoded.indices.to_numpy()[order].astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return pa.table(
        {
            **{key: lists[key][:1].cast(pa.int64()) for key in BUCKET_KEYS},
            "players": pa.ListArray.from_arrays(
                [0, len(encoded.dictionary)], encoded.dictionary
            ),
            "sizes": [np.sort(sizes)],
            "places": [player_indices.tobytes()],
        }
    )


def _compute_packed_exposures(
    packed: DataFrame, strengths: DataFrame | None
) -> DataFrame:
    """Compute ``drafts`` and ``exposure`` per player and bucket. Strengths default to 1 if None."""

    def compute_batch_exposures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sums = map(
                _compute_bucket_exposures,
                batch["places"],
                batch["sizes"],
                batch["strengths"],
            )
            draft_counts, exposure = map(np.concatenate, zip(*sums))
            yield pa.record_batch(
                {
                    "market_id": batch["market_id"].take(
                        batch["players"].value_parent_indices()
                    ),
                    "player": batch["players"].flatten(),
                    "drafts": draft_counts,
                    "exposure": exposure,
                }
            )

    if strengths is None:
        with_strengths = packed.withColumn(
            "strengths", F.expr("array_repeat(1D, size(players))")
        )
    else:
        ordered_strengths = F.expr(
            "sort_array(collect_list(struct(index, strength))).strength AS strengths"
        )
        players = packed.selectExpr(
            *BUCKET_KEYS, "posexplode(players) AS (index, player)"
        )
        bucket_strengths = (
            players.join(strengths, MARKET_PLAYER_KEYS)
            .groupBy(*BUCKET_KEYS)
            .agg(ordered_strengths)
        )
        with_strengths = packed.join(bucket_strengths, BUCKET_KEYS)
    return with_strengths.mapInArrow(compute_batch_exposures, _EXPOSURE_SCHEMA)


def _compute_bucket_exposures(
    places: pa.BinaryScalar, sizes: pa.ListScalar, strengths: pa.ListScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Return the draft count and total exposure of each player in one bucket."""
    strength = strengths.values.to_numpy()
    player_indices = np.frombuffer(
        places.as_buffer(), np.min_scalar_type(len(strength))
    )
    lengths, counts = np.unique(sizes.values.to_numpy(), return_counts=True)
    exposures = []
    for length, pick_strengths in zip(
        lengths, np.split(strength[player_indices], np.cumsum(lengths * counts))
    ):
        remaining_strength = pick_strengths.reshape(-1, length)[:, ::-1].cumsum(axis=1)[
            :, ::-1
        ]
        exposures.append((1 / remaining_strength).cumsum(axis=1).ravel())
    return np.bincount(player_indices), np.bincount(
        player_indices, np.concatenate(exposures)
    )


def _compute_sliced_exposures(
    lists: DataFrame, drafts: SkewAwareGroups, strengths: DataFrame | None
) -> DataFrame:
    """Like :func:`_compute_packed_exposures`, but for drafts of any size, with one row per pick."""
    if strengths is None:
        with_strengths = lists.withColumn("strength", F.lit(1.0))
    else:
        with_strengths = lists.join(
            strengths.drop("drafts"), MARKET_PLAYER_KEYS, "left"
        )
    remaining_strength = drafts.running(
        with_strengths, ["-pick"], pool=("sum", "strength")
    )
    exposures = drafts.running(
        remaining_strength, ["pick"], exposure=("sum", "1 / pool")
    )
    return exposures.selectExpr(*MARKET_PLAYER_KEYS, "1L AS drafts", "exposure")


def _aggregate_matchups(plays: DataFrame) -> DataFrame:
    """Aggregate games, yards gained and yards allowed per season, team and opponent.

    Only games with exactly two teams are included.
    """
    scrimmage = plays.filter("play_type IN ('pass', 'run')").dropna(
        subset=["posteam", "game_id"]
    )
    return (
        scrimmage.groupBy("season", "game_id", "posteam")
        .agg(sum_nulls_as_zero("yards_gained").alias("yards"))
        .groupBy("season", "game_id")
        .agg(
            F.expr("count(*) AS teams"),
            F.expr("min(struct(posteam, yards)) AS a"),
            F.expr("max(struct(posteam, yards)) AS b"),
        )
        .filter("teams = 2")
        .selectExpr("season", "stack(2, a, b, b, a) AS (own, other)")
        .groupBy(
            "season", F.expr("own.posteam AS team"), F.expr("other.posteam AS opponent")
        )
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(own.yards) AS gained"),
            F.expr("sum(other.yards) AS allowed"),
        )
    )
