"""Jobs that audit record linkage between providers, including unmatched and ambiguous players."""

from pyspark.sql import DataFrame, SparkSession

from rinkcast.operators import link_audit, linking, name_keys
from rinkcast.operators.near_misses import find_near_misses
from rinkcast.operators.pivot import pivot_totals, slim_stats
from rinkcast.operators.seasons import score_seasons
from rinkcast.plans.archive import Archive
from rinkcast.schemas import BOX_CATEGORIES
from rinkcast.session import materialize
from rinkcast.settings import DEFAULTS, Settings
from rinkcast.sources.tables import read_table


def link_providers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the providers' rows on season, name, games, shots on goal and hits."""
    stats_columns = ["player_id", "season", "player_name", "games_played", "stats_team"]
    box_columns = ["box_team", "file_name", "line_no", "sog", "hits", *BOX_CATEGORIES]
    archive = Archive.read(spark, data_dir, settings)
    matches = linking.join_on_fingerprint(archive.pivoted.accepted, archive.box)
    return matches.select(*stats_columns, *box_columns)


def unlinked_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unmatched rows from either provider with the first join key that fails to match.

    The reported key is one of name, games, shots or hits.
    """
    archive = Archive.read(spark, data_dir, settings)
    fingerprints = linking.union_fingerprints(archive.pivoted.accepted, archive.box)
    return linking.explain_unlinked(fingerprints).select(
        "side", "season", "player_name", "player_id", "file_name", "line_no", "reason"
    )


def link_near_misses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match unlinked rows within a name edit distance of 3 or a count difference of 2."""
    archive = Archive.read(spark, data_dir, settings)
    return find_near_misses(
        linking.find_unlinked_rows(
            linking.union_fingerprints(archive.pivoted.accepted, archive.box)
        )
    )


def link_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the players matched per season by the fingerprint join, the name-team join and both."""
    archive = Archive.read(spark, data_dir, settings)
    projected_stats = materialize(slim_stats(archive.stats, settings))
    scored_by_id = score_seasons(
        pivot_totals(projected_stats, settings).accepted, archive.box, settings
    )
    counts_by_name = name_keys.count_scored_pairs(
        projected_stats, archive.box, settings.weights
    )
    return link_audit.compute_link_coverage(
        projected_stats, archive.box, scored_by_id.accepted, counts_by_name
    )


def provider_discrepancies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report linked rows' differences in goals, assists, penalty minutes and blocks, in points."""
    archive = Archive.read(spark, data_dir, settings)
    return link_audit.find_discrepancies(
        archive.pivoted.accepted, archive.box, settings.weights
    )


def team_code_mismatches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find team codes that differ between linked rows. A share near 1 suggests a missing alias."""
    archive = Archive.read(spark, data_dir, settings)
    return link_audit.find_team_mismatches(
        archive.pivoted.accepted, archive.box, settings.team_aliases
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player IDs that share name-team keys across all seasons."""
    return name_keys.cluster_identities(read_table(spark, data_dir, "situation_stats"))


def duplicate_name_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find name-team keys duplicated within a season, which fan out name-keyed histories."""
    archive = Archive.read(spark, data_dir, settings)
    pair_counts = name_keys.count_scored_pairs(
        slim_stats(archive.stats), archive.box, settings.weights
    )
    return name_keys.find_duplicate_keys(pair_counts)
