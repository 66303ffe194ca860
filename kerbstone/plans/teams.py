"""Queries over teams, their members and their sponsors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone import teams
from kerbstone.sources.exports import set_aside
from kerbstone.sources.inputs import read_table
from kerbstone.sources.scratch import create_scratch_folder


def _read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def team_tables_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the three tables into a snapshot and reconcile its row counts and team ids."""
    sources = {name: read_table(spark, data_dir, name) for name in teams.TABLES}
    return teams.reconcile(
        teams.import_snapshot(sources, create_scratch_folder(spark, "teams"))
    )


def members_with_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join members to their teams."""
    return teams.members_with_team(*_read(spark, data_dir, "team_members", "teams"))


def member_page(
    spark: SparkSession, data_dir: str, page_index: int = 2, page_size: int = 10
) -> DataFrame:
    """Return one page of the members who have a team, with the total count."""
    return teams.member_page(
        *_read(spark, data_dir, "team_members", "teams"), page_index, page_size
    )


def member_page_after(
    spark: SparkSession, data_dir: str, after_id: int = 100, page_size: int = 10
) -> DataFrame:
    """Return the page of members with a team after `after_id`, using keyset pagination."""
    return teams.member_page_after(
        *_read(spark, data_dir, "team_members", "teams"), after_id, page_size
    )


def teams_with_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty team with its members as a nested array."""
    return teams.teams_with_members(*_read(spark, data_dir, "teams", "team_members"))


def team_member_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 10
) -> DataFrame:
    """Split each team's members into numbered batches to bound the fetch size for large teams."""
    return teams.batch_members(
        *_read(spark, data_dir, "teams", "team_members"), batch_size
    )


def teams_members_and_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every team with its members and sponsors."""
    return teams.teams_with_members_and_sponsors(*_read(spark, data_dir, *teams.TABLES))


def teams_filtered_members(
    spark: SparkSession, data_dir: str, min_age: int = 60
) -> DataFrame:
    """Return the teams with members aged `min_age` or older, nesting only those members."""
    tables = _read(spark, data_dir, "teams", "team_members")
    return teams.teams_with_members_where(*tables, F.col("age") >= min_age)


def team_page(
    spark: SparkSession,
    data_dir: str,
    page_index: int = 0,
    page_size: int = 10,
    batch_size: int = 25,
) -> DataFrame:
    """Return one page of teams with batched members and sponsors, and the total team count."""
    return teams.team_page(
        *_read(spark, data_dir, *teams.TABLES), page_index, page_size, batch_size
    )


def team_page_after(
    spark: SparkSession,
    data_dir: str,
    after_id: int = 10,
    page_size: int = 10,
    batch_size: int = 25,
) -> DataFrame:
    """Return the page of teams after `after_id`, with batched members and sponsors."""
    return teams.team_page_after(
        *_read(spark, data_dir, *teams.TABLES), after_id, page_size, batch_size
    )


def team_pages(spark: SparkSession, data_dir: str, page_size: int = 10) -> DataFrame:
    """Paginate all teams, listing each page's members and sponsors."""
    return teams.paginate_teams(*_read(spark, data_dir, *teams.TABLES), page_size)


def team_lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each team name to its team and member ids, which are null for ambiguous names."""
    return teams.lookup_by_name(*_read(spark, data_dir, "teams", "team_members"))


def team_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member counts, sum of ages and oldest member of each team."""
    return teams.summarize_ages(*_read(spark, data_dir, "teams", "team_members"))


def pair_sum(spark: SparkSession, data_dir: str, target_sum: int = 90) -> DataFrame:
    """Return each team's first member pair whose ages sum to `target_sum`, and the pair count."""
    return teams.count_age_pairs(
        read_table(spark, data_dir, "team_members"), target_sum
    )


def account_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's violations, writing valid and invalid accounts separately."""
    validated_df = teams.validate_accounts(read_table(spark, data_dir, "team_members"))
    valid_df, invalid_df = set_aside(
        validated_df, f"{create_scratch_folder(spark, 'teams')}/accounts", "NOT valid"
    )
    return valid_df.union(invalid_df).select("member_id", "violations", "valid")
