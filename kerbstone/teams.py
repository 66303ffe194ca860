"""Team, member and sponsor queries: nested collections, pagination, aggregates and snapshot import.

Members can be heavily skewed towards one team. Joins from members to teams are therefore salted,
and joins in the other direction pre-aggregate the child rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.strings import is_blank
from kerbstone.operators.nesting import nest_children, collect_sorted_lists
from kerbstone.operators.ordering import number_rows, number_within, page
from kerbstone.operators.paging import is_after_cursor, get_page_after
from kerbstone.operators.skew import Lookup, salted_join
from kerbstone.operators.validation import with_violations
from kerbstone.session import run_concurrently
from kerbstone.sources.folders import read_or_empty, write_run
from kerbstone.sources.inputs import SCHEMAS

TABLES = ("teams", "team_members", "team_sponsors")
CHILD_TYPES = ("member", "sponsor")
MEMBER_STRUCT = "struct(member_id, name)"
MINIMUM_AGE = 1


def _select_team_names(teams: DataFrame) -> DataFrame:
    return teams.selectExpr("team_id", "name AS team_name")


def _collect_children(df: DataFrame, kind: str) -> DataFrame:
    """Collect the ids and names of each team's members or sponsors."""
    return collect_sorted_lists(
        df, "team_id", f"{kind}_id", f"struct({kind}_id, name)", f"{kind}s"
    )


def _collect_child_ids(df: DataFrame, kind: str, group_key: str) -> DataFrame:
    return collect_sorted_lists(
        df, group_key, f"{kind}_id", f"{kind}_id", f"{kind}_ids"
    )


def members_with_team(
    members: DataFrame, teams: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each member to their team; an `inner` join drops members without one."""
    team_names = _select_team_names(teams).selectExpr("*", "true AS found")
    return salted_join(
        members, team_names, ["team_id"], spread_by=["member_id"], how=how
    ).selectExpr(
        "member_id",
        "name AS member_name",
        "team_id",
        "team_name",
        "found IS TRUE AS has_team",
    )


def member_page(
    members: DataFrame, teams: DataFrame, page_index: int, page_size: int
) -> DataFrame:
    """Return one page of members who have a team, ordered by `member_id`, with the total count."""
    joined = members_with_team(members, teams, "inner").drop("has_team")
    page_df = page(joined, ["member_id"], page_index, page_size)
    return page_df.withColumnRenamed("total_items", "total_members")


def member_page_after(
    members: DataFrame, teams: DataFrame, after_id: int | None, page_size: int
) -> DataFrame:
    """Return the page of members with a team after `after_id`, or the first page if it is None."""
    cursor = None if after_id is None else [after_id]
    remaining = members.filter(is_after_cursor(["member_id"], cursor))
    joined = members_with_team(remaining, teams, "inner").drop("has_team")
    return get_page_after(joined, ["member_id"], cursor, page_size)


def teams_with_members(
    teams: DataFrame, members: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per team with its members nested; a `left` join keeps empty teams."""
    return nest_children(
        _select_team_names(teams), _collect_children(members, "member"), how
    )


def teams_with_members_and_sponsors(
    teams: DataFrame, members: DataFrame, sponsors: DataFrame
) -> DataFrame:
    """Return every team with its members and sponsors as nested arrays."""
    with_members = teams_with_members(teams, members, "left")
    return nest_children(with_members, _collect_children(sponsors, "sponsor"))


def batch_members(teams: DataFrame, members: DataFrame, batch_size: int) -> DataFrame:
    """Split members into numbered batches of up to `batch_size`, for teams too big for one row."""
    if batch_size < 1:
        raise ValueError("a batch must hold at least one member")
    assigned = members.select("team_id", "member_id", "name").filter(
        "team_id IS NOT NULL"
    )
    batches = (
        number_within(assigned, ["team_id"], ["member_id"], "place")
        .groupBy("team_id", F.expr(f"(place - 1) div {batch_size} AS batch_index"))
        .agg(F.expr(f"sort_array(collect_list({MEMBER_STRUCT})) AS members"))
    )
    joined = salted_join(
        batches, _select_team_names(teams), ["team_id"], spread_by=["batch_index"]
    )
    return joined.select("team_id", "team_name", "batch_index", "members")


def teams_with_members_where(
    teams: DataFrame, members: DataFrame, condition: Column
) -> DataFrame:
    """Return teams with members matching `condition`; nest the matches but count all members."""
    marked = members.withColumn("chosen", F.when(condition, F.expr(MEMBER_STRUCT)))
    member_lists = collect_sorted_lists(
        marked, "team_id", "member_id", "chosen", "members"
    )
    return _select_team_names(teams).join(
        member_lists.filter("size(members) > 0"), "team_id"
    )


def team_page(
    teams: DataFrame,
    members: DataFrame,
    sponsors: DataFrame,
    page_index: int,
    page_size: int,
    batch_size: int,
) -> DataFrame:
    """Return one page of teams with members and sponsors, shuffling only that page's child rows.

    Each row holds at most `batch_size` members and `batch_size` sponsors. Larger teams span
    multiple rows, numbered by `batch_index`.
    """
    page_df = page(_select_team_names(teams), ["team_id"], page_index, page_size)
    return _join_child_batches(
        page_df.withColumnRenamed("total_items", "total_teams"),
        members,
        sponsors,
        batch_size,
    )


def team_page_after(
    teams: DataFrame,
    members: DataFrame,
    sponsors: DataFrame,
    after_id: int | None,
    page_size: int,
    batch_size: int,
) -> DataFrame:
    """Like `team_page`, but with keyset pagination: return the teams after `after_id`, if given.

    The cursor filter is pushed down to all three scans and no total is computed, so later pages
    are cheaper.
    """
    cursor = None if after_id is None else [after_id]
    remaining = (
        df.filter(is_after_cursor(["team_id"], cursor)) for df in (members, sponsors)
    )
    return _join_child_batches(
        get_page_after(_select_team_names(teams), ["team_id"], cursor, page_size),
        *remaining,
        batch_size,
    )


def _join_child_batches(
    page_df: DataFrame, members: DataFrame, sponsors: DataFrame, batch_size: int
) -> DataFrame:
    if batch_size < 1:
        raise ValueError("a batch must hold at least one member")
    page_lookup = Lookup(page_df, ["team_id"])
    children = members.selectExpr(
        "team_id", "'member' AS kind", "member_id AS id", "name"
    ).union(sponsors.selectExpr("team_id", "'sponsor'", "sponsor_id", "name"))
    page_children = page_lookup.attach(children, ["id"]).select(*children.columns)
    exprs = {
        kind: f"if(kind = '{kind}', struct(id AS {kind}_id, name), NULL)"
        for kind in CHILD_TYPES
    }
    batches = (
        number_within(page_children, ["team_id", "kind"], ["id"], "place")
        .groupBy("team_id", F.expr(f"(place - 1) div {batch_size} AS batch_index"))
        .agg(
            *(
                F.expr(f"sort_array(collect_list({expr})) {kind}s")
                for kind, expr in exprs.items()
            )
        )
    )
    return page_lookup.rows.join(batches, "team_id", "left").selectExpr(
        *page_df.columns,
        "coalesce(batch_index, 0) AS batch_index",
        *(f"coalesce({kind}s, array()) AS {kind}s" for kind in CHILD_TYPES),
    )


def paginate_teams(
    teams: DataFrame, members: DataFrame, sponsors: DataFrame, page_size: int
) -> DataFrame:
    """Return one row per page of teams, with its member and sponsor ids and the overall totals.

    Teams are paginated before the child rows are joined, so those never affect page boundaries.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one team")
    paged = number_rows(
        teams.select("team_id"), ["team_id"], "place", 0, "total_teams"
    ).selectExpr("team_id", "total_teams", f"place div {page_size} AS page_index")
    pages = paged.groupBy("page_index", "total_teams").agg(
        F.expr("sort_array(collect_list(team_id)) AS team_ids")
    )
    for kind, children in zip(CHILD_TYPES, (members, sponsors), strict=True):
        page_children = salted_join(
            children, paged, ["team_id"], spread_by=[f"{kind}_id"]
        )
        pages = nest_children(
            pages, _collect_child_ids(page_children, kind, "page_index")
        )
    return pages.selectExpr(
        "* EXCEPT (total_teams)",
        "total_teams",
        f"(total_teams + {page_size - 1}) div {page_size} AS total_pages",
    )


def lookup_by_name(teams: DataFrame, members: DataFrame) -> DataFrame:
    """Return the team and member ids for each team name, or nulls if the name is not unique."""
    names = (
        teams.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("if(count(*) = 1, min(team_id), NULL) team_id"),
        )
    )
    unambiguous = names.filter("matches = 1").select("team_id")
    matched = salted_join(members, unambiguous, ["team_id"], spread_by=["member_id"])
    return nest_children(
        names, _collect_child_ids(matched, "member", "team_id")
    ).selectExpr(
        "name AS team_name",
        "matches",
        "team_id",
        "if(matches = 1, member_ids, NULL) AS member_ids",
    )


def summarize_ages(teams: DataFrame, members: DataFrame) -> DataFrame:
    """Return each team's counts, age statistics and oldest member; empty teams get zero metrics."""
    age_stats = members.groupBy("team_id").agg(
        F.expr("count(*) AS member_count"),
        F.expr("count(age) AS aged_count"),
        F.expr("sum(age) AS age_sum"),
        F.expr("max(age) AS max_age"),
        F.expr("""min_by(member_id, struct(-bigint(age), member_id))
               FILTER (WHERE age IS NOT NULL) AS oldest_member_id"""),
    )
    return (
        teams.select("team_id")
        .join(age_stats, "team_id", "left")
        .fillna(0, ["member_count", "aged_count", "age_sum", "max_age"])
    )


def count_age_pairs(members: DataFrame, target_sum: int) -> DataFrame:
    """Count each team's member pairs whose ages add up to `target_sum`, and find the first pair.

    The first pair has the lowest second `member_id`, matched with the closest preceding partner.
    Pairs are never materialized: each member joins one aggregate row for the complementary age.
    """
    member_ages = members.selectExpr(
        "team_id", "bigint(age) AS age", "member_id"
    ).dropna()
    join_keys = ["team_id", "age"]
    complements = member_ages.groupBy(
        "team_id", F.expr(f"{target_sum} - age AS age")
    ).agg(F.expr("count(*) AS partners"), F.expr("min(member_id) AS least_partner"))
    pair_filter = "FILTER (WHERE least_partner < member_id)"
    pair_stats = (
        salted_join(member_ages, complements, join_keys, spread_by=["member_id"])
        .groupBy("team_id")
        .agg(
            F.expr(f"min(member_id) {pair_filter} AS second_member_id"),
            F.expr(f"{target_sum} - min_by(age, member_id) {pair_filter} AS age"),
            F.expr(f"sum(partners - int(2 * age = {target_sum})) div 2 AS pair_count"),
        )
    )
    return (
        salted_join(member_ages, pair_stats, join_keys, spread_by=["member_id"])
        .filter("member_id < second_member_id")
        .groupBy("team_id", "second_member_id", "pair_count")
        .agg(F.expr("max(member_id) AS first_member_id"))
        .select("team_id", "first_member_id", "second_member_id", "pair_count")
    )


def validate_accounts(members: DataFrame) -> DataFrame:
    """Add `violations` and `valid`, requiring a non-blank name and the minimum age."""
    return with_violations(
        members,
        {
            "name_blank": is_blank("name"),
            f"age_below_{MINIMUM_AGE}": F.expr(f"coalesce(age, 0) < {MINIMUM_AGE}"),
        },
    )


def import_snapshot(
    sources: Mapping[str, DataFrame], path: str
) -> dict[str, DataFrame]:
    """Write a new snapshot of each source table in `TABLES` and return the stored snapshots."""
    spark = sources["teams"].sparkSession

    def copy_table(name: str) -> tuple[str, DataFrame]:
        snapshot_path = write_run(sources[name], f"{path}/{name}")
        return name, read_or_empty(spark, snapshot_path, SCHEMAS[name])

    return dict(
        run_concurrently(spark, *(partial(copy_table, name) for name in TABLES))
    )


def reconcile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, null names, null team ids and orphaned team references."""
    known_teams = tables["teams"].selectExpr("team_id", "true AS known")

    def summarize_table(name: str) -> DataFrame:
        if name == "teams":
            per_team = tables[name].selectExpr(
                "team_id",
                "1 AS found",
                "int(name IS NULL) AS nameless",
                "true AS known",
            )
        else:
            per_team = (
                tables[name]
                .groupBy("team_id")
                .agg(
                    F.expr("count(*) AS found"),
                    F.expr("count_if(name IS NULL) AS nameless"),
                )
                .join(known_teams, "team_id", "left")
            )
        return per_team.selectExpr(
            f"'{name}' AS table_name",
            "sum(found) AS row_count",
            "sum(nameless) AS null_names",
            "sum(found) FILTER (WHERE team_id IS NULL) AS without_team",
            "sum(found) FILTER (WHERE team_id IS NOT NULL AND known IS NULL) AS unknown_team",
        )

    return reduce(DataFrame.union, map(summarize_table, TABLES)).fillna(0)
