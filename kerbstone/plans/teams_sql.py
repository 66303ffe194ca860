"""DuckDB SQL for the team queries."""

from kerbstone.plans.vehicles_sql import trim_sql


def _nested_list_sql(table: str, key: str, condition: str = "true") -> str:
    return f"""coalesce((SELECT list({{'{key}': {key}, 'name': c.name}} ORDER BY {key})
                         FROM {table} c WHERE c.team_id = teams.team_id AND {condition}), [])"""


TEAM_TABLES_IMPORT = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(name) AS null_names,
       count(*) - count(team_id) AS without_team,
       count(team_id) FILTER (team_id NOT IN (SELECT team_id FROM teams)) AS unknown_team
FROM {table}""" for table in ("teams", "team_members", "team_sponsors"))

MEMBERS_WITH_TEAM = """
SELECT member_id, m.name AS member_name, m.team_id, t.name AS team_name,
       t.team_id IS NOT NULL AS has_team
FROM team_members m LEFT JOIN teams t ON m.team_id = t.team_id"""

MEMBER_PAGE = f"""
SELECT * EXCLUDE (has_team), row_number() OVER (ORDER BY member_id) AS item_number,
       count(*) OVER () AS total_members
FROM ({MEMBERS_WITH_TEAM}) WHERE has_team QUALIFY item_number BETWEEN 21 AND 30"""

MEMBER_PAGE_AFTER = f"""
SELECT * EXCLUDE (has_team), count(*) OVER () > 10 AS has_more
FROM ({MEMBERS_WITH_TEAM}) WHERE has_team AND member_id > 100 ORDER BY member_id LIMIT 10"""

TEAMS_MEMBERS_AND_SPONSORS = f"""
SELECT team_id, name AS team_name, {_nested_list_sql("team_members", "member_id")} AS members,
       {_nested_list_sql("team_sponsors", "sponsor_id")} AS sponsors
FROM teams"""

TEAMS_WITH_MEMBERS = f"""
SELECT team_id, team_name, members FROM ({TEAMS_MEMBERS_AND_SPONSORS}) WHERE len(members) > 0"""

TEAM_MEMBER_BATCHES = f"""
SELECT team_id, team_name, batch_index,
       members[batch_index * 10 + 1:batch_index * 10 + 10] AS members
FROM (SELECT *, unnest(range((len(members) + 9) // 10)) AS batch_index
      FROM ({TEAMS_WITH_MEMBERS}))"""

TEAMS_FILTERED_MEMBERS = f"""
SELECT * FROM (
  SELECT team_id, name AS team_name, {_nested_list_sql("team_members", "member_id", "age >= 60")} AS members,
         (SELECT count(*) FROM team_members WHERE team_id = teams.team_id) AS all_members
  FROM teams)
WHERE len(members) > 0"""

TEAM_PAGE = f"""
SELECT team_id, team_name, item_number, total_teams, batch_index,
       members[batch_index * 25 + 1:batch_index * 25 + 25] AS members,
       sponsors[batch_index * 25 + 1:batch_index * 25 + 25] AS sponsors
FROM (SELECT *, unnest(range((greatest(len(members), len(sponsors), 1) + 24) // 25)) AS batch_index
      FROM (SELECT *, row_number() OVER (ORDER BY team_id) AS item_number,
                   count(*) OVER () AS total_teams
            FROM ({TEAMS_MEMBERS_AND_SPONSORS}) QUALIFY item_number <= 10))"""

TEAM_PAGE_AFTER = f"""
SELECT team_id, team_name, has_more, batch_index,
       members[batch_index * 25 + 1:batch_index * 25 + 25] AS members,
       sponsors[batch_index * 25 + 1:batch_index * 25 + 25] AS sponsors
FROM (SELECT *, unnest(range((greatest(len(members), len(sponsors), 1) + 24) // 25)) AS batch_index
      FROM (SELECT *, count(*) OVER () > 10 AS has_more
            FROM ({TEAMS_MEMBERS_AND_SPONSORS}) WHERE team_id > 10 ORDER BY team_id LIMIT 10))"""

TEAM_PAGES = """
SELECT page_index, team_ids,
       coalesce((SELECT list(member_id ORDER BY member_id) FROM team_members
                 WHERE list_contains(team_ids, team_id)), []) AS member_ids,
       coalesce((SELECT list(sponsor_id ORDER BY sponsor_id) FROM team_sponsors
                 WHERE list_contains(team_ids, team_id)), []) AS sponsor_ids,
       (SELECT count(*) FROM teams) AS total_teams, count(*) OVER () AS total_pages
FROM (SELECT page_index, list(team_id ORDER BY team_id) AS team_ids
      FROM (SELECT team_id, (row_number() OVER (ORDER BY team_id) - 1) // 10 AS page_index
            FROM teams)
      GROUP BY page_index)"""

TEAM_LOOKUP_BY_NAME = f"""
SELECT team_name, count(*) AS matches, if(count(*) = 1, first(team_id), NULL) AS team_id,
       if(count(*) = 1, first([m.member_id FOR m IN members]), NULL) AS member_ids
FROM ({TEAMS_MEMBERS_AND_SPONSORS}) WHERE team_name IS NOT NULL GROUP BY team_name"""

TEAM_AGE_SUMMARY = """
SELECT team_id, count(member_id) AS member_count, count(age) AS aged_count,
       coalesce(sum(age), 0)::BIGINT AS age_sum, coalesce(max(age), 0) AS max_age,
       first(member_id ORDER BY age DESC, member_id) FILTER (age IS NOT NULL) AS oldest_member_id
FROM teams LEFT JOIN team_members USING (team_id) GROUP BY team_id"""

PAIR_SUM = """
SELECT team_id, first(a.member_id ORDER BY b.member_id, a.member_id DESC) AS first_member_id,
       min(b.member_id) AS second_member_id, count(*) AS pair_count
FROM team_members a JOIN team_members b USING (team_id)
WHERE a.member_id < b.member_id AND a.age::BIGINT = 90 - b.age::BIGINT GROUP BY team_id"""

ACCOUNT_VALIDATION = f"""
SELECT member_id,
       list_concat(if(coalesce({trim_sql("name")}, '') = '', ['name_blank'], []),
                   if(age >= 1, [], ['age_below_1'])) AS violations,
       len(violations) = 0 AS valid
FROM team_members"""
