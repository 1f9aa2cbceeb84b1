"""Reference SQL for the catalog's zipped lists and its record schema, for checking the Spark jobs."""

from __future__ import annotations

ZIPPED_UNNEST_SQL = """
SELECT appid, CAST(pos AS INTEGER) AS position, d[pos] AS developer, gs[pos] AS genre
FROM (
  SELECT appid, d, gs, unnest(range(1, greatest(len(d), len(gs)) + 1)) AS pos
  FROM (SELECT g.appid,
               coalesce(g.app_details.data.developers, []::VARCHAR[]) AS d,
               coalesce(list_transform(g.app_details.data.genres, lambda x: x.description), []::VARCHAR[]) AS gs
        FROM game_docs g WHERE g.app_details.data IS NOT NULL) a) z
"""

DESCRIBE_REVIEW_SCHEMA_SQL = """
SELECT * FROM (VALUES
  ('appid', 'bigint'),
  ('review_data', 'struct<success:bigint,reviews:array<struct<recommendationid:string,review:string,language:string,voted_up:boolean,votes_up:bigint,timestamp_created:bigint,author:struct<steamid:string,playtime_forever:bigint,num_games_owned:bigint>>>>')
) AS t(col_name, data_type)
"""
