"""postsift: saved-search matching and incremental ingestion of social-media posts on Spark.

The library runs saved searches (mentions, keywords, language and repost
filters combined with AND, OR and NOT) over a table of posts, or reads archived
search responses, flattens the nested results into post and author tables
stamped with a run time, and appends only what is new, in batch or with
Structured Streaming. It also ships the reporting, data-quality, graph and
model jobs a team builds on top of those tables.

Layout:

* ``sources``   -- table readers, the response-archive parser, and the sinks.
* ``functions`` -- column expressions: tokens and terms of a post, id checks,
  UTC time helpers, tweet-row projection.
* ``operators`` -- DataFrame -> DataFrame building blocks: rule parsing,
  matching, ranking and paging, flattening, graph iterations, models.
* ``plans``     -- runnable jobs over a folder of tables, one per report or run.
* ``streaming`` -- Structured Streaming jobs with checkpoints and idempotent sinks.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
