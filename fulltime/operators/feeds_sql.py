"""Reference statements (DuckDB dialect) for the fetch bookkeeping jobs."""

FETCH_STATUS_BY_URL_SQL = """SELECT url, count(*) AS fetches,
       count(*) FILTER (WHERE http_status = 200) AS ok_fetches,
       max(fetched_at) AS last_fetched_at,
       arg_max(http_status, (fetched_at, file_id)) AS last_status,
       arg_max(http_status, (fetched_at, file_id)) <> 200 AS needs_retry
FROM feed_sources GROUP BY url"""

FAILED_FETCHES_SQL = """SELECT file_id, url, http_status,
       'Failed to download CSV. HTTP ' || CAST(http_status AS VARCHAR) || ' for URL: ' || url AS message
FROM feed_sources WHERE http_status <> 200"""
