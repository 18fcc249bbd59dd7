SELECT
    date_trunc('day', filed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day_start,
    year,
    count(*) AS line_count,
    count(DISTINCT filing_id) AS filing_count,
    count(DISTINCT filing_id) FILTER (received_at > filed_at + INTERVAL 168 HOUR) AS delayed_filings,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM late_filings)
GROUP BY day_start, year
