-- uses: sightings, checked
SELECT time_bucket(INTERVAL 1 HOUR, extracted_time, 'UTC') AS window_start, count(*) AS row_count,
    count(*) FILTER (failing) AS failing_rows, failing_rows / row_count AS failing_share,
    row_count >= 20 AND 10 * failing_rows > row_count AS alert
FROM checked WHERE extracted_time IS NOT NULL GROUP BY 1
