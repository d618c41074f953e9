-- uses: sightings, checked
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INTEGER AS rank, value,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share, min(line_id) AS example_line_id
FROM (
    SELECT 'is_video' AS column_name, is_video AS value, line_id FROM checked WHERE bad_video
    UNION ALL SELECT 'is_self', is_self, line_id FROM checked WHERE bad_self
    UNION ALL SELECT 'created_utc', created_utc, line_id FROM checked WHERE bad_time
)
GROUP BY column_name, value QUALIFY rank <= 20
