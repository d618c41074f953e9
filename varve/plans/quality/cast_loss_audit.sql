-- uses: sightings, checked
SELECT batch_no, column_name, count(value) AS non_null, count(value) FILTER (untyped) AS lost,
    count(value) FILTER (untyped AND NOT refused) AS lost_after_gate,
    count(value) FILTER (refused AND NOT untyped) AS refused_but_typable
FROM (
    SELECT batch_no, 'is_video' AS column_name, is_video AS value, typed_video IS NULL AS untyped, bad_video AS refused FROM checked
    UNION ALL SELECT batch_no, 'is_self', is_self, typed_self IS NULL, bad_self FROM checked
    UNION ALL SELECT batch_no, 'created_utc', created_utc, typed_created IS NULL, bad_time FROM checked
)
GROUP BY ALL
