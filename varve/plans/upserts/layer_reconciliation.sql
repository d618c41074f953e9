-- uses: sightings, checked, batch_latest_passing, merged
SELECT batch_no, count(failing) AS received, count(*) FILTER (failing) AS quarantined,
    count(*) FILTER (NOT failing) - count(candidate) AS superseded,
    count(*) FILTER (write_no = 1) AS inserted, count(*) FILTER (write_no > 1) AS updated,
    count(candidate) - count(write_no) AS ignored, count(*) FILTER (stale) AS stale_updates
FROM (
    SELECT batch_no, failing FROM checked
    UNION ALL BY NAME SELECT batch_no, true AS candidate FROM candidates
    UNION ALL BY NAME
    SELECT batch_no, write_no, extracted_time < lag(extracted_time) OVER (PARTITION BY post_id ORDER BY write_no) AS stale FROM written
)
GROUP BY batch_no
