-- uses: sightings, checked
SELECT batch_no, batch_no <> 3 AS validated,
    count(*) FILTER (NOT failing OR batch_no = 3) AS appended,
    count(*) FILTER (failing AND batch_no <> 3) AS quarantined,
    count(*) FILTER (failing AND batch_no = 3) AS bad_admitted
FROM checked GROUP BY batch_no
