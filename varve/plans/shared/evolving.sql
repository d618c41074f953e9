-- The sightings of a source that sends awards from batch 3 on and badges from batch 6 on.
arrived AS (
    SELECT * REPLACE (CASE WHEN batch_no >= 3 THEN awards END AS awards, CASE WHEN batch_no >= 6 THEN badges END AS badges)
    FROM evolving_extracts
)
