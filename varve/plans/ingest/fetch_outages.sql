-- uses: fetches
WITH numbered AS (
    SELECT community, fetch_id, fetched_at, outcome,
        count(*) FILTER (outcome = 'ok') OVER (PARTITION BY community ORDER BY fetched_at, fetch_id) AS usable_so_far
    FROM fetches
),
usable AS (SELECT * FROM numbered WHERE outcome = 'ok'),
runs AS (
    SELECT community, usable_so_far, first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id,
        min(fetched_at) AS started_at, count(*) AS failed_fetches,
        string_agg(DISTINCT outcome, ',' ORDER BY outcome) AS outcomes
    FROM numbered WHERE outcome <> 'ok' GROUP BY community, usable_so_far
)
SELECT runs.community, first_fetch_id, started_at, later.fetched_at AS recovered_at, failed_fetches, outcomes,
    (epoch_us(later.fetched_at) - epoch_us(earlier.fetched_at)) // 1000000 AS blind_seconds
FROM runs
LEFT JOIN usable earlier ON earlier.community = runs.community AND earlier.usable_so_far = runs.usable_so_far
LEFT JOIN usable later ON later.community = runs.community AND later.usable_so_far = runs.usable_so_far + 1
