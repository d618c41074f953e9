WITH candidates AS (
    SELECT user_id, event_id, ts, event_type, value FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND coalesce(value BETWEEN 0 AND 200, true)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ts >= TIMESTAMP '2024-01-16' ORDER BY ts DESC, event_id DESC, event_type DESC, value DESC
    ) = 1
),
written AS (
    SELECT * FROM candidates WINDOW w AS (PARTITION BY user_id ORDER BY ts)
    QUALIFY row_number() OVER w = 1 OR event_type <> lag(event_type) OVER w
)
SELECT * FROM written QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC) = 1
