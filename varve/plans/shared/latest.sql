-- Each post's latest row over all batches.
latest AS (
    SELECT * FROM checked WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY extracted_time DESC NULLS LAST, line_id DESC) = 1
)
