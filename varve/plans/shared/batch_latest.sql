-- Each post's latest row in each batch, unvalidated.
candidates AS (
    SELECT * FROM checked WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id, batch_no ORDER BY extracted_time DESC NULLS LAST, line_id DESC) = 1
)
