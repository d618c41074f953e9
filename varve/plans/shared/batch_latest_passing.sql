-- Each post's latest passing row in each batch.
candidates AS (
    SELECT * FROM checked WHERE NOT failing
    QUALIFY row_number() OVER (PARTITION BY post_id, batch_no ORDER BY extracted_time DESC NULLS LAST, line_id DESC) = 1
)
