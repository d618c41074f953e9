-- The fetches with their entries and outcome, and the entries one by one.
fetches AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN body END::JSON AS document,
        CASE WHEN json_type(document, '$.data.children') = 'ARRAY' THEN json_extract(document, '$.data.children[*]') END AS children,
        CASE WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
             WHEN http_status >= 400 THEN 'http_error'
             WHEN document IS NULL THEN 'bad_json'
             WHEN children IS NULL THEN 'no_listing'
             WHEN len(children) = 0 THEN 'empty'
             WHEN len(children) > len(list_filter(children, lambda c: json_type(c, '$.data.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
                 THEN 'undated_post'
             ELSE 'ok' END AS outcome
    FROM listing_fetches
),
entries AS (
    SELECT fetch_id, community, fetched_at, http_status, outcome,
        json_extract(unnest(children), '$.data') AS post, generate_subscripts(children, 1) AS place
    FROM fetches
)
