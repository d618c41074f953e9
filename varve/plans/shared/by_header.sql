placed AS (
    SELECT drop_id, r.fields, h.fields AS header, known,
        list_transform(known, lambda n: r.fields[list_position(h.fields, n)]) AS f
    FROM records r JOIN records h USING (drop_id), post_columns
    WHERE r.record_no > 0 AND h.record_no = 0
)
