placed AS (SELECT drop_id, fields, fields AS f FROM records WHERE record_no > 0)
