SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS object
FROM (SELECT DISTINCT * FROM posted_records)
