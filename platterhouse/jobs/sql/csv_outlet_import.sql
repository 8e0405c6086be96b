SELECT file_id, line_no, kept[1]::BIGINT AS id, kept[2]::BIGINT AS org_id, kept[3] AS name,
    kept[4]::DOUBLE AS latitude, kept[5]::DOUBLE AS longitude, kept[6] AS ts, problem
FROM (SELECT *, if(problem IS NULL, fields, NULL) AS kept FROM csv_records WHERE feed = 'outlet')
