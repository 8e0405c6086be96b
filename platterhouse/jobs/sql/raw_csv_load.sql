SELECT feed, column_name,
    count(*) - count(problem) AS loaded_rows,
    count(problem) AS rejected_lines,
    count(*) FILTER (problem IS NULL AND field IS NULL) AS null_values,
    count(DISTINCT field) FILTER (problem IS NULL) AS distinct_values
FROM (SELECT feed, problem, unnest(split(header, ',')) AS column_name, unnest(fields) AS field FROM csv_records)
GROUP BY ALL
