SELECT target, count(*) AS checks_run, count(*) FILTER (failures > 0) AS checks_failed,
    sum(failures)::BIGINT AS failures, checks_failed = 0 AS passed
FROM all_checks
GROUP BY target
