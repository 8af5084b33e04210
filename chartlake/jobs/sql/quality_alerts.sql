SELECT table_name, check_name, column_name, measured,
    count(*) FILTER (passed) OVER () AS checks_passed, count(*) OVER () AS checks_total
FROM {{quality_gate}}
QUALIFY NOT passed
