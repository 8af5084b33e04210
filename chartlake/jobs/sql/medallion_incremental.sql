(WITH delivery AS (SELECT TIMESTAMPTZ '2024-04-20 00:00:00+00')
    SELECT 1 AS run_no, * FROM {{delivered_gold_tables}})
UNION ALL (WITH delivery AS (SELECT TIMESTAMPTZ '2024-04-29 00:00:00+00')
    SELECT 2, * FROM {{delivered_gold_tables}})
UNION ALL (WITH delivery AS (SELECT TIMESTAMPTZ 'infinity')
    SELECT 3, * FROM {{delivered_gold_tables}})
