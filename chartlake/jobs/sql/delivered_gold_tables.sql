-- Gold built at once from everything that arrived before the time in `delivery`.
WITH raw_statistics AS (FROM raw_statistics WHERE arrived_at < (FROM delivery)),
raw_responses AS (FROM raw_responses WHERE arrived_at < (FROM delivery)),
category_files AS (FROM category_files WHERE arrived_at < (FROM delivery))
SELECT * FROM {{gated_gold_tables}}
