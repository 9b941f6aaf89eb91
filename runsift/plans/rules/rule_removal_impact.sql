WITH matches AS (
    SELECT log_id, rule_id, large_category, medium_category,
           row_number() OVER (PARTITION BY log_id ORDER BY rules.priority NULLS LAST, rule_id) place
    FROM {{percolate}} JOIN match_rules rules USING (rule_id)),
heirs AS (
    FROM (FROM matches WHERE place = 2 UNION ALL BY NAME FROM run_logs)
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY place NULLS LAST) = 1)
SELECT winners.rule_id, count(*) AS win_count,
       count(*) FILTER (winners.large_category IS DISTINCT FROM heirs.large_category
           OR winners.medium_category IS DISTINCT FROM heirs.medium_category) AS changed_count,
       count(*) FILTER (heirs.rule_id IS NULL) AS orphaned_count
FROM matches winners JOIN heirs USING (log_id) WHERE winners.place = 1 GROUP BY ALL
