WITH matches AS (
    SELECT log_id, rule_id, rules.priority, large_category, medium_category,
           count(*) OVER (PARTITION BY rule_id) AS total,
           row_number() OVER (PARTITION BY log_id ORDER BY rules.priority NULLS LAST, rule_id) AS place
    FROM {{percolate}} JOIN match_rules rules USING (rule_id))
SELECT ahead.rule_id AS ahead_rule_id, behind.rule_id AS behind_rule_id, count(*) AS shared_count,
       count(*) / max(behind.total) AS behind_share,
       ahead.priority IS NOT DISTINCT FROM behind.priority AS same_priority
FROM matches ahead JOIN matches behind USING (log_id)
WHERE ahead.place < behind.place AND (ahead.large_category IS DISTINCT FROM behind.large_category
    OR ahead.medium_category IS DISTINCT FROM behind.medium_category)
GROUP BY ALL
