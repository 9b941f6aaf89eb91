-- Which of valid_leaves hold for which logs of log_set.
WITH log_values AS (
    SELECT log_id, unnest([
        {'field_name': 'run_title', 'text': run_title, 'number': NULL::BIGINT},
        ('run_file', run_file, NULL), ('large_category', large_category, NULL),
        ('medium_category', medium_category, NULL), ('run_sec', NULL, run_sec),
        ('_datetime', NULL, epoch_us(_datetime)), ('stored_time', NULL, epoch_us(stored_time)),
        ('@timestamp', NULL, epoch_us(at_timestamp))], recursive := true)
    FROM log_set)
SELECT log_id, rule_key, clause_kind, leaf_no FROM log_set, valid_leaves
WHERE leaf_kind = 'match_all'
UNION ALL
SELECT log_id, rule_key, clause_kind, leaf_no
FROM log_values JOIN (SELECT *, unnest(terms) AS term FROM valid_leaves) USING (field_name)
WHERE coalesce(number::VARCHAR, text) = coalesce(term.number::VARCHAR, term.text)
UNION ALL
SELECT log_id, rule_key, clause_kind, leaf_no FROM log_values JOIN valid_leaves USING (field_name)
WHERE leaf_kind = 'range' AND (
    text BETWEEN coalesce(low.text, text) AND coalesce(high.text, text)
    OR number BETWEEN coalesce(low.number, number) AND coalesce(high.number, number))
