WITH spellings AS (
    SELECT field_name, spelling, count(*) AS doc_count,
           trim(lower(nfc_normalize(spelling)), ' ' || chr(9) || chr(10) || chr(13)) AS folded
    FROM run_logs UNPIVOT (spelling FOR field_name IN (run_title, run_file))
    GROUP BY field_name, spelling)
SELECT field_name, spelling,
       first(spelling) OVER (PARTITION BY field_name, folded ORDER BY doc_count DESC, spelling)
           AS main_spelling,
       doc_count, (sum(doc_count) OVER variants)::BIGINT AS group_count
FROM spellings WINDOW variants AS (PARTITION BY field_name, folded)
QUALIFY count(*) OVER variants >= 2
