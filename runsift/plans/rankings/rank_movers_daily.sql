WITH places AS (
    SELECT (stored_time AT TIME ZONE 'UTC')::DATE AS stored_date, run_file, count(*) AS runs,
           row_number() OVER (PARTITION BY stored_date ORDER BY count(*) DESC, run_file) AS place
    FROM run_logs WHERE stored_time IS NOT NULL AND run_file IS NOT NULL
    GROUP BY stored_date, run_file)
SELECT stored_date, run_file, today.place AS day_rank, eve.place AS previous_rank,
       coalesce(today.runs, 0) AS doc_count, coalesce(eve.runs, 0) AS previous_count,
       CASE WHEN coalesce(eve.place, 11) > 10 THEN 'entered'
            WHEN coalesce(today.place, 11) > 10 THEN 'left'
            WHEN today.place < eve.place THEN 'up'
            WHEN today.place > eve.place THEN 'down' ELSE 'same' END AS movement
FROM places today
FULL JOIN (SELECT * REPLACE (stored_date + 1 AS stored_date) FROM places) eve
    USING (stored_date, run_file)
WHERE least(today.place, eve.place) <= 10 AND stored_date IN (SELECT stored_date FROM places)
