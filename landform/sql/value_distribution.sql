-- task status values as a share of all task rows, ranked by count then value
SELECT value, rows, round(100.0 * rows / total, 2) AS pct,
       CAST(row_number() OVER (ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM (SELECT status AS value, count(*) AS rows, (SELECT count(*) FROM task_export) AS total
      FROM task_export WHERE status IS NOT NULL GROUP BY status)
