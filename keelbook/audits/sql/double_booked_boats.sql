WITH held AS (SELECT DISTINCT * FROM reservations WHERE start_date <= end_date)
SELECT country, cni, a.start_date AS first_start, a.end_date AS first_end,
       b.start_date AS second_start, b.end_date AS second_end,
       (least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date))::INT AS overlap_days
FROM held a JOIN held b USING (country, cni)
WHERE (a.start_date, a.end_date) < (b.start_date, b.end_date)
  AND a.start_date < b.end_date AND b.start_date < a.end_date
