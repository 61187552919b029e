SELECT sailor
FROM ({{_crew}}) ANTI JOIN ({{_trips}}) USING (start_date, end_date, country, cni)
GROUP BY sailor
QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
