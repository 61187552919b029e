SELECT sailor FROM certificates GROUP BY sailor HAVING count(DISTINCT certificate_id) >= 2
