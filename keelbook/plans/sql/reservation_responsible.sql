SELECT DISTINCT start_date, end_date, country, cni, responsible, firstname, surname
FROM reservations JOIN sailors ON email = responsible
