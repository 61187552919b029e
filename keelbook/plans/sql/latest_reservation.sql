SELECT start_date, end_date, country, cni FROM ({{list_reservations}}) WHERE row_no = 1
