count(*) FILTER (ok) AS n_loaded, count(*) FILTER (ok IS NOT TRUE) AS n_refused
