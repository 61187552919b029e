SELECT DISTINCT * RENAME (boat_country AS country) FROM crew
