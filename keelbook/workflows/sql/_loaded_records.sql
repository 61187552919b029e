countries AS (SELECT * EXCLUDE ok FROM country WHERE ok),
locations AS (SELECT * EXCLUDE ok FROM port WHERE ok),
sailors AS (SELECT * EXCLUDE ok FROM person WHERE ok),
boats AS (SELECT * EXCLUDE ok FROM boat WHERE ok),
certificates AS (SELECT * EXCLUDE ok FROM certificate WHERE ok),
reservations AS (SELECT * EXCLUDE ok FROM reservation WHERE ok),
crew AS (SELECT * EXCLUDE ok RENAME (country AS boat_country) FROM member WHERE ok),
trips AS (
    SELECT * EXCLUDE ok RENAME (
        start_date AS reservation_start_date, end_date AS reservation_end_date,
        country AS boat_country
    )
    FROM trip WHERE ok
)
