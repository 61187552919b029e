WITH ends AS (
    SELECT *, unnest([from_latitude, to_latitude]) AS latitude,
           unnest([from_longitude, to_longitude]) AS longitude
    FROM ({{_trips}})
), calls AS (
    SELECT DISTINCT trip_id, country_name, boat_length, (
        SELECT max(entry.max_length)
        FROM (SELECT *, unnest(valid_for) AS entry FROM certificates)
        WHERE sailor = skipper AND entry.country_name = locations.country_name
          AND takeoff BETWEEN issue_date::DATE AND expiry_date::DATE
    ) AS allowed_length
    FROM ends JOIN boats USING (country, cni) JOIN locations USING (latitude, longitude)
    WHERE boat_length IS NOT NULL AND country_name IS NOT NULL
)
SELECT * FROM calls WHERE allowed_length IS NULL OR allowed_length < boat_length
