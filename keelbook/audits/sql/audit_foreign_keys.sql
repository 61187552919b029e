WITH {{_keyed_records}},
links(table_name, rule, row_key, parent, value) AS (
    SELECT 'jurisdictions', 'country', row_key, 'countries', [country_name] FROM keyed_jurisdictions
    UNION SELECT 'locations', 'country', row_key, 'countries', [country_name] FROM keyed_locations
    UNION SELECT 'boats', 'country', row_key, 'countries', [country] FROM keyed_boats
    UNION SELECT 'boats', 'boat_class', row_key, 'classes', [boat_class] FROM keyed_boats
    UNION SELECT 'certificates', 'sailor', row_key, 'sailors', [sailor] FROM keyed_certificates
    UNION SELECT 'certificates', 'boat_class', row_key, 'classes', [boat_class]
          FROM keyed_certificates
    UNION SELECT 'certificates', 'valid_for', row_key, 'countries', [unnest(valid_for).country_name]
          FROM keyed_certificates
    UNION SELECT 'certificates', 'valid_in', row_key, 'waters', [unnest(valid_in)]
          FROM keyed_certificates
    UNION SELECT 'reservations', 'boat', row_key, 'boats', [country, cni] FROM keyed_reservations
    UNION SELECT 'reservations', 'responsible', row_key, 'sailors', [responsible]
          FROM keyed_reservations
    UNION SELECT 'crew', 'reservation', row_key, 'reservations',
                 [start_date::TEXT, end_date::TEXT, boat_country, cni]
          FROM keyed_crew
    UNION SELECT 'crew', 'sailor', row_key, 'sailors', [sailor] FROM keyed_crew
    UNION SELECT 'trips', 'reservation', row_key, 'reservations',
                 [reservation_start_date::TEXT, reservation_end_date::TEXT, boat_country, cni]
          FROM keyed_trips
    UNION SELECT 'trips', 'skipper', row_key, 'sailors', [skipper] FROM keyed_trips
    UNION SELECT 'trips', 'origin', row_key, 'locations',
        [from_latitude::TEXT, from_longitude::TEXT]
          FROM keyed_trips
    UNION SELECT 'trips', 'destination', row_key, 'locations',
        [to_latitude::TEXT, to_longitude::TEXT]
          FROM keyed_trips
    UNION SELECT 'trips', 'crosses', row_key, 'waters', [unnest(crosses)] FROM keyed_trips
), parents(parent, value) AS (
    SELECT 'countries', [country_name] FROM countries
    UNION SELECT 'classes', [class_name] FROM boat_classes
    UNION SELECT 'waters', [jurisdiction_code] FROM jurisdictions
    UNION SELECT 'locations', [latitude::TEXT, longitude::TEXT] FROM locations
    UNION SELECT 'sailors', [email] FROM sailors
    UNION SELECT 'boats', [country, cni] FROM boats
    UNION SELECT 'reservations', [start_date::TEXT, end_date::TEXT, country, cni] FROM reservations
)
SELECT DISTINCT table_name, rule, row_key
FROM links ANTI JOIN parents USING (parent, value)
WHERE list_count(value) = len(value)
