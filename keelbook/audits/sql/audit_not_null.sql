WITH {{_keyed_records}},
tested(table_name, row_key, faults) AS (
    SELECT 'countries', row_key, MAP {'iso_code': iso_code IS NULL, 'flag': flag IS NULL}
    FROM keyed_countries
    UNION ALL
    SELECT 'boat_classes', row_key, MAP {'max_length': max_length IS NULL} FROM keyed_boat_classes
    UNION ALL
    SELECT 'jurisdictions', row_key, MAP {
        'jurisdiction_name': jurisdiction_name IS NULL,
        'jurisdiction_type': jurisdiction_type IS NULL
    } FROM keyed_jurisdictions
    UNION ALL
    SELECT 'locations', row_key, MAP {
        'location_name': location_name IS NULL, 'country_name': country_name IS NULL
    } FROM keyed_locations
    UNION ALL
    SELECT 'sailors', row_key, MAP {'firstname': firstname IS NULL, 'surname': surname IS NULL}
    FROM keyed_sailors
    UNION ALL
    SELECT 'boats', row_key, MAP {
        'boat_name': boat_name IS NULL, 'boat_class': boat_class IS NULL,
        'boat_length': boat_length IS NULL, 'year_of_registr': year_of_registr IS NULL
    } FROM keyed_boats
    UNION ALL
    SELECT 'certificates', row_key, MAP {
        'boat_class': boat_class IS NULL, 'expiry_date': expiry_date IS NULL,
        'valid_for': list_bool_or([e.country_name IS NULL OR e.max_length IS NULL
            FOR e IN valid_for])
    } FROM keyed_certificates
    UNION ALL
    SELECT 'reservations', row_key, MAP {'responsible': responsible IS NULL} FROM keyed_reservations
    UNION ALL
    SELECT 'crew', row_key, MAP {'is_responsible': is_responsible IS NULL} FROM keyed_crew
    UNION ALL
    SELECT 'trips', row_key, MAP {
        'arrival': arrival IS NULL, 'skipper': skipper IS NULL, 'insurance': insurance IS NULL,
        'from_latitude': from_latitude IS NULL, 'from_longitude': from_longitude IS NULL,
        'to_latitude': to_latitude IS NULL, 'to_longitude': to_longitude IS NULL
    } FROM keyed_trips
)
{{_broken_rules}}
