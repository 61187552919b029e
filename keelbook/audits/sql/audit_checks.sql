WITH {{_keyed_records}},
tested(table_name, row_key, faults) AS (
    SELECT 'countries', row_key, MAP {
        'too_long_country_name': length(country_name) > 70,
        'too_long_iso_code': length(iso_code) > 3,
        'too_long_flag': length(flag) > 100
    } FROM keyed_countries
    UNION ALL
    SELECT 'boat_classes', row_key, MAP {
        'max_length_positive': max_length <= 0,
        'too_long_class_name': length(class_name) > 50
    } FROM keyed_boat_classes
    UNION ALL
    SELECT 'jurisdictions', row_key, MAP {
        'too_long_jurisdiction_name': length(jurisdiction_name) > 80,
        'too_long_jurisdiction_type': length(jurisdiction_type) > 30,
        'too_long_country_name': length(country_name) > 70
    } FROM keyed_jurisdictions
    UNION ALL
    SELECT 'locations', row_key, MAP {
        'too_long_location_name': length(location_name) > 80,
        'too_long_country_name': length(country_name) > 70
    } FROM keyed_locations
    UNION ALL
    SELECT 'sailors', row_key, MAP {
        'known_subtype': list_bool_or([s NOT IN ('Junior', 'Senior') FOR s IN subtypes]),
        'too_long_email': length(email) > 100,
        'too_long_firstname': length(firstname) > 60,
        'too_long_surname': length(surname) > 60
    } FROM keyed_sailors
    UNION ALL
    SELECT 'boats', row_key, MAP {
        'length_positive': boat_length <= 0,
        'year_from_1900': year_of_registr < 1900,
        'too_long_country': length(country) > 70,
        'too_long_cni': length(cni) > 17,
        'too_long_boat_name': length(boat_name) > 30,
        'too_long_boat_class': length(boat_class) > 20,
        'too_long_picture_url': length(picture_url) > 300
    } FROM keyed_boats
    UNION ALL
    SELECT 'certificates', row_key, MAP {
        'expiry_after_issue': expiry_date <= issue_date,
        'too_long_sailor': length(sailor) > 100,
        'too_long_boat_class': length(boat_class) > 50
    } FROM keyed_certificates
    UNION ALL
    SELECT 'reservations', row_key, MAP {
        'period_order': end_date < start_date,
        'too_long_country': length(country) > 70,
        'too_long_cni': length(cni) > 17,
        'too_long_responsible': length(responsible) > 50
    } FROM keyed_reservations
    UNION ALL
    SELECT 'crew', row_key, MAP {
        'too_long_boat_country': length(boat_country) > 70,
        'too_long_cni': length(cni) > 17,
        'too_long_sailor': length(sailor) > 50
    } FROM keyed_crew
    UNION ALL
    SELECT 'trips', row_key, MAP {
        'period_order': arrival < takeoff,
        'takeoff_from_start': takeoff < reservation_start_date,
        'too_long_boat_country': length(boat_country) > 70,
        'too_long_cni': length(cni) > 17,
        'too_long_skipper': length(skipper) > 50,
        'too_long_insurance': length(insurance) > 50
    } FROM keyed_trips
)
{{_broken_rules}}
