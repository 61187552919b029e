WITH routes(page, form_action, job, fields) AS (
    VALUES ('sailors', 'create', 'create_sailors', ['email', 'firstname', 'surname', 'stype']),
           ('sailors', 'delete', 'delete_sailors', ['email']),
           ('reservations', 'create', 'create_reservations',
            ['start_date', 'end_date', 'boat_key', 'responsible']),
           ('reservations', 'delete', 'delete_reservations',
            ['start_date', 'end_date', 'country', 'cni']),
           ('authorised', 'add', 'authorise_sailors', ['rkey', 'sailor']),
           ('authorised', 'remove', 'deauthorise_sailors', ['rkey', 'sailor']),
           ('trips', 'create', 'register_trips',
            ['rkey', 'takeoff', 'arrival', 'insurance', 'skipper', 'from_loc', 'to_loc']),
           ('trips', 'delete', 'delete_trips', ['rkey', 'takeoff'])
)
SELECT request_id, form_action, job,
       CASE WHEN job IS NOT NULL THEN 'routed' WHEN form_action = '' THEN 'ignored' ELSE 'err' END
           AS status,
       coalesce([sent[f] FOR f IN fields], []) AS field_values,
       coalesce([f FOR f IN fields IF sent[f] = ''], []) AS empty_fields
FROM (
    SELECT *, MAP {
        'email': email, 'firstname': firstname, 'surname': surname, 'stype': stype,
        'start_date': start_date, 'end_date': end_date, 'boat_key': boat_key,
        'responsible': responsible, 'country': country, 'cni': cni, 'rkey': rkey, 'sailor': sailor,
        'takeoff': takeoff, 'arrival': arrival, 'insurance': insurance, 'skipper': skipper,
        'from_loc': from_loc, 'to_loc': to_loc
    } AS sent
    FROM ({{_forms}})
)
LEFT JOIN routes USING (page, form_action)
