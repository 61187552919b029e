SELECT t.trip_id,
       oc.iso_code AS country_iso_origin, oc.country_name AS country_name_origin,
       dc.iso_code AS country_iso_dest, dc.country_name AS country_name_dest,
       o.location_name AS loc_name_origin, d.location_name AS loc_name_dest,
       t.cni AS cni_boat, bc.iso_code AS country_iso_boat, bc.country_name AS country_name_boat,
       t.takeoff AS trip_start_date
FROM trips t, locations o, locations d, countries oc, countries dc, countries bc
WHERE o.latitude = t.from_latitude AND o.longitude = t.from_longitude
  AND d.latitude = t.to_latitude AND d.longitude = t.to_longitude
  AND oc.country_name = o.country_name
  AND dc.country_name = d.country_name
  AND bc.country_name = t.boat_country
  AND EXISTS (FROM boats b WHERE b.country = t.boat_country AND b.cni = t.cni)
GROUP BY ALL
