SELECT DISTINCT country, cni, boat_class, boat_length, max_length
FROM boats JOIN boat_classes ON class_name = boat_class
WHERE boat_length > max_length
