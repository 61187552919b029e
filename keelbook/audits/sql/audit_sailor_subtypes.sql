SELECT DISTINCT email, if(list_has_all(subtypes, ['Junior', 'Senior']), 'both', 'neither')
    AS problem
FROM sailors
WHERE coalesce(len(list_intersect(subtypes, ['Junior', 'Senior'])), 0) != 1
