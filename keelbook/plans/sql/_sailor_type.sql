CASE WHEN list_contains(subtypes, 'Junior') THEN 'Junior'
     WHEN list_contains(subtypes, 'Senior') THEN 'Senior'
     ELSE '—'
END
