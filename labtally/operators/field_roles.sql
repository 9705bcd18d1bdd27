-- Each field once per role that it plays.
SELECT dataelementid AS field, code AS field_code, role
FROM dataelement, unnest([
    CASE WHEN code = 'organism' THEN 'organism' END,
    CASE WHEN uid = 'mp5MeJ2dFQz' THEN 'sample' END,
    CASE WHEN code = 'WARD_TYPE' THEN 'ward' END,
    CASE WHEN list_contains(groupuids, 'UqaPXt3CGcz') THEN 'result' END,
    CASE WHEN code IN ('AGE', 'SEX', 'ADMITTED', 'NOTES') THEN lower(code) END
]) AS roles(role)
WHERE role IS NOT NULL
