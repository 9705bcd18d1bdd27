-- Each value row with its verdict.
SELECT trackedentitydatavalue.*,
       CASE WHEN events.programstageinstanceid IS NULL THEN 'unknown_event'
            WHEN dataelement.dataelementid IS NULL THEN 'unknown_field'
            WHEN coalesce(value, '') = '' THEN 'blank'
            WHEN valuetype = 'INTEGER' AND NOT regexp_full_match(value, '-?[0-9]{1,9}')
                THEN 'bad_integer'
            WHEN valuetype = 'DATE' AND NOT (
                regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND value >= '0001' AND TRY_CAST(value AS DATE) IS NOT NULL
            ) THEN 'bad_date'
            ELSE 'ok' END AS verdict
FROM trackedentitydatavalue
LEFT JOIN programstageinstance AS events USING (programstageinstanceid)
LEFT JOIN dataelement USING (dataelementid)
