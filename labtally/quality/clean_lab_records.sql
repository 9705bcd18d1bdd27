-- What becomes of each distinct text of an event and field.
WITH texts AS (
    SELECT programstageinstanceid, dataelementid, value, verdict, count(*) AS value_rows,
           coalesce(max(lastupdated), TIMESTAMP '-infinity') AS written
    FROM (${value_verdicts})
    GROUP BY ALL
), repairs AS (
    SELECT field AS dataelementid, value, min(suggestion) AS suggestion
    FROM (${suggest_value_mappings}) JOIN (${field_roles}) ON role = axis
    WHERE distance = 0
    GROUP BY ALL
), faults AS (
    SELECT texts.*, coalesce(suggestion, value) AS repair,
           CASE WHEN verdict <> 'ok' THEN verdict
                WHEN deleted THEN 'deleted'
                WHEN code IS DISTINCT FROM 'organism'
                     AND written < max(written) OVER (PARTITION BY programstageinstanceid, dataelementid)
                    THEN 'superseded' END AS fault
    FROM texts
    LEFT JOIN repairs USING (dataelementid, value)
    LEFT JOIN programstageinstance USING (programstageinstanceid)
    LEFT JOIN dataelement USING (dataelementid)
), contents AS (
    SELECT programstageinstanceid, list_sort(list(DISTINCT (dataelementid, repair))) AS content
    FROM faults
    WHERE fault IS NULL
    GROUP BY ALL
), copies AS (
    SELECT programstageinstanceid, 'duplicate' AS copy
    FROM programstageinstance JOIN contents USING (programstageinstanceid)
    WHERE programinstanceid IS NOT NULL AND organisationunitid IS NOT NULL
      AND executiondate IS NOT NULL
    QUALIFY programstageinstanceid > min(programstageinstanceid)
        OVER (PARTITION BY programinstanceid, organisationunitid, executiondate, content)
)
SELECT programstageinstanceid, dataelementid, value, value_rows,
       coalesce(fault, copy, 'kept') AS outcome, if(outcome = 'kept', repair, NULL) AS clean_value
FROM faults LEFT JOIN copies USING (programstageinstanceid)
