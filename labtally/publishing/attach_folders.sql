-- Both scheduled reports as they count now, beside the figures stored after a run in July 2023.
WITH early_periods AS (${early_periods}), early_values AS (${early_values}),
     present AS (WITH reportperiod AS (FROM early_periods) SELECT * FROM (${sql_report_functions}))
SELECT present.*, early.value AS published
FROM present
LEFT JOIN early_values AS early
    ON early.dataelementid = present.deid AND early.sourceid = present.sourceid
   AND early.periodid = present.periodid
   AND early.categoryoptioncomboid = present.categoryoptioncomboid
   AND early.attributeoptioncomboid = 20
