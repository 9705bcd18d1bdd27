-- Monthly resistance with its share over twelve months and over the twelve before.
WITH monthly AS (
    SELECT organism, antibioticid, startdate, count(*) AS tested,
           count(*) FILTER (grade = 2) AS resistant
    FROM (${isolate_results})
    WHERE startdate IS NOT NULL
    GROUP BY ALL
), aged AS (
    SELECT this.*, past.tested AS past_tested, past.resistant AS past_resistant,
           date_diff('month', past.startdate, this.startdate) AS age
    FROM monthly AS this JOIN monthly AS past USING (organism, antibioticid)
    WHERE age BETWEEN 0 AND 23
)
SELECT organism, antibioticid, startdate, tested, resistant,
       sum(past_resistant) FILTER (age < 12) / sum(past_tested) FILTER (age < 12) AS rolling_share,
       sum(past_resistant) FILTER (age > 11) / sum(past_tested) FILTER (age > 11) AS previous_share
FROM aged
GROUP BY ALL
