-- needs: extract_rows, district_series
WITH classified AS (
    SELECT state_key, district_key, year, total_crimes, cause, coalesce(max(cases), 0) AS cases
    FROM district_series JOIN (
        SELECT * FROM extract_rows UNPIVOT INCLUDE NULLS (cases FOR cause IN (
            murder, kidnapping, dacoity, robbery, burglary, theft, riots, cheating, arson,
            other_ipc_crimes
        ))
    ) USING (state_key, district_key, year)
    WHERE total_ipc_crimes = total_crimes
    GROUP BY ALL
), counts AS (
    SELECT state_key, district_key, year, cause, CAST(cases AS DOUBLE) AS cases FROM classified
    UNION ALL
    SELECT state_key, district_key, year, 'unclassified', total_crimes - sum(cases)
    FROM classified GROUP BY state_key, district_key, year, total_crimes
), steps AS (
    SELECT state_key, year,
           CASE WHEN old.cases IS NULL THEN 'entered' WHEN new.cases IS NULL THEN 'left'
                ELSE cause END AS cause,
           coalesce(new.cases, 0) - coalesce(old.cases, 0) AS step
    FROM counts AS new FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM counts) AS old
        USING (state_key, district_key, year, cause)
), compared AS (
    SELECT state_key, year FROM district_series
    INTERSECT
    SELECT state_key, year + 1 FROM district_series
), causes AS (
    SELECT *, unnest((SELECT list(DISTINCT cause) FROM counts) || ['entered', 'left']) AS cause
    FROM compared
)
SELECT state_key, year, cause, coalesce(sum(step), 0) AS change,
       sum(sum(step)) OVER (PARTITION BY state_key, year) AS state_change
FROM causes LEFT JOIN steps USING (state_key, year, cause)
GROUP BY state_key, year, cause
