-- Treatment indicators per facility code for June 2024 from the monthly snapshots.
WITH sites AS (SELECT DISTINCT mfl_code FROM locations WHERE mfl_code IS NOT NULL),
now AS (
    SELECT s.*, l.mfl_code FROM monthly_snapshots s JOIN locations l ON l.location_id = s.location_id
    WHERE s.endDate = DATE '2024-06-30' AND l.mfl_code IS NOT NULL
), before AS (
    SELECT person_id, count(*) FILTER (WHERE on_art_this_month = 1) AS prev_on,
           count(*) FILTER (WHERE on_art_this_month = 0) AS prev_off
    FROM monthly_snapshots WHERE endDate = DATE '2024-05-31' GROUP BY person_id
), agg AS (
    SELECT n.mfl_code,
           count(*) FILTER (WHERE started_art_this_month = 1) AS TX_NEW,
           count(*) FILTER (WHERE on_art_this_month = 1 AND lower(status) = 'active') AS TX_CURR,
           coalesce(sum(b.prev_off) FILTER (WHERE on_art_this_month = 1), 0) AS TX_RTT,
           coalesce(sum(b.prev_on) FILTER (WHERE on_art_this_month = 0), 0) AS TX_ML,
           count(*) FILTER (WHERE days_since_rtc_date <= -90) AS MMD,
           count(*) FILTER (WHERE on_art_this_month = 1
                            AND datediff('day', enrollment_date, DATE '2024-06-30') <= 365) AS RET12,
           count(*) FILTER (WHERE vl_suppressed_12_month_cohort = 1) AS RETVL,
           count(*) AS n
    FROM now n LEFT JOIN before b ON b.person_id = n.person_id
    GROUP BY n.mfl_code
)
SELECT CAST(s.mfl_code AS INTEGER) AS MFL_CODE,
       0 AS HTS_TESTED, 0 AS HTS_TESTED_POS, 0 AS HTS_LINKED, 0 AS HTS_INDEX, 0 AS HTS_INDEX_POS,
       coalesce(TX_NEW, 0) AS TX_NEW, coalesce(TX_CURR, 0) AS TX_CURR, coalesce(TX_RTT, 0) AS TX_RTT,
       coalesce(TX_ML, 0) AS TX_ML,
       CAST(CASE WHEN coalesce(n, 0) > 0 THEN round(CAST(RETVL AS DECIMAL(20, 4)) * 100 / n, 4) ELSE 0 END
            AS DECIMAL(10, 4)) AS TX_PVLS,
       coalesce(MMD, 0) AS MMD, coalesce(RET12, 0) AS RETENTION_ON_ART_12_MONTHS,
       coalesce(RETVL, 0) AS RETENTION_ON_ART_VL_1000_12_MONTHS,
       DATE '2024-06-30' AS LAST_ENCOUNTER_CREATE_DATE, DATE '2024-06-30' AS EMR_ETL_Refresh
FROM sites s LEFT JOIN agg a ON a.mfl_code = s.mfl_code
