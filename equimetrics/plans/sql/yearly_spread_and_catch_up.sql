-- Per feature and year: spread over the regions present in both years, and the slope of change over the starting value.
WITH gold AS (SELECT * FROM ({region_indicators_by_year})),
steps AS (SELECT year, lag(year) OVER (ORDER BY year) AS from_year FROM (SELECT DISTINCT year FROM gold)),
long AS (
    SELECT region, year, feature, value FROM gold UNPIVOT INCLUDE NULLS (value FOR feature IN (
        apk_sd, apk_smp, apm_sd, apm_smp, teachers_sd_per_1000_pupils, teachers_smp_per_1000_pupils,
        labs_sd_per_100_schools, labs_smp_per_100_schools, pupils_sd_per_school, pupils_smp_per_school))
), pairs AS (
    SELECT a.feature, a.year, s.from_year, CASE WHEN a.value IS NOT NULL AND b.value IS NOT NULL THEN b.value END AS old,
           CASE WHEN a.value IS NOT NULL AND b.value IS NOT NULL THEN a.value END AS new
    FROM long a JOIN steps s USING (year) JOIN long b ON b.region = a.region AND b.feature = a.feature AND b.year = s.from_year
)
SELECT feature, year, from_year, count(new) AS regions, stddev_samp(old) / nullif(avg(old), 0) AS spread_before,
       stddev_samp(new) / nullif(avg(new), 0) AS spread_after,
       CASE WHEN min(old) < max(old) THEN regr_slope(new - old, old) END AS catch_up
FROM pairs GROUP BY ALL
