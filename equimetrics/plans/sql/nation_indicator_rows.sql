-- The ten study indicators per nation from orders and line items.
WITH lines AS (
    SELECT l_orderkey, count(*) AS lines, sum(l_quantity) AS quantity,
           count_if(l_returnflag = 'R') AS returned,
           count_if(l_returnflag = 'R' AND year(l_shipdate) = 1998) AS returned_in_year
    FROM lineitem GROUP BY l_orderkey
), o AS (
    SELECT c.c_nationkey AS nk,
           CASE WHEN o.o_orderpriority IN ('1-URGENT', '2-HIGH') THEN 'SD' ELSE 'SMP' END AS level,
           o.o_orderstatus = 'F' AS finished,
           coalesce(l.lines, 0) AS lines, coalesce(l.quantity, 0) AS quantity,
           coalesce(l.returned, 0) AS returned, coalesce(l.returned_in_year, 0) AS returned_in_year
    FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
    LEFT JOIN lines l ON l.l_orderkey = o.o_orderkey
), m AS (
    SELECT nk,
           count_if(level = 'SD') AS schools_sd, count_if(level = 'SMP') AS schools_smp,
           count_if(level = 'SD' AND finished) AS finished_sd, count_if(level = 'SMP' AND finished) AS finished_smp,
           sum(CASE WHEN level = 'SD' THEN lines ELSE 0 END) AS teachers_sd,
           sum(CASE WHEN level = 'SMP' THEN lines ELSE 0 END) AS teachers_smp,
           sum(CASE WHEN level = 'SD' THEN quantity ELSE 0 END) AS pupils_sd,
           sum(CASE WHEN level = 'SMP' THEN quantity ELSE 0 END) AS pupils_smp,
           sum(CASE WHEN level = 'SD' THEN returned ELSE 0 END) AS lab_sd,
           sum(CASE WHEN level = 'SMP' THEN returned_in_year ELSE 0 END) AS lab_smp
    FROM o GROUP BY nk
), c AS (
    SELECT c_nationkey AS nk, count(*) AS customers FROM customer GROUP BY c_nationkey
)
SELECT n.n_name AS region,
       coalesce(m.schools_sd, 0)::DOUBLE / c.customers * 100 AS apk_sd,
       coalesce(m.schools_smp, 0)::DOUBLE / c.customers * 100 AS apk_smp,
       coalesce(m.finished_sd, 0)::DOUBLE / c.customers * 100 AS apm_sd,
       coalesce(m.finished_smp, 0)::DOUBLE / c.customers * 100 AS apm_smp,
       m.teachers_sd::DOUBLE / nullif(m.pupils_sd, 0) * 1000 AS teachers_sd_per_1000_pupils,
       m.teachers_smp::DOUBLE / nullif(m.pupils_smp, 0) * 1000 AS teachers_smp_per_1000_pupils,
       m.lab_sd::DOUBLE / nullif(m.schools_sd, 0) * 100 AS labs_sd_per_100_schools,
       m.lab_smp::DOUBLE / nullif(m.schools_smp, 0) * 100 AS labs_smp_per_100_schools,
       m.pupils_sd::DOUBLE / nullif(m.schools_sd, 0) AS pupils_sd_per_school,
       m.pupils_smp::DOUBLE / nullif(m.schools_smp, 0) AS pupils_smp_per_school
FROM c JOIN nation n ON n.n_nationkey = c.nk LEFT JOIN m ON m.nk = c.nk
