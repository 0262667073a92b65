-- Laboratory totals of both levels per canonical region in either roll-up.
SELECT coalesce(l1.region, l2.region) AS region, l1.lab_sd, l2.lab_smp
FROM ({lab_sd_by_region}) l1 FULL OUTER JOIN ({lab_smp_by_region}) l2 ON l1.region = l2.region
