-- Junior lab export rows under the names of their twelve positions.
SELECT _c0 AS period, _c1 AS region, _c2 AS region_code, _c3 AS regency, _c4 AS regency_code,
       _c5 AS school_status, _c6 AS good, _c7 AS light_damage, _c8 AS medium_damage,
       _c9 AS heavy_damage, _c10 AS damaged_total, _c11 AS total
FROM junior_labs
