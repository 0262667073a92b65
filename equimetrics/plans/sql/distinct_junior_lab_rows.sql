-- Distinct junior lab export rows.
SELECT DISTINCT _c0, _c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8, _c9, _c10, _c11 FROM junior_labs
