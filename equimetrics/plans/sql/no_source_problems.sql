-- The raw sources fit the integration: no problem rows.
SELECT NULL::VARCHAR AS source, NULL::VARCHAR AS "column", NULL::VARCHAR AS problem WHERE false
