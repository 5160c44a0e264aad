-- Feature rows from 1990-01 to 1999-12, both included.
SELECT * FROM ${feature_table} WHERE period BETWEEN DATE '1990-01-01' AND DATE '1999-12-01'
