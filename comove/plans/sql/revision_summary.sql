-- Per series: curated months, revised months and revision sizes.
WITH rev AS (SELECT * FROM ${release_history}),
m AS (SELECT series_id, count(*) AS n_months FROM ${curated_readings} GROUP BY ALL),
s AS (
    SELECT series_id, count(*) FILTER (WHERE first_value IS DISTINCT FROM latest_value) AS n_revised,
           avg(abs(revision)) FILTER (WHERE revision <> 0) AS mean_abs_revision,
           max(abs(revision)) FILTER (WHERE revision <> 0) AS max_abs_revision
    FROM rev GROUP BY ALL
)
SELECT m.series_id, m.n_months, coalesce(s.n_revised, 0) AS n_revised, s.mean_abs_revision, s.max_abs_revision
FROM m LEFT JOIN s USING (series_id)
