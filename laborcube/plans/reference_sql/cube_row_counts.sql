-- uses: cube
SELECT dimension, list_aggr(list_transform(string_split(dimension, '_'),
         lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), 'string_agg', ' ') AS title,
       CAST(count(*) AS BIGINT) AS rows, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year
FROM cube GROUP BY dimension
