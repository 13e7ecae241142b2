-- uses: labelled
, emp AS (SELECT year, MES AS month, DPTO_label, P6500, FEX_C18,
                 isfinite(P6500) AND isfinite(FEX_C18) AND FEX_C18 > 0 AS valid
          FROM labelled WHERE OCI = 1 AND DPTO_label IS NOT NULL),
groups AS (SELECT year, month, DPTO_label, count(*) FILTER (WHERE valid) AS n_valid
           FROM emp GROUP BY year, month, DPTO_label),
vw AS (SELECT year, month, DPTO_label, P6500 AS v, sum(CAST(round(FEX_C18 * 1000000) AS BIGINT)) AS wv
       FROM emp WHERE valid GROUP BY year, month, DPTO_label, P6500),
ranked AS (SELECT *, sum(wv) OVER (PARTITION BY year, month, DPTO_label ORDER BY v
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                     sum(wv) OVER (PARTITION BY year, month, DPTO_label) AS tot FROM vw),
med AS (SELECT year, month, DPTO_label, min(v) AS median_income FROM ranked WHERE 2 * cum >= tot
        GROUP BY year, month, DPTO_label)
SELECT CAST(g.year AS INTEGER) AS year, CAST(g.month AS INTEGER) AS month, g.DPTO_label, m.median_income,
       CAST(g.n_valid AS BIGINT) AS n_valid
FROM groups g LEFT JOIN med m ON g.year IS NOT DISTINCT FROM m.year AND g.month IS NOT DISTINCT FROM m.month
  AND g.DPTO_label = m.DPTO_label
