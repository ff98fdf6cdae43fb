-- Per model of the table points, y on x1, x2 and x3 by Gram-Schmidt over the rows themselves.
WITH centred AS (
    SELECT model, avg(x1) OVER w AS m1, avg(x2) OVER w AS m2, avg(x3) OVER w AS m3,
           avg(y) OVER w AS my,
           if(min(x1) OVER w = max(x1) OVER w, 0, x1 - m1) AS c1,
           if(min(x2) OVER w = max(x2) OVER w, 0, x2 - m2) AS c2,
           if(min(x3) OVER w = max(x3) OVER w, 0, x3 - m3) AS c3,
           if(min(y) OVER w = max(y) OVER w, 0, y - my) AS cy
    FROM points WINDOW w AS (PARTITION BY model)
), first_out AS (
    SELECT *, if(sum(c1 * c1) OVER w > 0, 1 / sum(c1 * c1) OVER w, 0) AS g1,
           g1 * sum(c1 * c2) OVER w AS p12, g1 * sum(c1 * c3) OVER w AS p13,
           g1 * sum(c1 * cy) OVER w AS p1y,
           c2 - p12 * c1 AS d2, c3 - p13 * c1 AS d3, cy - p1y * c1 AS dy
    FROM centred WINDOW w AS (PARTITION BY model)
), second_out AS (
    SELECT *,
           if(sum(d2 * d2) OVER w > 1e-9 * sum(c2 * c2) OVER w, 1 / sum(d2 * d2) OVER w, 0) AS g2,
           g2 * sum(d2 * d3) OVER w AS p23, g2 * sum(d2 * dy) OVER w AS p2y,
           d3 - p23 * d2 AS e3, dy - p2y * d2 AS ey
    FROM first_out WINDOW w AS (PARTITION BY model)
), third_out AS (
    SELECT *,
           if(sum(e3 * e3) OVER w > 1e-9 * sum(c3 * c3) OVER w, 1 / sum(e3 * e3) OVER w, 0) AS g3,
           g3 * sum(e3 * ey) OVER w AS b3, p2y - p23 * b3 AS b2, p1y - p12 * b2 - p13 * b3 AS b1,
           ey - b3 * e3 AS residual, m2 - p12 * m1 AS k2, m3 - p13 * m1 - p23 * k2 AS k3
    FROM second_out WINDOW w AS (PARTITION BY model)
)
SELECT model, count(*) AS n, max(1 + (g1 > 0)::INT + (g2 > 0)::INT + (g3 > 0)::INT) AS model_rank,
       max(my) AS mean_y, sum(cy * cy) AS sst,
       if(sum(residual * residual) <= 1e-9 * sst, 0, sum(residual * residual)) AS sse,
       if(sse = 0, 0, avg(abs(residual))) AS mae,
       max([false, g1 = 0, g2 = 0, g3 = 0]) AS aliased_terms,
       max([my - b1 * m1 - b2 * m2 - b3 * m3, b1, b2, b3]) AS estimates,
       [1 / count(*) + max(m1 * m1 * g1 + k2 * k2 * g2 + k3 * k3 * g3),
        max(g1 + p12 * p12 * g2 + pow(p12 * p23 - p13, 2) * g3),
        max(g2 + p23 * p23 * g3), max(g3)] AS variance_factors
FROM third_out
GROUP BY model
