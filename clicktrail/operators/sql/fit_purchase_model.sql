-- Ridge (alpha 1) coefficients in closed form (one-hot category block plus one numeric feature),
-- reported rounded half up to 6 decimals.
WITH t AS (
    SELECT product_id::double AS x, category, revenue::double AS y
    FROM web_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND revenue IS NOT NULL
), c AS (
    SELECT category, count(*)::double AS n, sum(x) AS sx, sum(y) AS sy, 1.0 / (count(*) + 1.0) AS h
    FROM t GROUP BY category
), g AS (SELECT sum(x * x) AS sxx, sum(x * y) AS sxy FROM t),
s AS (
    SELECT sum(h * n) AS a, sum(h * sx) AS b, sum(h * sy) AS cc,
           any_value(g.sxx) + 1.0 - sum(h * sx * sx) AS d, any_value(g.sxy) - sum(h * sx * sy) AS e
    FROM c, g
), k AS (
    SELECT (a * e - b * cc) / (a * d - b * b) AS slope, a, b, cc FROM s
), coef AS (SELECT slope, (cc - b * slope) / a AS intercept FROM k),
exact AS (
    SELECT 'intercept' AS term, NULL::varchar AS category, intercept AS value FROM coef
    UNION ALL SELECT 'product_id', NULL, slope FROM coef
    UNION ALL SELECT 'category', c.category, c.h * (c.sy - c.n * coef.intercept - coef.slope * c.sx) FROM c, coef
)
SELECT term, category, value FROM exact
