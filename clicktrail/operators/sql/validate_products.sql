-- Catalogue quality report.
WITH per AS (
    SELECT product_id, count(*)::bigint AS listings,
           list_sort(coalesce(list(DISTINCT category) FILTER (WHERE category IS NOT NULL), [])) AS categories,
           list_sort(coalesce(list(DISTINCT price) FILTER (WHERE price IS NOT NULL), [])) AS prices,
           count(*) FILTER (WHERE category IS NULL) AS no_cat,
           count(*) FILTER (WHERE price IS NULL) AS no_price
    FROM products GROUP BY 1
), r AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN listings > 1 THEN 'repeated' END,
        CASE WHEN len(categories) > 1 OR len(prices) > 1 THEN 'conflict' END,
        CASE WHEN no_cat > 0 THEN 'no_category' END,
        CASE WHEN no_price > 0 THEN 'no_price' END], lambda x: x IS NOT NULL)) AS reasons
    FROM per
)
SELECT product_id, listings, categories, prices, reasons FROM r WHERE len(reasons) > 0
