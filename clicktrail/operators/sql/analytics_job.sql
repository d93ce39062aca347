-- Rows written by the analytics job to the funnel and product-pairs tables.
SELECT 'funnel' AS output, count(*)::bigint AS row_count FROM ({funnel})
UNION ALL
SELECT 'pairs', count(*)::bigint FROM ({product_cooccurrence})
