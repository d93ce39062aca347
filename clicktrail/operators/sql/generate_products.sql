-- Stand-in catalogue with as many products as the products table (at least ten).
SELECT product_id,
       'Product ' || product_id AS product_name,
       ['Electronics', 'Clothing', 'Home & Garden', 'Sports & Outdoors', 'Books',
        'Beauty', 'Toys & Games', 'Food & Grocery', 'Automotive', 'Health'][(product_id - 1) % 10 + 1] AS category,
       ((('0x' || md5('price|' || product_id)[1:15])::bigint % 19500 + 500)::decimal(7, 0) * 0.01)::decimal(8, 2) AS price
FROM (SELECT unnest(range(1, greatest(10, count(DISTINCT product_id)) + 1)) AS product_id FROM products)
