-- Per traffic source and device: funnel visits and visits reaching each step.
SELECT traffic_source, device, count(*)::bigint AS total_sessions,
       sum(reached_page_view)::bigint AS page_view, sum(reached_product_view)::bigint AS product_view,
       sum(reached_add_to_cart)::bigint AS add_to_cart, sum(reached_purchase)::bigint AS purchase
FROM ({funnel_reach})
GROUP BY 1, 2
