-- Cart sessions and abandoned cart sessions per start day and first-touch segment.
SELECT session_start::date AS session_date, traffic_source, device,
       count(*)::bigint AS cart_sessions,
       count(*) FILTER (WHERE NOT converted)::bigint AS abandoned_sessions,
       round((count(*) FILTER (WHERE NOT converted) / count(*) * 100)::varchar::decimal(38, 18), 2)::double
           AS abandonment_rate
FROM ({sessionize})
WHERE add_to_carts > 0
GROUP BY 1, 2, 3
