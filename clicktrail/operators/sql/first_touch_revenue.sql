-- Sessions, conversions and revenue per first-touch traffic source and device.
SELECT traffic_source, device,
       count(*)::bigint AS sessions,
       count(*) FILTER (WHERE converted)::bigint AS converted_sessions,
       sum(session_revenue)::decimal(30,2) AS revenue,
       round((count(*) FILTER (WHERE converted) / count(*) * 100)::varchar::decimal(38,18), 2)::double
           AS conversion_rate
FROM ({sessionize})
GROUP BY 1, 2
