-- Every event_feed row with its first validation failure (NULL when valid) and typed fields.
WITH f AS (
    SELECT feed_offset, received_at, CASE WHEN json_valid(payload) THEN payload END AS p FROM event_feed
), t AS (
    SELECT feed_offset, received_at, p, json_type(p) AS top,
           json_type(p, '$.event_id') AS k_id, json_extract_string(p, '$.event_id') AS id_text,
           json_type(p, '$.event_timestamp') AS k_ts, json_extract_string(p, '$.event_timestamp') AS ts_text,
           json_type(p, '$.user_id') AS k_user, json_extract(p, '$.user_id')::varchar AS user_text,
           json_type(p, '$.product_id') AS k_prod, json_extract(p, '$.product_id')::varchar AS prod_text,
           json_type(p, '$.revenue') AS k_rev, json_extract(p, '$.revenue')::varchar AS rev_text,
           try_cast(json_extract(p, '$.revenue')::varchar AS decimal(38, 10)) AS rev,
           json_type(p, '$.event_type') AS k_type, json_type(p, '$.category') AS k_cat,
           json_type(p, '$.device') AS k_dev, json_type(p, '$.traffic_source') AS k_src
    FROM f
)
SELECT feed_offset, received_at,
       CASE
           WHEN p IS NULL OR top <> 'OBJECT' THEN 'not_json'
           WHEN k_id IS DISTINCT FROM 'VARCHAR' OR id_text = '' THEN 'no_event_id'
           WHEN k_ts IS DISTINCT FROM 'VARCHAR'
                OR NOT regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                OR try_cast(replace(ts_text, 'T', ' ') AS timestamp) IS NULL THEN 'bad_timestamp'
           WHEN NOT ((coalesce(k_user, 'NULL') = 'NULL'
                      OR (k_user IN ('UBIGINT', 'BIGINT') AND try_cast(user_text AS bigint) IS NOT NULL))
                 AND (coalesce(k_prod, 'NULL') = 'NULL'
                      OR (k_prod IN ('UBIGINT', 'BIGINT') AND try_cast(prod_text AS bigint) IS NOT NULL))
                 AND (coalesce(k_rev, 'NULL') = 'NULL'
                      OR (k_rev IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND rev IS NOT NULL
                          AND (regexp_full_match(rev_text, '-?[0-9]+(\.[0-9]{1,2}0*)?')
                               OR (contains(lower(rev_text), 'e') AND rev = round(rev, 2))) AND abs(rev) < 100000000))
                 AND coalesce(k_type, 'NULL') IN ('NULL', 'VARCHAR')
                 AND coalesce(k_cat, 'NULL') IN ('NULL', 'VARCHAR')
                 AND coalesce(k_dev, 'NULL') IN ('NULL', 'VARCHAR')
                 AND coalesce(k_src, 'NULL') IN ('NULL', 'VARCHAR')) THEN 'bad_value'
       END AS reason,
       id_text AS event_id,
       try_cast(user_text AS bigint) AS user_id,
       try_cast(replace(ts_text, 'T', ' ') AS timestamp) AS event_timestamp,
       json_extract_string(p, '$.event_type') AS event_type,
       try_cast(prod_text AS bigint) AS product_id,
       json_extract_string(p, '$.category') AS category,
       json_extract_string(p, '$.device') AS device,
       json_extract_string(p, '$.traffic_source') AS traffic_source,
       rev::decimal(10, 2) AS revenue
FROM t
