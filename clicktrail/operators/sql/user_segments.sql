-- Users scored by fifths of recency, frequency and revenue; equal values score alike.
WITH users AS (
    SELECT user_id, last_session_end, sessions, coalesce(revenue, 0)::decimal(30,2) AS revenue
    FROM ({user_session_stats})
), scored AS (
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY last_session_end) - 1) // count(*) OVER ())::int AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY sessions) - 1) // count(*) OVER ())::int AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::int AS revenue_score
    FROM users
)
SELECT *, concat(recency_score, frequency_score, revenue_score) AS segment FROM scored
