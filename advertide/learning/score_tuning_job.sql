WITH errors AS (
    SELECT base_pct::INT AS base_pct, bonus_pct::INT AS bonus_pct, post_id % 5 = 0 AS is_test,
        CASE
            WHEN len(intents) = 0 THEN 0
            WHEN len(topics) = 1 THEN 7 * (base_pct + bonus_pct)
            ELSE 7 * base_pct + 20 * len(topics)
        END - 700 * is_job_ad::INT AS error
    FROM range(30, 81, 5) AS bases (base_pct)
    CROSS JOIN range(0, 31, 5) AS bonuses (bonus_pct)
    LEFT JOIN labelled ON true
)
SELECT base_pct, bonus_pct,
    avg(error * error) FILTER (NOT is_test) / 490000 AS train_loss,
    avg(error * error) FILTER (is_test) / 490000 AS test_loss,
    row_number() OVER (
        ORDER BY
            sum(error * error) FILTER (NOT is_test),
            train_loss IS NULL AND (base_pct, bonus_pct) <> (50, 10),
            base_pct, bonus_pct
    ) = 1 AS chosen
FROM errors
GROUP BY base_pct, bonus_pct
