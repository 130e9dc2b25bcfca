WITH stages (stage, first_step, last_step) AS (
    VALUES ('approval', 1, 2), ('handling', 2, 3), ('transit', 3, 4), ('total', 1, 4)
),
durations AS (
    SELECT
        customer_state,
        stage,
        list_sort(list((epoch_us(ended.occurred_at) - epoch_us(began.occurred_at)) / 3600e6)) AS hours
    FROM stages
    JOIN {{order_steps}} AS began ON began.step_no = first_step
    JOIN {{order_steps}} AS ended ON ended.step_no = last_step AND ended.order_id = began.order_id
    LEFT JOIN shop_customers ON shop_customers.customer_id = began.customer_id
    WHERE ended.occurred_at BETWEEN began.occurred_at AND TIMESTAMP '2025-03-01'
    GROUP BY customer_state, stage
)
SELECT
    customer_state, stage, len(hours) AS order_count, list_avg(hours) AS avg_hours,
    hours[(order_count + 1) // 2] AS median_hours,
    hours[(9 * order_count + 9) // 10] AS p90_hours
FROM durations
