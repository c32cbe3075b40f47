SELECT user_id, min(batch_no) AS first_batch_no, count(*) AS delivered_rows
FROM ratings_raw ANTI JOIN dim_user USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
