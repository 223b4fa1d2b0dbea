-- One row per transaction with signed fractional days after 2024-12-31.
SELECT DISTINCT ON (transaction_id)
       transaction_id, customer_id, transaction_date, number_items, transaction_amount,
       date_diff('microsecond', TIMESTAMP '2024-12-31 00:00:00', transaction_date) / 86400000000.0 AS days
FROM grocery_runs
