-- Month-on-month change of each customer's current and term deposit account counts.
SELECT CUSTOMER_NUMBER AS customer_number, MONTH AS month,
    CAST(COUNT_CA_ACCT - lag(COUNT_CA_ACCT, 1, 0) OVER w AS INTEGER) AS ca_delta,
    CAST(COUNT_TD_ACCT - lag(COUNT_TD_ACCT, 1, 0) OVER w AS INTEGER) AS td_delta
FROM deposit_monthly
WINDOW w AS (PARTITION BY CUSTOMER_NUMBER ORDER BY MONTH)
