-- One transaction per unit of each hourly count, each the total divided by the
-- count and rounded half up to cents (computed in integer cents).
WITH rows_ AS (
    SELECT *, unnest(generate_series(1, TRANS_NO)) AS s FROM txn_hourly WHERE TRANS_NO > 0
), cents AS (
    SELECT *, CAST(round(TRANS_AMOUNT * 100) AS HUGEINT) AS c FROM rows_
)
SELECT 'TX_' || substr(upper(md5(CUSTOMER_NUMBER || '_' || strftime(TRANS_DATE, '%Y-%m-%d') || '_'
        || CAST(TRANS_HOUR AS VARCHAR) || '_' || CAST(s AS VARCHAR))), 1, 30) AS TXN_ID,
    CUSTOMER_NUMBER, TRANS_LV1, TRANS_LV2,
    CAST(CAST(sign(c) * ((abs(c) * 2 + TRANS_NO) // (2 * TRANS_NO)) AS DECIMAL(38, 0)) / 100 AS DECIMAL(18, 2))
        AS TRANS_AMOUNT,
    CAST(TRANS_DATE AS TIMESTAMP) + to_hours(TRANS_HOUR) + to_minutes(CAST((s - 1) % 60 AS INTEGER))
        AS TRANS_TIMESTAMP
FROM cents
