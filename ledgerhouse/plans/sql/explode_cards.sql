-- Card records from monthly counts: month m shows cards 1..count(m) of each
-- kind (credit CR, debit DE), one row per card and reported month with the
-- month itself dropped; rises issue the next numbers on dates spread over
-- the month of the rise, and every card is ACTIVE.
WITH stacked AS (
    SELECT CUSTOMER_NUMBER, MONTH, 'CR' AS product, COUNT_CREDITCARD AS n FROM card_monthly
    UNION ALL
    SELECT CUSTOMER_NUMBER, MONTH, 'DE' AS product, COUNT_DEBITCARD AS n FROM card_monthly
), d AS (
    SELECT *, n - lag(n, 1, 0) OVER (PARTITION BY CUSTOMER_NUMBER, product ORDER BY MONTH) AS delta FROM stacked
), r AS (
    SELECT *,
        sum(greatest(coalesce(delta, 0), 0)) OVER (PARTITION BY CUSTOMER_NUMBER, product ORDER BY MONTH
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS opened,
        greatest(coalesce(delta, 0), 0) AS up
    FROM d
), opens AS (
    SELECT CUSTOMER_NUMBER, product, MONTH AS open_month,
        unnest(generate_series(CAST(opened - up + 1 AS BIGINT), CAST(opened AS BIGINT))) AS s
    FROM r WHERE up > 0
), items AS (
    SELECT CUSTOMER_NUMBER, MONTH, product, unnest(generate_series(1, n)) AS s FROM stacked WHERE n > 0
), joined AS (
    SELECT i.*, o.open_month
    FROM items i
    LEFT JOIN opens o ON o.CUSTOMER_NUMBER = i.CUSTOMER_NUMBER AND o.product = i.product AND o.s = i.s
)
SELECT product || '_' || substr(upper(md5(CUSTOMER_NUMBER || '_' || product || '_' || CAST(s AS VARCHAR))), 1, 30)
        AS CARD_ID,
    CUSTOMER_NUMBER,
    CASE product WHEN 'CR' THEN 'CREDIT' ELSE 'DEBIT' END AS CARD_TYPE,
    CAST(open_month + CAST((s - 1) % day(last_day(open_month)) AS INTEGER) AS DATE) AS ISSUE_DATE,
    'ACTIVE' AS STATUS
FROM joined
