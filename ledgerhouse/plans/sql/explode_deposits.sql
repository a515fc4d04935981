-- Deposit account rows per month from monthly counts: month m shows accounts
-- 1..count(m); rises open the next numbers, falls close the oldest (FIFO);
-- balances spread around the month's average, computed in integer cents.
WITH stacked AS (
    SELECT CUSTOMER_NUMBER, MONTH, 'CA' AS product, COUNT_CA_ACCT AS n, AVG_CA_BALANCE AS avg FROM deposit_monthly
    UNION ALL
    SELECT CUSTOMER_NUMBER, MONTH, 'TD' AS product, COUNT_TD_ACCT AS n, AVG_TD_BALANCE AS avg FROM deposit_monthly
), d AS (
    SELECT *, n - lag(n, 1, 0) OVER (PARTITION BY CUSTOMER_NUMBER, product ORDER BY MONTH) AS delta FROM stacked
), r AS (
    SELECT *,
        sum(greatest(coalesce(delta, 0), 0)) OVER w AS opened,
        sum(greatest(-coalesce(delta, 0), 0)) OVER w AS closed,
        greatest(coalesce(delta, 0), 0) AS up,
        greatest(-coalesce(delta, 0), 0) AS down
    FROM d
    WINDOW w AS (PARTITION BY CUSTOMER_NUMBER, product ORDER BY MONTH
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), opens AS (
    SELECT CUSTOMER_NUMBER, product, MONTH AS open_month, unnest(generate_series(CAST(opened - up + 1 AS BIGINT), CAST(opened AS BIGINT))) AS s
    FROM r WHERE up > 0
), closes AS (
    SELECT CUSTOMER_NUMBER, product, MONTH AS close_month, unnest(generate_series(CAST(closed - down + 1 AS BIGINT), CAST(closed AS BIGINT))) AS s
    FROM r WHERE down > 0
), items AS (
    SELECT CUSTOMER_NUMBER, MONTH, product, n, CAST(round(avg * 100) AS HUGEINT) AS avg_cents,
        unnest(generate_series(1, n)) AS s
    FROM stacked WHERE n > 0
), joined AS (
    SELECT i.*, o.open_month, c.close_month, i.avg_cents * (17 * i.n + 6 * i.s - 3) AS num, 20 * i.n AS den
    FROM items i
    LEFT JOIN opens o ON o.CUSTOMER_NUMBER = i.CUSTOMER_NUMBER AND o.product = i.product AND o.s = i.s
    LEFT JOIN closes c ON c.CUSTOMER_NUMBER = i.CUSTOMER_NUMBER AND c.product = i.product AND c.s = i.s
)
SELECT product || '_' || substr(upper(md5(CUSTOMER_NUMBER || '_' || product || '_' || CAST(s AS VARCHAR))), 1, 30)
        AS ACCOUNT_ID,
    CUSTOMER_NUMBER, MONTH,
    CASE product WHEN 'CA' THEN 'CURRENT' ELSE 'TERM_DEPOSIT' END AS ACCOUNT_TYPE,
    CAST(CAST(sign(num) * ((abs(num) * 2 + den) // (2 * den)) AS DECIMAL(38, 0)) / 100 AS DECIMAL(18, 2)) AS BALANCE,
    CAST(open_month + CAST((s - 1) % day(last_day(open_month)) AS INTEGER) AS DATE) AS OPEN_DATE,
    CAST(close_month + CAST((s - 1) % day(last_day(close_month)) AS INTEGER) AS DATE) AS CLOSE_DATE
FROM joined
