-- Rows written by the one-time preparation: each of the five summaries
-- expanded into its row-level table, counted per table.
WITH explode_deposits AS (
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
),
explode_cards AS (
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
),
explode_loans AS (
    WITH stacked AS (
        SELECT CUSTOMER_NUMBER, MONTH, 'LN' AS product, COUNT_OF_LOAN AS n, AVG_LOAN_AMOUNT AS avg FROM loan_monthly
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
        SELECT CUSTOMER_NUMBER, product, MONTH AS open_month,
            unnest(generate_series(CAST(opened - up + 1 AS BIGINT), CAST(opened AS BIGINT))) AS s
        FROM r WHERE up > 0
    ), closes AS (
        SELECT CUSTOMER_NUMBER, product, MONTH AS close_month,
            unnest(generate_series(CAST(closed - down + 1 AS BIGINT), CAST(closed AS BIGINT))) AS s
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
    SELECT 'LN_' || substr(upper(md5(CUSTOMER_NUMBER || '_LN_' || CAST(s AS VARCHAR))), 1, 30) AS LOAN_ID,
        CUSTOMER_NUMBER,
        CAST(CAST(sign(num) * ((abs(num) * 2 + den) // (2 * den)) AS DECIMAL(38, 0)) / 100 AS DECIMAL(18, 2)) AS LOAN_AMOUNT,
        CAST(open_month + CAST((s - 1) % day(last_day(open_month)) AS INTEGER) AS DATE) AS DISBURSEMENT_DATE,
        CAST(close_month + CAST((s - 1) % day(last_day(close_month)) AS INTEGER) AS DATE) AS PAYOFF_DATE
    FROM joined
),
explode_activity AS (
    WITH rows_ AS (
        SELECT *, unnest(generate_series(1, ACTIVITY_NO)) AS s FROM activity_hourly WHERE ACTIVITY_NO > 0
    )
    SELECT 'EV_' || substr(upper(md5(CUSTOMER_NUMBER || '_' || strftime(ACTIVITY_DATE, '%Y-%m-%d') || '_'
            || CAST(ACTIVITY_HOUR AS VARCHAR) || '_' || CAST(s AS VARCHAR))), 1, 30) AS EVENT_ID,
        CUSTOMER_NUMBER, ACTIVITY_NAME,
        CAST(ACTIVITY_DATE AS TIMESTAMP) + to_hours(ACTIVITY_HOUR) + to_minutes(CAST((s - 1) % 60 AS INTEGER))
            AS ACTIVITY_TIMESTAMP
    FROM rows_
),
explode_transactions AS (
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
)
SELECT 'Data_deposit' AS table_name, count(*) AS rows FROM explode_deposits
UNION ALL
SELECT 'Data_card' AS table_name, count(*) AS rows FROM explode_cards
UNION ALL
SELECT 'Data_lending' AS table_name, count(*) AS rows FROM explode_loans
UNION ALL
SELECT 'Data_MyVIB_Activity' AS table_name, count(*) AS rows FROM explode_activity
UNION ALL
SELECT 'Data_MyVIB_Transaction' AS table_name, count(*) AS rows FROM explode_transactions
