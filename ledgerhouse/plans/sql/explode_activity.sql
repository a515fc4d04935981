-- One event per unit of each hourly activity count, timed at the hour plus
-- (seq - 1) mod 60 minutes, with an id hashed from customer, date, hour and seq.
WITH rows_ AS (
    SELECT *, unnest(generate_series(1, ACTIVITY_NO)) AS s FROM activity_hourly WHERE ACTIVITY_NO > 0
)
SELECT 'EV_' || substr(upper(md5(CUSTOMER_NUMBER || '_' || strftime(ACTIVITY_DATE, '%Y-%m-%d') || '_'
        || CAST(ACTIVITY_HOUR AS VARCHAR) || '_' || CAST(s AS VARCHAR))), 1, 30) AS EVENT_ID,
    CUSTOMER_NUMBER, ACTIVITY_NAME,
    CAST(ACTIVITY_DATE AS TIMESTAMP) + to_hours(ACTIVITY_HOUR) + to_minutes(CAST((s - 1) % 60 AS INTEGER))
        AS ACTIVITY_TIMESTAMP
FROM rows_
