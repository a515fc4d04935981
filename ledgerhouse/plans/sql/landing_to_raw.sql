-- Rows per raw table after the landing CSV round trip: every source row
-- arrives once, whatever quotes, separators or line breaks its text holds.
SELECT 'base_customer' AS table_name, count(*) AS rows FROM customer_profile
UNION ALL SELECT 'base_deposit', count(*) FROM deposit_account
UNION ALL SELECT 'base_card', count(*) FROM card_account
UNION ALL SELECT 'base_lending', count(*) FROM loan_account
UNION ALL SELECT 'base_transaction', count(*) FROM online_txn
UNION ALL SELECT 'base_activity', count(*) FROM online_activity
