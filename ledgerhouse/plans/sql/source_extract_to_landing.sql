-- Rows copied per source table into the landing zone: every row of every
-- table of the three source systems, one landing folder per table.
SELECT 'CUSTOMERPROFILE' AS source_system, 'Data_customer' AS folder, count(*) AS rows FROM customer_profile
UNION ALL SELECT 'PRODUCTS', 'Data_deposit', count(*) FROM deposit_account
UNION ALL SELECT 'PRODUCTS', 'Data_card', count(*) FROM card_account
UNION ALL SELECT 'PRODUCTS', 'Data_lending', count(*) FROM loan_account
UNION ALL SELECT 'ONLINEBANKING', 'Data_MyVIB_Transaction', count(*) FROM online_txn
UNION ALL SELECT 'ONLINEBANKING', 'Data_MyVIB_Activity', count(*) FROM online_activity
