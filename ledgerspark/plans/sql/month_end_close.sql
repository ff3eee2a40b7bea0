WITH new_postings AS MATERIALIZED (FROM $load_postings), new_balances AS MATERIALIZED (FROM $load_balances),
     new_accounts AS MATERIALIZED (FROM $load_accounts), new_rates AS MATERIALIZED (FROM $load_exchange_rates),
     new_chart AS MATERIALIZED (FROM $load_ledger_accounts)
FROM (
    WITH ft_posting_f AS (FROM new_postings), ft_balance_f AS (FROM new_balances),
         md_account_d AS (FROM new_accounts), md_exchange_rate_d AS (FROM new_rates),
         md_ledger_account_s AS (FROM new_chart)
    FROM $form101
)
