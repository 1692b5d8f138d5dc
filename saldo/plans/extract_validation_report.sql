-- Rows breaking the detail tables' rules, per table, column and rule ('null': NULL or empty text;
-- 'length': more characters than declared). Only combinations with violations are listed.
WITH v AS (
  SELECT 'ft_posting_f' AS table_name, 'oper_date' AS column_name, 'null' AS rule, count(*) FILTER (WHERE oper_date IS NULL) AS violations FROM ft_posting_f
  UNION ALL SELECT 'ft_posting_f', 'credit_account_rk', 'null', count(*) FILTER (WHERE credit_account_rk IS NULL) FROM ft_posting_f
  UNION ALL SELECT 'ft_posting_f', 'debet_account_rk', 'null', count(*) FILTER (WHERE debet_account_rk IS NULL) FROM ft_posting_f
  UNION ALL SELECT 'ft_balance_f', 'on_date', 'null', count(*) FILTER (WHERE on_date IS NULL) FROM ft_balance_f
  UNION ALL SELECT 'ft_balance_f', 'account_rk', 'null', count(*) FILTER (WHERE account_rk IS NULL) FROM ft_balance_f
  UNION ALL SELECT 'md_account_d', 'data_actual_date', 'null', count(*) FILTER (WHERE data_actual_date IS NULL) FROM md_account_d
  UNION ALL SELECT 'md_account_d', 'data_actual_end_date', 'null', count(*) FILTER (WHERE data_actual_end_date IS NULL) FROM md_account_d
  UNION ALL SELECT 'md_account_d', 'account_rk', 'null', count(*) FILTER (WHERE account_rk IS NULL) FROM md_account_d
  UNION ALL SELECT 'md_account_d', 'account_number', 'null', count(*) FILTER (WHERE account_number IS NULL OR account_number = '') FROM md_account_d
  UNION ALL SELECT 'md_account_d', 'char_type', 'null', count(*) FILTER (WHERE char_type IS NULL OR char_type = '') FROM md_account_d
  UNION ALL SELECT 'md_account_d', 'currency_rk', 'null', count(*) FILTER (WHERE currency_rk IS NULL) FROM md_account_d
  UNION ALL SELECT 'md_account_d', 'currency_code', 'null', count(*) FILTER (WHERE currency_code IS NULL OR currency_code = '') FROM md_account_d
  UNION ALL SELECT 'md_account_d', 'account_number', 'length', count(*) FILTER (WHERE length(account_number) > 20) FROM md_account_d
  UNION ALL SELECT 'md_account_d', 'char_type', 'length', count(*) FILTER (WHERE length(char_type) > 1) FROM md_account_d
  UNION ALL SELECT 'md_account_d', 'currency_code', 'length', count(*) FILTER (WHERE length(currency_code) > 3) FROM md_account_d
  UNION ALL SELECT 'md_currency_d', 'currency_rk', 'null', count(*) FILTER (WHERE currency_rk IS NULL) FROM md_currency_d
  UNION ALL SELECT 'md_currency_d', 'data_actual_date', 'null', count(*) FILTER (WHERE data_actual_date IS NULL) FROM md_currency_d
  UNION ALL SELECT 'md_currency_d', 'code_iso_char', 'length', count(*) FILTER (WHERE length(code_iso_char) > 3) FROM md_currency_d
  UNION ALL SELECT 'md_exchange_rate_d', 'data_actual_date', 'null', count(*) FILTER (WHERE data_actual_date IS NULL) FROM md_exchange_rate_d
  UNION ALL SELECT 'md_exchange_rate_d', 'currency_rk', 'null', count(*) FILTER (WHERE currency_rk IS NULL) FROM md_exchange_rate_d
  UNION ALL SELECT 'md_exchange_rate_d', 'code_iso_num', 'length', count(*) FILTER (WHERE length(code_iso_num) > 3) FROM md_exchange_rate_d
  UNION ALL SELECT 'md_ledger_account_s', 'ledger1_account', 'null', count(*) FILTER (WHERE ledger1_account IS NULL) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'ledger_account', 'null', count(*) FILTER (WHERE ledger_account IS NULL) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'start_date', 'null', count(*) FILTER (WHERE start_date IS NULL) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'chapter', 'length', count(*) FILTER (WHERE length(chapter) > 1) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'chapter_name', 'length', count(*) FILTER (WHERE length(chapter_name) > 16) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'section_name', 'length', count(*) FILTER (WHERE length(section_name) > 22) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'subsection_name', 'length', count(*) FILTER (WHERE length(subsection_name) > 21) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'ledger1_account_name', 'length', count(*) FILTER (WHERE length(ledger1_account_name) > 47) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'ledger_account_name', 'length', count(*) FILTER (WHERE length(ledger_account_name) > 153) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'characteristic', 'length', count(*) FILTER (WHERE length(characteristic) > 1) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'pair_account', 'length', count(*) FILTER (WHERE length(pair_account) > 5) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'min_term', 'length', count(*) FILTER (WHERE length(min_term) > 1) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'min_term_measure', 'length', count(*) FILTER (WHERE length(min_term_measure) > 1) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'max_term', 'length', count(*) FILTER (WHERE length(max_term) > 1) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'max_term_measure', 'length', count(*) FILTER (WHERE length(max_term_measure) > 1) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'ledger_acc_full_name_translit', 'length', count(*) FILTER (WHERE length(ledger_acc_full_name_translit) > 1) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'is_revaluation', 'length', count(*) FILTER (WHERE length(is_revaluation) > 1) FROM md_ledger_account_s
  UNION ALL SELECT 'md_ledger_account_s', 'is_correct', 'length', count(*) FILTER (WHERE length(is_correct) > 1) FROM md_ledger_account_s)
SELECT table_name, column_name, rule, violations FROM v WHERE violations > 0
