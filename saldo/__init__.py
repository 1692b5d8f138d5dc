"""saldo: bank-ledger marts on Spark.

Loads ledger extracts (postings, balance snapshots, accounts, currencies,
exchange rates, chart of ledger accounts), derives daily account turnover and
running balances in own currency and roubles, rolls them up into the Form 101
statement of balances and turnovers, and exports / re-imports that report.
Every transform is a DataFrame plan; jobs in ``saldo.plans`` write the marts.
"""

__version__ = "0.1.0"
