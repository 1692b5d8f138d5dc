"""Ledger vocabulary: account types, currency buckets and account-number parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account types, by code point: Cyrillic A (asset, grows by debit) and
# Cyrillic PE (liability, grows by credit). Latin "A" is not an asset.
ASSET = "А"
LIABILITY = "П"

# Numeric currency codes of the rouble (old and new code).
ROUBLE_CODES = ("810", "643")

# Second-order ledger account = first five characters of the account number.
LEDGER_PREFIX_LENGTH = 5


def balance_sign(char_type: Column) -> Column:
    """+1 for asset accounts, -1 for liability accounts, NULL for anything else."""
    return (F.when(char_type == F.lit(ASSET), F.lit(1))
            .when(char_type == F.lit(LIABILITY), F.lit(-1)))


def ledger_prefix(account_number: Column) -> Column:
    """The second-order ledger account of an account number, as text."""
    return F.substring(account_number, 1, LEDGER_PREFIX_LENGTH)


def prefix_number(prefix: Column, what: str = "account number prefix") -> Column:
    """The prefix read as an integer; a non-numeric prefix fails the job."""
    as_int = prefix.try_cast("int")
    return F.when(prefix.isNotNull() & as_int.isNull(),
                  F.raise_error(F.concat(F.lit(f"non-numeric {what}: '"), prefix, F.lit("'")))
                  ).otherwise(as_int)


def is_rouble(currency_code: Column) -> Column:
    """True for rouble codes, False for other codes, NULL for a NULL code."""
    return currency_code.isin(*ROUBLE_CODES)
