"""Validation rules that check whether an invoice line is a product sale to a known customer."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,3)"

CANCELLATION_PREFIX = "C"

# Stock codes for charges and adjustments. Most contain only letters (POST, DOT, AMAZONFEE)
# and match the pattern; the list covers those that also contain a digit or a space.
SERVICE_PATTERN = r"\A[A-Z]+\z"
SERVICE_CODES = ("BANK CHARGES", "C2", "TEST001", "TEST002")


def is_cancellation() -> Column:
    """Return whether the invoice number marks a cancellation. Never null."""
    invoice = F.col("invoice")
    return invoice.isNotNull() & invoice.startswith(CANCELLATION_PREFIX)


def is_service() -> Column:
    """Return whether the stock code is missing or a service code (case-insensitive). Never null."""
    code = F.col("stock_code")
    upper_code = F.upper(code)
    # Product codes start with a digit, so this check short-circuits the regex for nearly all lines.
    may_start_with_letter = code >= "A"
    is_service_code = upper_code.isin(*SERVICE_CODES) | upper_code.rlike(
        SERVICE_PATTERN
    )
    return code.isNull() | (may_start_with_letter & is_service_code)


def revenue() -> Column:
    """Return quantity times unit price as an exact decimal."""
    return (F.col("quantity") * F.col("price")).cast(MONEY)


def sum_money(amount: Column) -> Column:
    """Sum ``amount`` as an exact decimal, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def rejection_rules() -> dict[str, Column]:
    """Return the predicate for each rejection reason, in priority order. None evaluates to null."""
    return {
        "cancellation": is_cancellation(),
        "service": is_service(),
        "quantity": F.col("quantity").isNull() | (F.col("quantity") <= 0),
        "price": F.col("price").isNull() | (F.col("price") <= 0),
        "no_customer": F.col("customer_id").isNull(),
    }


def rejection_reason() -> Column:
    """Return the name of the first matching rejection rule, or null for a valid line."""
    return F.coalesce(
        *(F.when(predicate, name) for name, predicate in rejection_rules().items())
    )


def is_valid() -> Column:
    """Return whether no rejection rule matches. Catalyst splits this into pushed-down filters."""
    return ~reduce(or_, rejection_rules().values())
