"""Column expressions for parsing and formatting phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollbook import codes
from tollbook.functions.records import blank_to_null


def dialled_number(called: Column) -> Column:
    """Return a raw record's called number without the trunk prefix."""
    return _drop_trunk_prefix(called, F.length(called))


def strip_trunk_prefix(called: Column) -> Column:
    """Strip the trunk prefix from a staged record's called number.

    Any payer suffix is preserved and excluded from the length check.
    """
    number = F.substring_index(called, codes.PAYER_SEPARATOR, 1)
    return _drop_trunk_prefix(called, F.length(number))


def format_called_number(
    called: Column, phone: Column, account: Column, is_incoming: Column
) -> Column:
    """Format the called number for the billing system, given a phone and its account.

    Incoming records use the account as the called number. If the account differs from the phone,
    the phone is appended, because the account overwrites its column and quotas are per phone.
    """
    number = F.coalesce(F.when(is_incoming, account), called)
    with_payer = F.concat(
        F.coalesce(number, F.lit("")), F.lit(codes.PAYER_SEPARATOR), phone
    )
    return F.when(account != phone, with_payer).otherwise(number)


def paying_phone(called: Column, account: Column) -> Column:
    """Return the phone whose quotas a staged SMS consumes: the payer suffix, else the account."""
    payer_suffix = F.substring_index(called, codes.PAYER_SEPARATOR[-1], -1)
    return blank_to_null(
        F.when(called.contains(codes.PAYER_SEPARATOR), payer_suffix).otherwise(account)
    )


def _drop_trunk_prefix(text: Column, length: Column) -> Column:
    has_prefix = text.startswith(codes.TRUNK_PREFIX) & (
        length >= codes.TRUNK_NUMBER_LENGTH
    )
    return F.when(
        has_prefix, F.substr(text, F.lit(len(codes.TRUNK_PREFIX) + 1))
    ).otherwise(text)
