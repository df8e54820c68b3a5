"""Join keys for email addresses and phone numbers, from strict to lenient normalization.

Every key is null if the value cannot identify a contact, so that it never matches in a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadspring.functions import ColumnOrName, as_column

_EMAIL_PATTERN = r"\A([^@+]+)(?:\+[^@]*)?(@[^@]+)\z"


def crm_email_key(email: ColumnOrName = "email") -> Column:
    """Lowercase the address without trimming it, because the CRM does not trim either."""
    return F.when(as_column(email) != "", F.lower(email))


def normalize_key(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address or domain."""
    return crm_email_key(F.trim(text))


def normalize_email(email: ColumnOrName = "email") -> Column:
    """Normalize an address to ``name@host``: trim it, lowercase it and remove any ``+tag``.

    Returns null unless the address has exactly one ``@`` with a name before it and a host after it.
    """
    address = normalize_key(email)
    return F.when(
        address.rlike(_EMAIL_PATTERN), F.regexp_replace(address, _EMAIL_PATTERN, "$1$2")
    )


def normalize_phone(phone: ColumnOrName = "phone") -> Column:
    """Strip non-digits from a phone number; placeholders with no non-zero digit become null."""
    return F.when(
        as_column(phone).rlike("[1-9]"), F.regexp_replace(phone, "[^0-9]", "")
    )
