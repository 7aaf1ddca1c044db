"""Well-formedness checks of member contact and identity fields.

Each check is an anchored regular expression evaluated by Spark; a NULL
field gives a NULL flag.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Mobile: 11 ASCII digits, first 1, second 3-9.
MOBILE_PATTERN = r"^1[3-9][0-9]{9}\z"
# E-mail: one '@', local part of letters, digits and . _ + -, domain of
# dot-separated labels ending in a label of at least two letters.
EMAIL_PATTERN = r"^(?i)[a-z0-9._+\-]+@([a-z0-9\-]+\.)+[a-z]{2,}\z"
# QQ number: 5 to 11 digits, no leading zero.
QQ_PATTERN = r"^[1-9][0-9]{4,10}\z"
# Identity card: 17 digits then a digit or X.
ID_CARD_PATTERN = r"^(?i)[0-9]{17}[0-9x]\z"
# User name: 4 to 20 letters (any script), digits or underscores.
USERNAME_PATTERN = r"^[\p{L}0-9_]{4,20}\z"

FIELD_PATTERNS = {
    "mobile": MOBILE_PATTERN,
    "email": EMAIL_PATTERN,
    "qq": QQ_PATTERN,
    "id_card": ID_CARD_PATTERN,
    "username": USERNAME_PATTERN,
}


def well_formed(c: Column, pattern: str) -> Column:
    return F.when(c.isNotNull(), c.rlike(pattern))
