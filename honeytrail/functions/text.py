"""Text expressions over attacker-written strings (kept exactly as sent)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_number(text: Column) -> Column:
    """The number that a text writes in decimal digits, NULL for any other text.

    A plain cast would also take ``NaN``, ``inf``, ``12d`` and hexadecimal numbers.
    """
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), text.try_cast("double"))


def credential_pair(username: Column, password: Column) -> Column:
    """``username:password`` as one string; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) propagates NULL, so pairs with a missing part
    are not counted, and ``('a:b', 'c')`` and ``('a', 'b:c')`` give the same text.
    """
    return F.concat(username, F.lit(":"), password)
