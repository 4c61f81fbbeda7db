"""IP addresses as strings of bits, so that networks are prefixes.

An address becomes ``4`` or ``6`` for its family and then 32 or 128 characters ``0`` and ``1``.  An
IPv6 address that holds an IPv4 one (``::ffff:0:0/96``) counts as that IPv4 address.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DOTTED = rf"{_BYTE}(?:\.{_BYTE}){{3}}"
_MAPPED = "0" * 80 + "1" * 16


def _bits(number: Column, base: int, width: int) -> Column:
    return F.lpad(F.conv(number, base, 2), width, "0")


def _dotted_bits(text: Column) -> Column:
    return F.array_join(F.transform(F.split(text, r"\."), lambda n: _bits(n, 10, 8)), "")


def address_bits(text: Column) -> Column:
    """Family and bits of an address; NULL for any other text."""
    last = F.regexp_extract(text, rf"^[0-9A-Fa-f:]*:({_DOTTED})\z", 1)
    tail = _dotted_bits(last)
    as_groups = F.concat_ws(":", *[F.lower(F.conv(F.substring(tail, at, 16), 2, 16)) for at in (1, 17)])
    whole = F.when(last != "", F.concat(F.regexp_replace(text, rf"{_DOTTED}\z", ""), as_groups)).otherwise(text)
    halves = F.split(whole, "::")
    groups = [F.filter(F.split(F.coalesce(F.get(halves, F.lit(i)), F.lit("")), ":"), lambda g: g != "") for i in (0, 1)]
    missing = 8 - F.size(groups[0]) - F.size(groups[1])
    filled = F.concat(groups[0], F.array_repeat(F.lit("0"), F.greatest(missing, F.lit(0))), groups[1])
    # At most one "::", which stands for at least one group; no other empty group, and none over four digits.
    shape = whole.rlike(r"^(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})*)?(?:::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})*)?)?\z")
    fits = F.when(F.size(halves) == 2, missing >= 1).otherwise(missing == 0)
    long = F.array_join(F.transform(filled, lambda g: _bits(g, 16, 16)), "")
    six = F.when(long.startswith(_MAPPED), F.concat(F.lit("4"), F.substring(long, 97, 32))).otherwise(F.concat(F.lit("6"), long))
    return F.when(text.rlike(rf"^{_DOTTED}\z"), F.concat(F.lit("4"), _dotted_bits(text))).when(shape & fits & (whole != ""), six)


def network_text(prefix: Column) -> Column:
    """A network as ``address/length``, IPv6 in its shortest lower-case form."""
    four = F.rpad(F.substring(prefix, 2, 32), 32, "0")
    dotted = F.concat_ws(".", *[F.conv(F.substring(four, at, 8), 2, 10) for at in range(1, 33, 8)])
    six = F.rpad(F.substring(prefix, 2, 128), 128, "0")
    groups = F.concat_ws(":", *[F.lower(F.conv(F.substring(six, at, 16), 2, 16)) for at in range(1, 129, 16)])
    # The longest run of two or more zero groups, the first of equals, becomes "::".
    runs = [(rf"^(.*?)(?:^|:)0(?::0){{{n - 1}}}(?::|\z)(.*)\z", n) for n in range(8, 1, -1)]
    short = reduce(lambda rest, run: F.when(groups.rlike(run[0]), F.regexp_replace(groups, run[0], "$1::$2")).otherwise(rest), reversed(runs), groups)
    return F.concat(F.when(F.substring(prefix, 1, 1) == "4", dotted).otherwise(short), F.lit("/"), (F.length(prefix) - 1).cast("string"))
