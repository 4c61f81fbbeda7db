"""Personal values replaced by keyed pseudonyms of the same format, with SQL functions only.

A value becomes a list of symbols, each with the number of symbols its place allows: 10 for a digit,
26 for a letter, 256 for a part of an address, 1 for what stays.  A Feistel network permutes the
symbols that can move: in each round every second one moves on by a keyed hash of the others.  Each value so has
one pseudonym of its own format everywhere, and equal values stay linked across documents.

Numbers with check digits count only if these are right, and the pseudonyms' are right as well;
dates are real dates that map to real dates.

Card and account numbers are often printed in groups of four, and then nothing but the check digits tells
where one ends and a number beside it begins.  Such a run of groups is found as a whole and cut up afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from honeytrail.sources import read_table

ROUNDS = 10
# Java patterns of each kind of value, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![0-9A-Za-z])",
    "date": r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9])",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "phone": r"(?<![0-9+])(?:\+?[0-9]{1,3}[ -]?)?(?:\([0-9]{3}\)[ -]?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{4}[ -][0-9]{5}[ -][0-9]{6}"
            r"|[0-9]{4}[ -][0-9]{4}[ -][0-9]{5}|62[0-9]{4}[ -][0-9]{13})(?![0-9])",
}
# The same kinds in groups of four, and a run of such groups, which no other value is part of.
GROUPED = {"iban": "[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,4})?", "card": "[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3})?"}
OTHER = "|".join(f"(?:{p})" for p in (PATTERNS | {"phone": "[0-9]{3}-[0-9]{3}-[0-9]{4}(?![0-9])"}).values())
RUN = (rf"(?<![0-9A-Za-z])(?:[A-Z]{{2}}[0-9]{{2}}|[0-9]{{4}})(?:[ -](?!{OTHER})[A-Z0-9]{{4}}(?![0-9A-Za-z])){{2,}}+"
       rf"(?:[ -](?!{OTHER})[A-Z0-9]{{1,3}}(?![0-9A-Za-z]))?")
ANY = "|".join(f"(?:{p})" for p in [*PATTERNS.values(), RUN])
# Groups and separators of the longest and the shortest number in groups of four: 34 letters and digits, and 15.
LONGEST, SHORTEST = 17, 7
# Dates of 200 times 365 days from this one on are permuted among themselves.
FIRST_DAY, YEARS, DAYS = "1900-01-01", 200, 365
# Unbroken runs of letters beyond a-z, each from its first to its last; a letter of a mail address moves within its run.
LETTERS = ["ÀÖ", "ØÞ", "ßö", "øÿ", "Āſ", "ΑΡ", "ΣΩ", "αω", "АЯ", "ая", "ѐџ", "ԱՖ", "աֆ", "את", "ؠي", "अह", "กะ", "აჺ", "ぁゖ", "ァヺ", "一鿿", "가힣"]
KEY_SETTING = "honeytrail.pseudonyms.key"


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check sum of a card number; a right number's is a multiple of 10."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def _mod97(iban: Column) -> Column:
    """The remainder that checks a bank account number: 1 if it is right."""
    turned = F.split(F.replace(F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4)), F.lit(" "), F.lit("")), "")
    return F.aggregate(turned, F.lit(0), lambda rest, c: F.when(c.between("0", "9"), rest * 10 + F.ascii(c) - 48)
                       .otherwise(rest * 100 + F.ascii(c) - 55) % 97)


def _date(value: Column) -> Column:
    """The date written in either form; NULL if there is no such day."""
    return F.coalesce(F.try_to_date(value, "yyyy-MM-dd"), F.try_to_date(value, "dd.MM.yyyy"))


def _kind(value: Column) -> Column:
    """What a match is, or NULL if its check fails."""
    day = F.datediff(_date(value), F.lit(FIRST_DAY).cast("date"))
    checks = {
        "iban": lambda: _mod97(value) == 1,
        "date": lambda: day.between(0, YEARS * DAYS - 1),
        "address": lambda: F.forall(F.split(value, r"\."), lambda part: part.cast("int") <= 255),
        "social": lambda: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        "card": lambda: _luhn(_digits(value)) % 10 == 0,
    }
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        valid = checks[name]() if name in checks else F.lit(True)
        kind = F.when(value.rlike(f"^(?:{pattern}|{GROUPED.get(name, pattern)})$"), F.when(valid, F.lit(name))).otherwise(kind)
    return kind


def _parts(found: Column) -> Column:
    """A match cut into values and what stands between them; only a run of groups has more than one part.

    From each group on, the longest number with right check digits counts.
    """

    def cut(pieces: Column) -> Column:
        def upto(i: Column, n: Column) -> Column:
            return F.array_join(F.slice(pieces, i + 1, n), "")

        def step(done: Column, i: Column) -> Column:
            lengths = F.filter(F.array(*map(F.lit, range(LONGEST, SHORTEST - 1, -2))), lambda n: _kind(upto(i, n)).isNotNull())
            return F.when(i < done.next, done).otherwise(_let(F.coalesce(F.get(lengths, F.lit(0)), F.lit(1)), lambda n: F.struct(
                (i + n).alias("next"), F.concat(done.parts, F.array(upto(i, n))).alias("parts"))))

        start = F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(F.sequence(F.lit(0), F.size(pieces) - 1), start, step, lambda done: done.parts)

    return F.when(found.rlike(f"^(?:{RUN})$"), _let(F.split(found, "(?<=[ -])|(?=[ -])"), cut)).otherwise(F.array(found))


def _run(c: Column, told) -> Column:
    """``told(first, last)``, as code points, of the run of letters that ``c`` belongs to; NULL if there is none."""
    found = F
    for first, last in LETTERS:
        found = found.when(c.between(first, last), F.lit(told(ord(first), ord(last))))
    return F.when(c >= LETTERS[0][0], found.otherwise(F.lit(None)))


def _symbols(v: Column, kind: Column) -> Column:
    """Symbols ``s`` of a value with the number ``m`` that each place allows."""

    def pair(s: Column, m: Column | int) -> Column:
        return F.struct(s.cast("int").alias("s"), (m if isinstance(m, Column) else F.lit(m)).cast("int").alias("m"))

    day = F.datediff(_date(v), F.lit(FIRST_DAY).cast("date"))
    # Places that stay: a mail domain, a phone's country code, and check digits, which are worked out again.
    first = F.when(kind == "iban", 4).when(kind == "phone", F.length(F.regexp_extract(v, r"^\+?[0-9]{1,3}[ -]?(?=\(|[0-9]{3}-[0-9]{3}-)", 0))).otherwise(0)
    last = F.when(kind == "email", F.instr(v, "@") - 1).when(kind == "card", F.length(v) - 1).otherwise(F.length(v))
    letters = F.when(kind == "secret", 6).otherwise(26)

    def letter(c: Column, i: Column) -> Column:
        moves = (i >= first) & (i < last)
        return (F.when(moves & c.rlike("^[0-9]$"), pair(F.ascii(c) - 48, 10)).when(moves & c.rlike("^[a-z]$"), pair(F.ascii(c) - 97, letters))
                .when(moves & c.rlike("^[A-Z]$"), pair(F.ascii(c) - 65, letters))
                .when(moves & _run(c, lambda first, _: first).isNotNull(),
                      pair(F.ascii(c) - _run(c, lambda first, _: first), _run(c, lambda first, last: last - first + 1)))
                .otherwise(pair(F.lit(0), 1)))

    return (F.when(kind == "date", F.array(pair(F.floor(day / DAYS), YEARS), pair(day % DAYS, DAYS)))
            .when(kind == "address", F.transform(F.split(v, r"\."), lambda part: pair(part, 256)))
            .otherwise(F.transform(F.split(v, ""), letter)))


def _permuted(symbols: Column, key: str) -> Column:
    """The symbols after all rounds of the network."""

    def one_round(now: Column, r: Column) -> Column:
        others = F.array_join(F.transform(F.filter(now, lambda x, i: i % 2 != r % 2), lambda x: F.concat_ws("/", x.s, x.m)), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), r, others, F.lit(key)), 256)

        def move(x: Column, i: Column, digest: Column) -> Column:
            by = F.conv(F.substr(digest, i * 5 % 53 + 1, F.lit(11)), 16, 10).cast("bigint")
            return F.struct(F.when(i % 2 == r % 2, (x.s + by) % x.m).otherwise(x.s).cast("int").alias("s"), x.m.alias("m"))

        return _let(digest, lambda d: F.transform(now, lambda x, i: move(x, i, d)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), symbols, one_round)


def _filled(v: Column, symbols: Column, moved: Column) -> Column:
    """The value with ``moved`` in the places that can move, in the case of the letters there."""
    places = F.zip_with(F.split(v, ""), symbols, lambda c, x: F.struct(c.alias("c"), x.m.alias("m")))

    def add(done: Column, place: Column) -> Column:
        new = F.get(moved, done.k).s
        beyond = F.decode(F.unhex(F.lpad(F.hex(new + _run(place.c, lambda first, _: first)), 4, "0")), "UTF-16BE")
        letter = (F.when(place.c.between("0", "9"), F.char(new + 48)).when(place.c.between("a", "z"), F.char(new + 97))
                  .when(place.c.between("A", "Z"), F.char(new + 65)).otherwise(beyond))
        return F.struct(F.concat(done.t, F.when(place.m == 1, place.c).otherwise(letter)).alias("t"),
                        (done.k + F.when(place.m == 1, 0).otherwise(1)).alias("k"))

    return F.aggregate(places, F.struct(F.lit("").alias("t"), F.lit(0).alias("k")), add, lambda done: done.t)


def _written(v: Column, kind: Column, symbols: Column, moved: Column) -> Column:
    """The moved symbols in the format of the value, with its check digits put right."""
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), moved[0].s * DAYS + moved[1].s)
    plain = _filled(v, symbols, moved)
    card = _let(plain, lambda t: F.concat(F.substr(t, F.lit(1), F.length(t) - 1), (
        (10 - _luhn(F.concat(_digits(F.substr(t, F.lit(1), F.length(t) - 1)), F.lit("0"))) % 10) % 10).cast("string")))
    iban = _let(plain, lambda t: F.concat(F.substring(t, 1, 2), F.lpad(
        (98 - _mod97(F.concat(F.substring(t, 1, 2), F.lit("00"), F.substr(t, F.lit(5))))).cast("string"), 2, "0"), F.substr(t, F.lit(5))))
    return (F.when(kind == "date", F.when(v.contains("-"), F.date_format(day, "yyyy-MM-dd")).otherwise(F.date_format(day, "dd.MM.yyyy")))
            .when(kind == "address", F.array_join(F.transform(moved, lambda x: x.s.cast("string")), "."))
            .when(kind == "card", card).when(kind == "iban", iban).otherwise(plain))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value whose check fails stays as it is."""
    return _let(F.struct(value.alias("v"), _kind(value).alias("kind")), lambda x: F.when(x.kind.isNull(), x.v).otherwise(
        _let(_symbols(x.v, x.kind), lambda symbols: _let(_permuted(F.filter(symbols, lambda s: s.m > 1), key),
                                                         lambda moved: _written(x.v, x.kind, symbols, moved)))))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """All columns of ``docs`` with the personal values in ``text`` replaced, and ``n_values``, their number.

    Texts without such values, empty ones and NULL stay as they are.  A column named ``n_values`` is
    replaced.  Everything happens within a row, so nothing is shuffled.
    """
    text = F.col("text")
    may = text.rlike("[0-9@]")
    gaps = F.split(text, ANY, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), _parts)
    # The text before each part; there is none between the parts of one match.
    before = F.flatten(F.zip_with(gaps, values, lambda gap, parts: F.when(parts.isNull(), F.array(gap)).otherwise(
        F.transform(parts, lambda _, i: F.when(i == 0, gap).otherwise("")))))
    names = [c for c in docs.columns if c != "n_values"]
    joined = _let(_let(F.flatten(values), lambda old: F.struct(old.alias("old"), F.transform(old, lambda v: pseudonym(v, key)).alias("new"))), lambda x: F.struct(
        F.array_join(F.zip_with(before, x.new, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "").alias("text"),
        F.size(F.filter(F.zip_with(x.old, x.new, lambda old, new: old != new), lambda changed: changed)).alias("n")))
    done = docs.select(*names, F.when(may, joined).alias("_done"))
    return done.select(*[F.coalesce("_done.text", "text").alias("text") if c == "text" else c for c in names],
                       F.coalesce("_done.n", F.lit(0)).alias("n_values"))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced.

    Whoever knows the key can undo this: set a secret one as ``honeytrail.pseudonyms.key`` in the session.
    Without it the key is the word ``documents``, which hides nothing from readers of this code.
    """
    return pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), spark.conf.get(KEY_SETTING, "documents"))
