import datetime
import re
import unicodedata

from pyspark.sql import functions as F

from honeytrail.llm.pseudonyms import document_pseudonyms, pseudonym, pseudonymise

# Personal values made up for the tests, with right check digits.
VALUES = ["anna.bell@mail.example.org", "4539 1488 0343 6467", "4539148803436467", "DE89370400440532013000", "2024-02-29", "29.02.2024",
          "192.168.7.254", "(555) 123-4567", "+1 555-123-4567", "123-45-6789", "9dd3c80004c73dc9e548fee51b23b527780d4f20"]


def luhn(number: str) -> int:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", value)))


def pseudonyms(spark, values: list[str], key: str = "k") -> dict[str, str]:
    rows = spark.createDataFrame([(v,) for v in values], "v string").repartition(8)
    return dict(map(tuple, rows.select("v", pseudonym(F.col("v"), key)).collect()))


def test_formats_and_check_digits_stay(spark):
    found = pseudonyms(spark, VALUES)
    assert all(found[v] != v for v in VALUES)
    assert all(shape(found[v]) == shape(v) for v in VALUES if v.count(".") != 3 and len(v) != 40)
    assert found["anna.bell@mail.example.org"].endswith("@mail.example.org")
    assert luhn(found["4539148803436467"]) == luhn(found["4539 1488 0343 6467"]) == 0
    iban = found["DE89370400440532013000"]
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert all(0 <= int(part) < 256 for part in found["192.168.7.254"].split("."))
    assert re.fullmatch("[0-9a-f]{40}", found[VALUES[-1]])
    assert pseudonyms(spark, VALUES, "other key") != found


def test_addresses_in_any_alphabet(spark):
    """Mail addresses made up for the test: every letter moves within its alphabet, and none fall together."""
    names = ["анна.белл", "Łukasz", "jörg-müller", "δημήτρης7", "山田太郎", "김철수", "ANNA.Белл"]
    found = pseudonyms(spark, [f"{name}@mail.example.org" for name in names])
    for old, new in found.items():
        name, host = new.split("@")
        assert host == "mail.example.org" and name != old.split("@")[0] and len(new) == len(old)
        for a, b in zip(old, new):
            assert (a.isalpha(), a.isdigit(), unicodedata.name(a).split()[0]) == (b.isalpha(), b.isdigit(), unicodedata.name(b).split()[0])
    many = [f"{a}{b}@mail.example.org" for a in map(chr, range(0x430, 0x450)) for b in map(chr, range(0x430, 0x450))]
    assert len(set(pseudonyms(spark, many).values())) == len(many)


def test_key_from_the_session(spark, tmp_path, make_docs):
    make_docs([(1, "anna.bell@mail.example.org")]).write.parquet(str(tmp_path / "documents.parquet"))
    plain = document_pseudonyms(spark, str(tmp_path)).first().text
    spark.conf.set("honeytrail.pseudonyms.key", "made-up secret")
    try:
        assert document_pseudonyms(spark, str(tmp_path)).first().text not in (plain, "anna.bell@mail.example.org")
    finally:
        spark.conf.unset("honeytrail.pseudonyms.key")


def test_different_values_stay_different(spark):
    """All dates of thirty years and ten thousand numbers of one format: a permutation has no collisions."""
    days = [(datetime.date(1990, 1, 1) + datetime.timedelta(n)).isoformat() for n in range(11_000)]
    found = pseudonyms(spark, days)
    assert len(set(found.values())) == len(days)
    assert all(datetime.date.fromisoformat(v) for v in found.values())
    phones = [f"555-010-{n:04d}" for n in range(10_000)]
    assert len(set(pseudonyms(spark, phones).values())) == len(phones)


def test_values_in_texts_stay_linked(make_docs):
    text = "Call (555) 123-4567, write to anna.bell@mail.example.org; born 29.02.2024. Not 4539148803436468, 2023-02-29 or 1.2.3.400!"
    one, two = pseudonymise(make_docs([(1, text), (2, "Again: anna.bell@mail.example.org")]), "k").orderBy("doc_id").collect()
    assert (one.n_values, two.n_values) == (3, 1)
    mail = two.text.removeprefix("Again: ")
    assert mail in one.text and "anna" not in one.text
    assert one.text.endswith("Not 4539148803436468, 2023-02-29 or 1.2.3.400!") and shape(one.text) == shape(text)


def test_numbers_beside_each_other(make_docs):
    """Made-up card and account numbers with right check digits; whatever stands beside them, none stays."""
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4539148803436467", "3782 822463 10005"]
    ibans = ["DE89 3704 0044 0532 0130 00", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947", "DE89370400440532013000"]
    others = ["97.51.17.173", "2024-02-29", "(555) 123-4567", "555-123-4567", "123-45-6789", "anna.bell@mail.example.org"]
    plain = ["12/27", "2027", "12", "EUR", "7"]
    pairs = [(a, b) for a in cards + ibans for b in cards + ibans + others + plain]
    pairs += [(b, a) for a, b in pairs if b in others + plain]
    found = {r.doc_id: r for r in pseudonymise(make_docs([(i, f"{a} {b}") for i, (a, b) in enumerate(pairs)]), "k").collect()}
    alone = {r.text: r.new for r in pseudonymise(make_docs([(1, v) for v in cards + ibans + others + plain]).selectExpr("text", "text AS old"), "k")
             .selectExpr("old AS text", "text AS new").collect()}
    assert all(alone[v] != v for v in cards + ibans + others)
    wrong = [(pair, found[i].text) for i, pair in enumerate(pairs) if found[i].text != " ".join(alone[v] for v in pair)]
    assert not wrong


def test_odd_documents(make_docs, odd_docs):
    found = pseudonymise(odd_docs, "k")
    assert sorted(found.columns) == sorted(odd_docs.columns)
    before = dict(odd_docs.select("doc_id", "text").collect())
    assert dict(found.select("doc_id", "text").collect()) == before
    assert found.filter("n_values != 0").count() == 0
    many = pseudonymise(make_docs([(1, "on 2020-01-01 " * 20_000)]), "k").first()
    assert many.n_values == 20_000 and len(set(many.text.split())) == 2
    assert pseudonymise(make_docs([]), "k").count() == 0


def test_no_python_in_the_plan(spark, data_dir):
    plan = document_pseudonyms(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
