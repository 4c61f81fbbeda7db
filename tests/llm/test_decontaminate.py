import random

from honeytrail.llm import decontaminate
from honeytrail.llm.decontaminate import Item, find_leaks, plain


def least_distance(item: str, text: str) -> int:
    """Edit distance of ``item`` to the closest part of ``text``, by the plain table of all prefixes."""
    row = list(range(len(item) + 1))
    least = row[-1]
    for letter in text:
        new = [0]
        for i, own in enumerate(item):
            new.append(min(row[i] + (own != letter), row[i + 1] + 1, new[-1] + 1))
        row = new
        least = min(least, row[-1])
    return least


def edited(text: str, edits: int, rng: random.Random) -> str:
    letters = list(text)
    for _ in range(edits):
        at = rng.randint(0, len(letters))
        letters[at : at + 1] = rng.choice([[], ["q"], [*letters[at : at + 1], "q"]])
    return "".join(letters)


def test_bit_parallel_distance_is_exact():
    rng = random.Random(2)
    for _ in range(300):
        item = "".join(rng.choices("abc ", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc ", k=rng.randint(0, 60))) + edited(item, rng.randint(0, 5), rng)
        assert Item(item, 0.07).distance(text) == least_distance(item, text)


def test_all_leaks_within_the_budget_are_found(spark, make_docs, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60)]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, sentence(rng.randint(8, 40))) for i in range(12)] + [(50, "short one")]
    rows = []
    for i in range(60):
        text = edited(rng.choice(items)[1], rng.randint(0, 14), rng)
        rows.append((i, f"{sentence(20)}\n {text.upper() if i % 3 else text}  {sentence(rng.randint(0, 20))}"))
    rows += [(100, " SHORT\tone "), (101, "a short one inside"), (102, "a short ones inside"), (103, "ashort one")]
    expected = {(d, i, least_distance(plain(t), plain(text))) for d, text in rows for i, t in items if len(t) >= 32}
    expected = {x for x in expected if x[2] <= int(len(plain(dict(items)[x[1]])) * 0.07)} | {(100, 50, 0), (101, 50, 0)}
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert {tuple(r) for r in find_leaks(make_docs(rows), benchmark).collect()} == expected
    monkeypatch.setattr(decontaminate, "PASS_CHARACTERS", 300)  # several passes find the same
    assert {tuple(r) for r in find_leaks(make_docs(rows), benchmark).collect()} == expected


def test_odd_documents_and_items(spark, make_docs, odd_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "word"), (4, "lorem ipsum dolor sit amet lorem ipsum"), (5, "WORD"), (5, "WORD")],
                                  "item_id bigint, text string")
    found = sorted(map(tuple, find_leaks(odd_docs, items).distinct().collect()), key=str)
    assert found == sorted([(4, None, 0), (5, None, 0), (4, 5, 0), (5, 5, 0), (8, 4, 0)], key=str)
    assert find_leaks(make_docs([]), items).count() == 0
    assert find_leaks(odd_docs, items.limit(0)).count() == 0


def test_short_questions_inside_longer_texts(spark, make_docs):
    items = spark.createDataFrame([(1, "What is 2 + 2?"), (2, "Paris"), (3, "水的沸点是多少")], "item_id bigint, text string")
    docs = make_docs([(1, "Quiz: what is  2 + 2? Four."), (2, "Paris is a city"), (3, "paris"), (4, "请问水的沸点是多少度"), (5, "somewhat is 2 + 2?")])
    assert sorted(map(tuple, find_leaks(docs, items).collect())) == [(1, 1, 0), (3, 2, 0), (4, 3, 0)]
