import random
from collections import Counter

from honeytrail.llm import repeats
from honeytrail.llm.repeats import remove_repeats


def left_over(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    """The same by counting every window of all texts."""
    split = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    found = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if count[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = [w for i, w in enumerate(words) if i not in gone]
        found.append((len(words), len(gone), b" ".join(kept).decode()))
    return found


def check(docs, window):
    rows = sorted(docs.select("doc_id", "text").collect(), key=str)
    expected = sorted((r.doc_id, *left) for r, left in zip(rows, left_over([r.text for r in rows], window)))
    found = sorted(map(tuple, remove_repeats(docs, window).collect()))
    assert found == expected
    return sum(r[2] for r in found)


def test_same_as_counting_all_windows(make_docs, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 5000)  # many buckets
    rng = random.Random(7)
    phrases = [" ".join(rng.choices("ab cde f ghi jkl é".split(), k=rng.randint(3, 60))) for _ in range(40)]
    texts = [rng.choice([" ", "\n", "\t "]).join(rng.choices(phrases, k=rng.randint(1, 8))) for _ in range(150)]
    docs = make_docs(enumerate(texts)).repartition(4)
    for window in (1, 6, 35):
        assert check(docs, window) > 0


def test_passage_within_one_document_and_overlaps(make_docs):
    words = [f"w{i}" for i in range(60)]
    twice = " ".join(words + ["between"] + words[5:50])
    assert check(make_docs([(1, twice), (2, " ".join(words[:34])), (3, " ".join(["x"] * 40))]), 35) == 90 + 40


def test_odd_documents(make_docs, odd_docs):
    assert check(odd_docs, 35) == 100_000
    repeated = odd_docs.unionByName(odd_docs)
    assert check(repeated, 2) > 200_000
    assert remove_repeats(make_docs([])).count() == 0
