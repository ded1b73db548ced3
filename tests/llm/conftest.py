import random

import pytest


@pytest.fixture(scope="session")
def rows():
    """Made-up documents: copies, near copies, shared passages, odd and empty texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120).split(" "), text(30)
    out = [None, "", "  \n\t ", "one", "One", "two words", "é ß 中文 \x1c x", text(5000)]
    for _ in range(30):
        near = list(base)
        for at in rng.sample(range(120), rng.randint(0, 5)):
            near[at] = word()
        out.append(" ".join(near))
    out += [f"{text(40)} {passage}\n{text(rng.randint(0, 60))}" for _ in range(20)]
    out += [out[-1], out[-1].upper(), f"{passage} {passage}", text(19), text(20), "a " * 200, "b\n" * 50, text(80), text(80)]
    return list(enumerate(out))


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents as a table with extra columns, some named like those that operators add."""
    data = [(i, t, "x", i, 1.5) for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, label string, n_words long, score double").repartition(3, "doc_id").checkpoint()
