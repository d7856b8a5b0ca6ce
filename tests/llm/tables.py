"""Small document tables made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, document string"


def words(chance: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{chance.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, lang="en", source="site"):
    """Rows with ids 0, 1, ... for the texts; two columns have names that the operators use themselves."""
    rows = [(i, t, lang, source, len(t or ""), 7, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def odd_texts(seed: int = 1) -> list[str | None]:
    """Texts that share passages, with null, empty, blank, one-word, repeated and very long ones."""
    chance = random.Random(seed)
    passage = words(chance, 30)
    plain = [words(chance, chance.randrange(1, 120)) for _ in range(20)]
    shared = [f"{words(chance, 9)} {passage[: chance.randrange(40, len(passage))]}\n{words(chance, 5)}" for _ in range(8)]
    return [None, "", " \t\n", "one", *plain, *shared, plain[3], plain[3], plain[5].upper(), words(chance, 20_000, 10**6), "a " * 3000, "éß你  x " * 9]
