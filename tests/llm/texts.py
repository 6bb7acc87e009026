"""Small documents that the tests build, all of them made up."""

import random

ODD = ["", None, "a", "\n", "x" * 3000, "É é\n" * 3, " \n\n x \n x\n x", "a b a b a b a b", "🙂 👩‍👩‍👧 　 日本語のテキスト 12", "nul\x00byte \x1c\x85b", "ΑΣ ΟΔΟΣ. İstanbul ßtraße don't I'VE"]


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def documents(spark, texts, first: int = 0, **columns):
    """A documents table with the texts and columns whose names clash with working names of the operators."""
    rows = [(first + k, text, "clash", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, row int")


def empty(spark):
    return documents(spark, ["x"]).limit(0)


def lower_ascii(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)
