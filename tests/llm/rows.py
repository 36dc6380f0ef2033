"""Small document tables that the tests build."""

import random

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty kelp lagoon maple north ocean pearl quartz river stone tide".split()


def prose(seed: int, n_words: int) -> str:
    """Words in an order that the seed fixes, three sentences to a line."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n_words)]
    return " ".join(w + (".\n" if i % 24 == 23 else ".") * (i % 8 == 7) for i, w in enumerate(words)).replace("\n ", "\n")


def documents(spark, rows, extra: str = ""):
    """A ``documents`` table of ``(doc_id, text)``; ``extra`` names one more column, which holds its row's number."""
    full = [(i, t, "en", "web", len(t) if t is not None else None, n) for n, (i, t) in enumerate(rows)]
    df = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, extra long")
    return df.withColumnRenamed("extra", extra) if extra else df.drop("extra")


#: Rows that every operator has to stand: null and empty texts, a repeated row, a null id, white space, one very long word.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "two words"), (5, "x" * 50_000), (6, "ß é 漢字 😀 <|im_end|>")]
