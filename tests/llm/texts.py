"""Small texts for the tests, built from few words so that much repeats; all of it is made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def odd_documents(seed: int = 1, count: int = 60) -> dict[int, str | None]:
    """Texts with copies, near copies, mixed scripts, odd spacing, empty and NULL ones."""
    rnd = random.Random(seed)
    words = ["The", "licence", "of", "dé", "漢字", "a", "#b", "|", "house", "stands"]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "a" * 350, 5: "▁ x\x0b"}
    for i in range(6, count):
        if i % 4 == 0:
            near = (texts[rnd.randrange(6, i)] if i > 8 else None) or "the house stands"
            texts[i] = near if i % 8 else near.replace("house", "HOUSE", 1) + " more"
        else:
            texts[i] = "".join(rnd.choice(words) + rnd.choice([" ", " ", "\n", "  ", ", "]) for _ in range(rnd.randrange(150)))
    return texts


def as_table(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """The texts with an extra column whose name operators might use themselves."""
    return spark.createDataFrame([(i, t, f"kept {i}") for i, t in texts.items()],
                                 "doc_id long, text string, repeats string").repartition(3)
