"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

TextRows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "anchor best block component_id copies count doc end host kept label node planned priority "
    "rate root score seed size slice spans start target verdict weight window"
).split()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and ``extra_schema`` columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("x") for name in CLASHING_COLUMNS if name not in df.columns}
    )


class Writer:
    """Generates synthetic text from random words over an alphabet."""

    def __init__(
        self, seed: int, letters: str = "abcdefghijklmnop", vocabulary: int = 800
    ) -> None:
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(letters, k=self.random.randint(2, 8)))
            for _ in range(vocabulary)
        ]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def prose(self, num_sentences: int) -> str:
        return " ".join(
            f"{self.text(self.random.randint(4, 12))}." for _ in range(num_sentences)
        )

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with random word substitutions, deletions and insertions."""
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.random.randrange(len(words))
            words[index : index + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            )
        return " ".join(words)

    def numbered(self, texts: Iterable[str | None]) -> TextRows:
        """Assign each text a unique random ID. IDs span negative values and exceed 32 bits."""
        texts = list(texts)
        ids = self.random.sample(range(-len(texts), 2 * len(texts)), len(texts))
        return [(base_id << 33, text) for base_id, text in zip(ids, texts)]

    def patchwork(self, count: int, passage_words: int) -> list[str]:
        """Build texts from slices of shared passages, so duplicate spans overlap in varied ways."""
        passages = [self.words(passage_words) for _ in range(4)]
        texts = []
        for _ in range(count):
            words: list[str] = []
            for _ in range(self.random.randint(1, 4)):
                start, end = sorted(self.random.sample(range(passage_words + 1), 2))
                words += self.random.choice(passages)[start:end]
                words += self.words(self.random.randint(0, 3))
            texts.append(" ".join(words))
        return texts
