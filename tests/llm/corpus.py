"""Helpers for building small synthetic test corpora."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import frame

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "tag",
    "row",
    "line",
    "lines",
    "deleted",
    "start",
    "size",
    "count",
    "score",
    "key",
    "cell",
    "a.b",
)


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose column name collisions."""
    df = frame(spark, StructType.fromDDL(schema), records).repartition(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", records)


class TextGenerator:
    """Generates synthetic text with a Zipf-like word frequency distribution."""

    def __init__(self, seed: int, alphabet: str = string.ascii_lowercase) -> None:
        self.random = random.Random(seed)
        lengths = sorted(self.random.randint(2, 9) for _ in range(3000))
        self._vocabulary = [
            "".join(self.random.choices(alphabet, k=length)) for length in lengths
        ]

    def words(self, num_words: int) -> list[str]:
        return [
            self._vocabulary[int(3000 ** self.random.random())]
            for _ in range(num_words)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def prose(self, num_sentences: int) -> str:
        return " ".join(
            f"{self.text(self.random.randint(4, 16)).capitalize()}."
            for _ in range(num_sentences)
        )

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            pos = self.random.randrange(len(words))
            words[pos : pos + self.random.randint(0, 1)] = self.words(1)
        return " ".join(words)
