"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "text_hash rows size count node component fingerprint start offset length piece kept keep_id text_sha256 "
    "toxic scores license paragraph range position draw part host cohort n_tokens rank score repeat"
).split()


def random_text(rng: Random, num_words: int, vocab_size: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with exact and near duplicates, shared passages, nulls, repeated ids and very long text."""
    rng = Random(7)
    originals = [
        random_text(rng, rng.choice([5, 12, 13, 14, 60, 400])) for _ in range(40)
    ]
    frequent_text = random_text(rng, 300)
    passage = random_text(rng, 55)
    long_text = random_text(rng, 40_000, 5000)
    texts = [
        *originals,
        *rng.choices(originals, k=15),
        *[frequent_text] * 20,
        *(apply_random_edits(rng, frequent_text, rng.randint(1, 3)) for _ in range(25)),
        *(
            f"{random_text(rng, 20)} {passage}\n{random_text(rng, 9)}"
            for _ in range(20)
        ),
        *(long_text, long_text, f"{long_text[:100_000]} {passage}"),
        *(
            None,
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "One  Two",
            "one two",
            "é " * 40,
            "É " * 40,
            "a b " * 30,
        ),
        *(
            "tab\tand\xa0no-break space \x1c \x00 😀 " * 6,
            "tab and\xa0no-break space \x1c \x00 😀\n" * 6,
        ),
    ]
    rows = list(
        zip(rng.sample(range(-50, 10**12, 10**9), len(texts)), texts, strict=True)
    )
    duplicate_id = rows[0][0]
    return [
        *rows,
        rows[3],
        rows[3],
        (duplicate_id, f"{passage} again"),
        (None, frequent_text),
        (None, random_text(rng, 30)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text[, source]) rows, adding columns with colliding names."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return with_colliding_columns(spark.createDataFrame(table))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("extra")))
