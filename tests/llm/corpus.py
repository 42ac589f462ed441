"""Small test corpora. All texts, including toxic and corrupted samples, are synthetic."""

import random
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.traffic import frame

SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """closest count data digest fingerprint group_size hash keep_id kept leaks length
    offset prediction row_key rows score sequence_id spans start ticket token_ids""".split()

# Characters that commonly break splitting, case mapping, normalization or tokenization.
_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x00.,'1aé中😀ΣİßÉ́\u0085  　▁\U0010fffd",
    *["  ", " " * 9, "\r\n", "'s", "The", "!!", "é", "<s>", "<|endoftext|>", "tion"],
]
_SYLLABLES = "ba be ko ki lu la mi mo nu na pe po ra ri su so ta te vi vo".split()


def generate_text(
    seed: object, n_words: int, syllables: Iterable[str] = _SYLLABLES
) -> str:
    rng, syllables = random.Random(str(seed)), list(syllables)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(count)
    ]


@cache
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null IDs and texts, empty and very long texts, duplicate rows and IDs."""
    return [
        (5, None),
        (-3, ""),
        (4, " \n\t"),
        (9, "?!"),
        (2**62, "one"),
        (7, "Two WORDS"),
        (8, "two words"),
        (10, "É"),
        (11, "é"),
        (None, generate_text("no id", 30)),
        (None, generate_text("no id either", 30)),
        (None, "two words"),
        *[(12, generate_text("repeated", 40))] * 3,
        (13, generate_text("reused id", 40)),
        (13, generate_text("reused id again", 40)),
        (14, generate_text("long", 70_000)),
        (15, "x" * 20_000),
        *enumerate(generate_edge_case_texts(30), 100),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that test for name collisions."""
    extra_columns = {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    return frame(spark, rows, SCHEMA).repartition(3).withColumns(extra_columns)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
