"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockhour.literals import literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ren tu sa vel no di pra est um or fi ga".split()


def prose(
    seed: object, n_words: int = 120, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of ID, text, language and source."""
    return literal_table(
        spark, [(*row, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with a single language and source, and IDs starting at 0."""
    return documents(
        spark, [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)]
    )


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    """Collect rows sorted by their unique ID."""
    return sorted(df.collect(), key=lambda row: row[id_col])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a documents DataFrame of edge cases.

    Covers nulls in every column; empty, malformed and very long texts; duplicates; and column
    name collisions.
    """
    rows = [
        (1, prose(1), "xx", "web"),
        (1, prose(1), "xx", "web"),
        (2, prose(1), "yy", "web"),
        (3, None, None, None),
        (4, "", "", ""),
        (5, " \n\t?", "xx", "web"),
        (6, prose(6, 100_000), "xx", None),
        (7, "x" * 200_000, None, "web"),
        (None, prose(8), "yy", "books"),
        (None, None, None, None),
    ]
    # This text is deliberately invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 9L, string(X'61FF20C3'), 'xx', 'web', bigint(null)"
    )
    col_names = "row_key document group x size key copies kept spans score bits label ids words n"
    colliding_cols = dict.fromkeys(col_names.split(), lit("clash"))
    return documents(spark, rows).union(malformed_df).withColumns(colliding_cols)
