"""Small corpora for testing the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from importlib import resources
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import run_sql

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    band block copies count cut draw group hash hashes kept key kind label length n_words node
    number offset parts place position rank row score size slice start target weight a.b
""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_FUNCTION_WORDS = "the of and to in is that for".split()


def generate_prose(n_words: int, seed: int) -> str:
    """Generate text from pseudowords and real function words, with sentence and line breaks."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for i in range(n_words)
    ]
    return "".join(
        w + rng.choices([" ", ". ", ".\n"], [40, 3, 1])[0] for w in words
    ).strip()


def make_edge_case_rows(long_doc_words: int = 30_000) -> list[tuple]:
    """Build documents with nulls per column, empty and long texts, and duplicate rows and IDs."""
    duplicate_row = (9006, generate_prose(90, 9006), "web")
    return [
        (9000, None, "web"),
        (9001, "", "web"),
        (9002, " \t\r\n\x0b\x0c ", None),
        (9003, "one", "books"),
        (9004, generate_prose(long_doc_words, 9004), "books"),
        (9005, "naïve 漢字 😀 é a b \x00 İ ß " + generate_prose(20, 9005), None),
        duplicate_row,
        duplicate_row,
        (9006, generate_prose(90, 9007), "web"),
        (None, generate_prose(60, 9008), "web"),
        (None, None, None),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def copy_with_flipped_labels(
    spark: SparkSession, data_dir: str, output_dir: Path, predicate: str
) -> str:
    """Symlink the documents and copy the labels, flipping those that match ``predicate``."""
    (output_dir / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flip_exprs = (
        f"if({predicate}, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", *flip_exprs
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def split_on_whitespace(text: str | None) -> list[str]:
    """Tokenize text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run an operator's reference SQL file in DuckDB and return the result."""
    return run_sql(
        (resources.files("tossup.llm") / "sql" / f"{query_name}.sql").read_text(),
        data_dir,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
