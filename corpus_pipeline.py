"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns. See
the operators' docstrings for how nulls, empty texts and duplicate rows are handled. Empty input
produces empty output, and extra columns pass through regardless of their names.

No stage moderates content, so toxic documents are retained. To exclude them, filter with
`tossup.llm.toxicity` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.llm.jaccard_join import JaccardJoin
from tossup.llm.jobs import build_mix_plan, build_packing_manifest, surrogate_key
from tossup.llm.mixing import repeat_rows
from tossup.llm.quality_rules import filter_by_rules
from tossup.llm.surrogates import replace_entities
from tossup.sources.archive import read_table
from tossup.sources.scratch import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts fail as too short."""
    return filter_by_rules(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster."""
    return JaccardJoin().keep_one(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with surrogates and update ``n_chars``, keeping all rows."""
    replaced_df = replace_entities(docs, surrogate_key(spark))
    row = F.col("row")
    if "n_chars" in docs.columns:
        updated_n_chars = F.when(F.size("replacements") > 0, F.length("row.text"))
        row = row.withField("n_chars", updated_n_chars.otherwise(F.col("row.n_chars")))
    return replaced_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    return repeat_rows(build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences; repeated documents are packed once per copy."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_junk),
    ("jaccard_join", drop_near_copies),
    ("pii_surrogates", replace_personal_data),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
