"""Jobs that run the corpus operators with production settings on ``<table>.parquet`` tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.llm.importance import fit_log_ratios, resample, compute_importance_weights
from tossup.llm.jaccard_join import JaccardJoin
from tossup.llm.language_id import fit_languages, identify_languages
from tossup.llm.mixing import cyclic_weights, plan_mix
from tossup.llm.packing import pack
from tossup.llm.quality_classifier import fit_quality, score_quality
from tossup.llm.quality_rules import BASE_RULES, apply_rules
from tossup.llm.secret_scan import (
    find_candidates,
    fit_secret_filter,
    classify_candidates,
)
from tossup.llm.substring_dedup import remove_duplicate_substrings
from tossup.llm.surrogates import replace_entities
from tossup.llm.token_alignment import align_tokens
from tossup.llm.tokens import tokenize_into_pieces
from tossup.llm.toxicity import fit_lexicon, score_toxicity
from tossup.llm.vector_search import quantize, top_inner_products
from tossup.sources.archive import read_table

DECISION_THRESHOLD = 0.3
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SURROGATE_KEY_SETTING = "spark.tossup.surrogates.secret"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and line counts, failed rules and ``kept`` flag."""
    results = apply_rules(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return results.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed.alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability with a network trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_quality(
        docs, _read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return _with_prediction(score_quality(docs, model), is_held_out)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    lexicon = fit_lexicon(
        docs, _read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _with_prediction(score_toxicity(docs, lexicon), is_held_out)


def secret_scan(spark: SparkSession, data_dir: str, labelled: DataFrame) -> DataFrame:
    """Find candidate credentials and classify them with a forest trained on ``labelled`` findings.

    A document's source is used as its path. Values are output only as SHA-256 hashes.
    """
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "source AS path", "text"
    )
    return classify_candidates(
        find_candidates(docs), fit_secret_filter(labelled)
    ).select(
        "doc_id",
        "rule",
        "start",
        F.length("value").cast("long").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        "score",
        "is_secret",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return per-document statistics.

    A duplicated passage of short words can fall below that length, so ``n_shared_words`` also
    counts the words in passages of more than 50 words that appear in another document.
    """
    docs = read_table(spark, data_dir, "documents")
    n_shared_expr = (
        "aggregate(shared, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_duplicate_substrings(docs, min_length=400, shared_words=51).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.expr(n_shared_expr).alias("n_shared_words"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours by inner product for every hundredth embedding."""
    vector = quantize(F.col("embedding"), scale=1024).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and credentials replaced, and the replacement count."""
    replaced = replace_entities(
        read_table(spark, data_dir, "documents"), surrogate_key(spark)
    )
    return replaced.select(
        "row.doc_id", "row.text", F.size("replacements").alias("n_replaced")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to the training mix, and its source's target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = build_mix_plan(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return plan.select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and report the corpus frequency of its links.

    Tokenizers are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    files = [_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZER_FILES]
    digest = F.expr("if(groups = '', '', sha2(groups, 256)) AS groups_sha256")
    alignment = align_tokens(
        read_table(spark, data_dir, "documents"), *files, keep=[digest]
    )
    return alignment.documents.selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_groups AS n_links",
        "n_best",
        "count_sum",
        "kept.*",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language with a word-level CRF trained on two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        F.size("spans").cast("long").alias("n_spans"),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in a 25% sample."""
    docs = read_table(spark, data_dir, "documents")
    log_ratios = fit_log_ratios(docs, read_table(spark, data_dir, "benchmark"))
    ranked = resample(
        compute_importance_weights(docs, log_ratios), share=0.25, min_words=20, seed=7
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's PII surrogate secret. Override the public default for real data."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "not a secret")


def build_mix_plan(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Plan a mix with cyclic source weights 5, 2, 1, a 150% word budget and at most two epochs."""
    return plan_mix(
        docs, cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2, carry=carry
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer = _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_into_pieces(docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_LENGTH)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_LENGTH,
    )


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _with_prediction(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
