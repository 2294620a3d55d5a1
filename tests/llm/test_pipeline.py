from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import plans_stored_by, collect_rows
from tossup.llm import jaccard_join
from tossup.sources.scratch import materialize


def test_each_stage_transforms_corpus_with_edge_cases(spark, table):
    # The spam, duplicates, personal details and password are synthetic test data.
    rows = [
        (i, generate_prose(200, i), f"source {i % 3}") for i in range(30)
    ] + make_edge_case_rows(3000)
    rows += [
        (100, "buy " * 50, "web"),
        (101, generate_prose(200, 1), "web"),
        (102, generate_prose(200, 2) + " and more", "web"),
        (
            103,
            generate_prose(80, 103)
            + " ask Bob Quill at bob@example.org for pwd=madeup12",
            "a source",
        ),
    ]
    docs_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, rows))
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    _, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = stage_dfs
    id_counts = [
        Counter(i for (i,) in collect_rows(df.select("doc_id")))
        for df in (filtered_df, deduplicated_df, redacted_df, mixed_df)
    ]
    assert id_counts[0] == Counter(
        [*range(30), 101, 102, 103, 9004, 9005, 9006, 9006, 9006, None]
    )
    assert id_counts[1] == id_counts[2] == id_counts[0] - Counter([101, 102, 9006])
    assert (
        redacted_df.filter(
            "text RLIKE 'Quill|bob@|madeup' OR n_chars != length(text)"
        ).count()
        == 0
    )
    assert id_counts[3][103] == 2 and id_counts[3] <= id_counts[2] + id_counts[2]
    assert (
        Counter(
            i for (i,) in collect_rows(packed_df.filter("start = 0").select("doc_id"))
        )
        == id_counts[3]
    )


def test_empty_corpus_returns_no_sequences(spark, table, tmp_path):
    table(DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_duplicate_removal_avoids_broadcasts_of_unknown_size(spark, table):
    docs_df = table(
        DOCUMENT_SCHEMA,
        [(i, f"{generate_prose(100, i // 2)} {i}", "s") for i in range(6)],
    )
    original_conf = dict(spark.conf.getAll)
    with plans_stored_by(jaccard_join) as plans:
        deduplicated_df = corpus_pipeline.drop_near_copies(spark, docs_df, "")
    assert sorted(collect_rows(deduplicated_df.select("doc_id"))) == [(0,), (2,), (4,)]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    assert dict(spark.conf.getAll) == original_conf
