"""The corpus pipeline on a small table."""

from __future__ import annotations

import corpus_pipeline


def test_all_stages(spark, sf001):
    labels = {row.doc_id: row for row in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = corpus_pipeline.run(spark, sf001).collect()
    kept = {row.doc_id for row in rows}
    assert rows and all(row.intact and row.n_tokens == len(row.token_ids) for row in rows)
    assert not any(labels[k].quality == 0 for k in kept if k in labels)
    toxic = [k for k, row in labels.items() if row.toxic]
    assert len(kept & set(toxic)) <= 0.05 * len(toxic)
