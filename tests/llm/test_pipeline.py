"""The whole corpus pipeline over a small table."""

from __future__ import annotations

import corpus_pipeline
from mailyield.llm.simhash import near_duplicates


def test_pipeline_packs_one_document_of_each_group(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pieces = corpus_pipeline.run(spark, folder).collect()
    packed: dict[int, list] = {}
    for piece in pieces:
        packed.setdefault(piece.doc_id, []).append(piece)
    for own in packed.values():
        own.sort(key=lambda piece: piece.start)
        assert [piece.start for piece in own] == [sum(piece.length for piece in own[:i]) for i in range(len(own))]
        assert sum(piece.length for piece in own) == own[0].doc_tokens
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    copies = {row.doc_id for row in near_duplicates(docs).where("doc_id <> component_id").collect()}
    assert copies and not copies & set(packed)
    # Clean documents stay: all but the copies and the texts without a language.
    assert len(packed) > 0.9 * (docs.count() - len(copies))
