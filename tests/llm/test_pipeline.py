"""The pipeline's stages take each other's output, on the small corpus and on odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tenantlake.llm.tables import read_corpus


@pytest.mark.parametrize("folder", ["sf_tiny", "odd"])
def test_every_stage_works_on_what_the_last_one_kept(spark, request, folder):
    root = request.getfixturevalue(folder)
    docs = read_corpus(spark, root, "documents")
    ids = corpus_pipeline.run(spark, root)
    assert ids.where("not decodes").count() == 0
    assert 0 < ids.select("doc_id").distinct().count() < docs.count()


def test_an_empty_corpus_passes_through(spark, sf_tiny):
    docs = read_corpus(spark, sf_tiny, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_tiny)
    assert docs.count() == 0
