import os

import pytest

import corpus_pipeline
from panelscope.llm.pieces import default_vocabulary
from tests.conftest import data_root

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")


def test_stages_over_stored_and_odd_rows(spark, odd_documents, no_documents):
    folder = os.path.join(data_root(), "sf0.001")
    assert os.path.exists(default_vocabulary())
    for docs in (odd_documents, no_documents):
        columns = docs.columns
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            docs = stage(spark, docs, folder)
            assert docs.columns == columns or i == len(corpus_pipeline.STAGES) - 1
        assert docs.count() >= 0
    result = corpus_pipeline.run(spark, folder)
    assert result.count() > 0 and result.where("not restored").count() == 0
