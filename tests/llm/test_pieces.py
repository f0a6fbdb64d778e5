import os

import pytest

from panelscope.llm.pieces import default_vocabulary, unigram_model, with_pieces
from tests.llm.conftest import DOCUMENTS

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")


def test_decoding_restores_texts(spark, odd_documents, no_documents):
    model = unigram_model(default_vocabulary())
    rows = with_pieces(odd_documents, model).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.restored for r in rows)
    assert [r.n_pieces for r in rows if not r.text] == [0, 0]
    assert with_pieces(no_documents, model).count() == 0
    # Columns of the same names are replaced.
    assert with_pieces(with_pieces(odd_documents, model), model).columns == with_pieces(odd_documents, model).columns


def test_best_segmentation_and_byte_fallback(spark):
    """Compares with a plain search over all segmentations."""
    import sentencepiece

    model = unigram_model(default_vocabulary())
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    scores = {coder.id_to_piece(i): coder.get_score(i) for i in range(3 + 256, coder.get_piece_size())}
    texts = ["the better transformation", "unbelievable things", "ᚠ rune", "a" * 50_000]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    found = {r.doc_id: r for r in with_pieces(df, model).collect()}
    for i, text in enumerate(texts[:2]):
        marked = "▁" + text.replace(" ", "▁")
        best = [0.0] + [float("-inf")] * len(marked)
        for end in range(1, len(marked) + 1):
            best[end] = max(best[s] + scores.get(marked[s:end], float("-inf")) for s in range(end))
        assert sum(coder.get_score(p) for p in found[i].pieces) == pytest.approx(best[-1], rel=1e-5)
    assert found[2].n_byte_pieces == 3 and all(r.restored for r in found.values())
