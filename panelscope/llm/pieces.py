"""Encoding texts into the pieces of a vocabulary file, and back.

A unigram model scores a segmentation by the sum of its pieces' log scores.
The sentencepiece library finds the best one with a Viterbi pass over a
double-array trie of the pieces; characters outside the vocabulary become
byte pieces, and a marker stands for each space, so decoding restores the text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from panelscope.llm.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
# Texts are encoded in groups of about this many characters.
GROUP_CHARS = 1 << 20


def unigram_model(path: str) -> bytes:
    """A unigram model over the pieces of a vocabulary file.

    A merge vocabulary lists its pieces by falling frequency and has ranks in
    place of log scores.  By Zipf's law the piece at rank r has a frequency
    proportional to 1/r, which gives the log scores used here; a file with
    unigram scores keeps them.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    if model.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.UNIGRAM:
        model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
        ranked = [p for p in model.pieces if p.type == kinds.NORMAL]
        total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
        for rank, piece in enumerate(ranked, 1):
            piece.score = -math.log(rank) - total
    return model.SerializeToString()


def with_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``documents`` and the pieces of ``text``.

    Adds ``pieces`` (ids in order), ``n_pieces``, ``n_byte_pieces`` and
    ``restored``: whether decoding the ids gives exactly the text.  A null or
    empty text has no pieces.  Columns of these names are replaced.
    """
    added = {"pieces": "array<int>", "n_pieces": "int", "n_byte_pieces": "int", "restored": "boolean"}
    kept = documents.drop(*added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = SentencePieceProcessor(model_proto=model)
        is_byte = [coder.is_byte(i) for i in range(coder.get_piece_size())]
        for batch in batches:
            for part in _groups(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = coder.encode(texts, num_threads=1)
                back = coder.decode(ids, num_threads=1)
                columns = [
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(map(len, ids), pa.int32()),
                    pa.array([sum(map(is_byte.__getitem__, x)) for x in ids], pa.int32()),
                    pa.array([a == b for a, b in zip(texts, back)]),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), *map(" ".join, added.items())])
    return kept.mapInArrow(encode, schema)


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a bounded number of characters, or one row."""
    start = size = 0
    for i, text in enumerate(batch.column("text")):
        length = len(text.as_py() or "")
        if i > start and size + length > GROUP_CHARS:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if batch.num_rows > start:
        yield batch.slice(start)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_pieces(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The pieces of every stored document."""
    model = unigram_model(vocabulary or default_vocabulary())
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pieces(documents, model).drop("text")
