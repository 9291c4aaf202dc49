"""Tokenize and detokenize a corpus with a SentencePiece model.

Both operations are row-level and need no shuffle. The model is serialized with the tasks, and each
Python worker builds its lookup tables once.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.llm.corpus import pack_rows, unpack_rows
from trayline.llm.pieces import PieceModel
from trayline.llm.workers import to_list_array, prepare_workers, iter_text_blocks
from trayline.sources.locations import HadoopPath

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the IDs decode to ``text``).

    ``model_path`` can be any path Spark can read and defaults to ``DEFAULT_MODEL`` under
    ``$TOKENIZER_DIR``. Token IDs match SentencePiece's output without BOS/EOS tokens, with one
    exception: a literal U+2581 (SentencePiece's whitespace marker) is encoded as byte tokens so
    that it does not decode to a space.

    Null text is treated as empty and yields no tokens. Rows are encoded independently, so document
    IDs and duplicates have no effect. Text is never truncated, other columns are preserved, and
    empty input yields empty output.
    """
    model_file = _read_model(docs.sparkSession, model_path)

    @F.arrow_udf("token_ids array<int>, n_tokens bigint, round_trips boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _load_model(model_file)
        for texts in batches:
            for block in iter_text_blocks(texts):
                yield _encode(model, texts[block].fill_null(""))

    encoded_df = pack_rows(docs, encoded=encode("text")).select("*", "encoded.*")
    return unpack_rows(encoded_df, "token_ids", "n_tokens", "round_trips")


def decode_documents(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null array decodes to null.

    Control tokens are skipped. Unknown IDs, null IDs and invalid UTF-8 bytes become U+FFFD.
    """
    model_file = _read_model(encoded_df.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(_load_model(model_file), token_ids)

    return encoded_df.withColumn("text", decode("token_ids"))


def _read_model(spark: SparkSession, model_path: str | None) -> bytes:
    if model_path is None:
        model_path = (
            f"file:{Path(os.environ['TOKENIZER_DIR'], DEFAULT_MODEL).absolute()}"
        )
    model_file = HadoopPath(spark, model_path).read_bytes()
    _load_model(model_file)
    prepare_workers(spark)
    return model_file


@lru_cache(maxsize=1)
def _load_model(model_file: bytes) -> PieceModel:
    return PieceModel(model_file)


def _encode(model: PieceModel, texts: pa.Array) -> pa.StructArray:
    encoded = [
        np.frombuffer(model.encode(text), np.int32) for text in texts.to_pylist()
    ]
    token_counts = np.array([len(ids) for ids in encoded], np.int64)
    token_ids = to_list_array(np.concatenate(encoded), token_counts)
    round_trips = pc.equal(_decode_token_ids(model, token_ids), texts)
    return pa.StructArray.from_arrays(
        [token_ids, token_counts, round_trips], ["token_ids", "n_tokens", "round_trips"]
    )


def _decode_token_ids(model: PieceModel, token_ids: pa.Array) -> pa.Array:
    unknown_id = len(model.spellings)
    vocab = pa.array([*model.spellings, "\N{REPLACEMENT CHARACTER}".encode()])
    ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
    pieces = vocab.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    token_counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    joined = pc.binary_join(to_list_array(pieces, token_counts), b"").to_pylist()
    texts = [
        text.decode(errors="replace").removeprefix(model.prefix) for text in joined
    ]
    return pa.array(
        texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
    )
