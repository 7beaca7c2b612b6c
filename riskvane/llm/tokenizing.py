"""SentencePiece encoding and decoding of whole columns. Nothing is shuffled."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskvane.llm.batches import split_by_size
from riskvane.llm.documents import unwrap_rows, wrap_rows
from riskvane.llm.piece_lattice import Segmenter
from riskvane.llm.piece_model import CONTROL, SPACE, UNKNOWN, PieceModel

_IDS_PER_BATCH = 2**19


class _Decoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = pa.array(
            [model.surface(number) for number in range(len(model.pieces))], pa.binary()
        )

    def decode(self, lists: pa.ListArray) -> pa.Array:
        flat = lists.flatten().fill_null(-1).to_numpy()
        flat = np.where(
            (flat >= 0) & (flat < len(self._surfaces)),
            flat,
            self._model.kinds.index(UNKNOWN),
        )
        ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())
        spelt = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, ends), self._surfaces.take(flat)), b""
        )
        texts = [
            data[self._prefix_length(ids) :].decode(errors="replace")
            for data, ids in zip(spelt.to_pylist(), np.split(flat, ends))
        ]
        return pa.array(
            texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _prefix_length(self, ids: np.ndarray) -> int:
        model = self._model
        first = next(
            (model.pieces[number] for number in ids if model.kinds[number] != CONTROL),
            "",
        )
        return int(
            first.startswith(SPACE)
            and (model.add_dummy_prefix or model.remove_extra_spaces)
        )


def tokenize(
    docs: DataFrame,
    model: PieceModel,
    *,
    batch_bytes: int = 3 * 2**20,
    text_col: str = "text"
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip`: whether decoding the ids gives the text back.

    No start or end marks are added. Every row is encoded whole, however long or often repeated. An empty
    text has no ids, and a null one null ids and 0 tokens. The round trip fails only where the model loses
    information: the space mark U+2581 comes back as a space, and some models drop repeated spaces.

    A task encodes `batch_bytes` of text at once. Smaller batches need less memory and more time.
    """

    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(model)
        decoder = _Decoder(model)
        for batch in batches:
            for data in split_by_size(batch, pc.binary_length(batch), batch_bytes):
                ids = segmenter.encode(
                    [
                        (value or b"").decode(errors="replace")
                        for value in data.to_pylist()
                    ]
                )
                round_trip = pc.equal(
                    decoder.decode(ids).cast(data.type), data
                ).fill_null(True)
                ids = pa.ListArray.from_arrays(
                    ids.offsets, ids.values, mask=data.is_null()
                )
                yield pa.StructArray.from_arrays(
                    [ids, round_trip], ["ids", "round_trip"]
                )

    encode = F.arrow_udf(encode_pieces, "struct<ids array<int>, round_trip boolean>")
    added = {
        "token_ids": F.col("encoded.ids"),
        "n_tokens": F.coalesce(F.array_size("encoded.ids"), F.lit(0)).cast("long"),
        "round_trip": F.col("encoded.round_trip"),
    }
    return unwrap_rows(
        wrap_rows(docs, encoded=encode(F.col(text_col).cast("binary"))), added
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """The text that piece ids spell. Null gives null.

    Control pieces spell nothing. An id that is null or outside the vocabulary is the unknown piece, and
    byte pieces that form no character give U+FFFD.
    """

    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for batch in batches:
            yield from map(
                decoder.decode,
                split_by_size(batch, pc.list_value_length(batch), _IDS_PER_BATCH),
            )

    return F.arrow_udf(decode_pieces, "string")(ids)
