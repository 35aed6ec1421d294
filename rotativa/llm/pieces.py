"""Encodes texts into the ids of a SentencePiece BPE model, and decodes ids back into text.

Pair merging has a useful property: the encoding of a text's prefix is the encoding of a shorter
prefix plus one piece, and only one piece fits. So a table with the last piece of every prefix
holds the whole encoding. An automaton finds the pieces that end at each character; of these, the
one that stays apart from the piece before it goes into the table. The ids are then read from the
table backwards. Time grows with the length of the text, however long its words are.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import math
import re
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Encoded parts and tested pairs that each Python worker remembers; results don't depend on it.
REMEMBERED = 200_000
ROWS_AT_A_TIME = 200
_NEVER = -math.inf

codecs.register_error("one-mark-a-byte", lambda error: ("�" * (error.end - error.start), error.end))


class _Remembered(dict):
    """A function's results by argument: always the latest ones, and up to twice as many."""

    def __init__(self, function: Callable[[str], bytes], latest: int):
        super().__init__()
        self.function, self.latest, self.older = function, latest, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key) or self.function(key)
        if len(self) >= self.latest:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class PieceCodec:
    """One model's encoder and decoder, for models with byte fallback and no user-defined symbols."""

    def __init__(self, model_file: str):
        self.model = model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.id_of = {model.id_to_piece(i): i for i in ids if i not in special}
        self.worth = {piece: model.get_score(i) for piece, i in self.id_of.items()}
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError(f"{model_file} has no byte pieces to fall back on")

        surfaces = {i: bytes([byte]) for byte, i in self.byte_ids.items()}
        surfaces |= {i: piece.replace(SPACE, " ").encode() for piece, i in self.id_of.items()}
        surfaces |= {i: b"" if model.is_control(i) else " ⁇ ".encode() for i in special - surfaces.keys()}
        self.surfaces = [surfaces[i] for i in ids]
        self.silent = {i for i in ids if model.is_control(i)}
        # a text gets a space in front, which decoding takes off again
        self.marked = {i for piece, i in self.id_of.items() if piece.startswith(SPACE)} if model.normalize("a") != "a" else set()

        self.steps = functools.lru_cache(maxsize=None)(self._steps)
        self.longer = ahocorasick.Automaton()
        for piece in self.id_of:
            if len(piece) > 1 and self.steps(piece):
                self.longer.add_word(piece, piece)
        self.longer.make_automaton()
        self.part = self._part_pattern()
        self.parts = _Remembered(self._part_ids, REMEMBERED)
        self.stay_apart = functools.lru_cache(maxsize=REMEMBERED)(self._stay_apart)

    def _part_pattern(self) -> re.Pattern:
        """Parts of a text that no piece reaches across: mostly words with the space before them."""
        longer = [piece for piece in self.id_of if len(piece) > 1]
        joined = "".join(map(re.escape, sorted(set("".join(longer)) - {SPACE})))
        if any(SPACE in piece.lstrip(SPACE) for piece in longer):
            return re.compile(f"[{SPACE}{joined}]+|.", re.DOTALL)
        return re.compile(f"{SPACE}*[{joined}]+|{SPACE}+|.", re.DOTALL)

    def _steps(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How a piece grows from its characters: each merge's worth, then the first and last symbol.

        None if merging its characters doesn't end in this piece.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            worth, left = max((self.worth.get(a + b, _NEVER), -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if worth == _NEVER:
                return None
            symbols[-left:2 - left] = [symbols[-left] + symbols[1 - left]]
            steps.append((worth, symbols[0], symbols[-1]))
        return [*steps, (_NEVER, piece, piece)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the two pieces, merged up side by side, never merge across their border.

        The merge with the highest worth comes first, and of equals the leftmost.
        """
        left_steps, right_steps = self.steps(left), self.steps(right)
        end, start, i, j = left[-1], right[0], 0, 0
        while True:
            left_worth, right_worth = left_steps[i][0], right_steps[j][0]
            across = self.worth.get(end + start, _NEVER)
            if across > left_worth and across >= right_worth:
                return False
            if left_worth == right_worth == _NEVER:
                return True
            if left_worth >= right_worth:
                end, i = left_steps[i][2], i + 1
            else:
                start, j = right_steps[j][1], j + 1

    def _part_ids(self, part: str) -> bytes:
        last = list(part)  # the last piece of each prefix: one character, unless a longer piece fits
        settled, apart, id_of = -1, self.stay_apart, self.id_of
        for at, piece in self.longer.iter(part):
            if at != settled:
                before = at - len(piece)
                if before < 0 or apart(last[before], piece):
                    last[at] = piece
                    settled = at
        ids, at = array("i"), len(part) - 1
        while at >= 0:
            piece = last[at]
            if piece in id_of:
                ids.append(id_of[piece])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(piece.encode()))
            at -= len(piece)
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin and end ids."""
        parts = self.part.findall(self.model.normalize(text))
        return np.frombuffer(b"".join(map(self.parts.__getitem__, parts)), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are no UTF-8 become U+FFFD one by one."""
        runs = [list(run) for silent, run in itertools.groupby(ids, self.silent.__contains__) if not silent]
        text = "".join(b"".join(map(self.surfaces.__getitem__, run)).decode("utf-8", "one-mark-a-byte") for run in runs)
        return text[1:] if runs and runs[0][0] in self.marked else text


@functools.lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The model's codec, built once in each worker."""
    return PieceCodec(model_file)


def piece_ids(text: Column, model_file: str) -> Column:
    """The ids of each text (array of int), equal to those of the sentencepiece library.

    Null and empty texts have no ids. ``model_file`` must be readable on every executor.
    """

    @pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([codec(model_file).encode(text or "") for text in texts], dtype=object)

    return encoded(text)


def text_of_pieces(ids: Column, model_file: str) -> Column:
    """The text of each array of ids; a null or empty array gives an empty text."""

    @pandas_udf("string")
    def decoded(arrays: pd.Series) -> pd.Series:
        return pd.Series([codec(model_file).decode(() if own is None else own.tolist()) for own in arrays], dtype=object)

    return decoded(ids)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded): the ids of every text, and the text that they give again.

    Both are made in one pass over a few texts at a time, so memory stays bounded by the longest text.
    Null texts count as empty; repeated rows are encoded one by one; an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_A_TIME):
                rows = batch.slice(at, ROWS_AT_A_TIME)
                ids = [own.encode(text.as_py() or "") for text in rows["text"]]
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                decoded = [own.decode(found.tolist()) for found in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
