"""SentencePiece BPE models: exact encoding by backtracking, and decoding.

Merging adjacent symbols by rank, as the model defines its encoding, gives the only split of
a text in which every two neighbouring pieces would come out again if just the two were
merged anew. The encoder looks for that split from left to right: it takes the longest piece
an Aho-Corasick automaton found at a position, checks it against the piece before, tries
shorter ones, and steps back when none fits. Positions from which no split succeeded are
marked in a bit field and not entered again. Each piece remembers what can follow it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.segments import CACHE_ENTRIES, CACHED_LENGTH, SegmentEncoder

SPACE = "▁"
_PAIR_CACHE = 1 << 19


class _Segments(dict):
    """Ids of the segments met; others are encoded when they are asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, segment: str) -> bytes:
        ids = self.encode(segment)
        if len(segment) <= CACHED_LENGTH:
            self[segment] = ids
        return ids


class _SegmentEncoder(SegmentEncoder):
    """Encodes segments one by one, which spares gathering the new ones of many texts first."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[str], bytes]):
        self.split, self.known = split, _Segments(encode)

    def ids(self, texts: list[str]) -> list[bytes]:
        known, split = self.known, self.split
        out = [b"".join(map(known.__getitem__, split(text))) for text in texts]
        if len(known) > CACHE_ENTRIES:
            known.clear()
        return out


class _Piece(dict):
    """A piece with its ids, and what can follow it: for the longest piece found there, the longest that fits."""

    __slots__ = ("codec", "ids", "size", "text")

    def __init__(self, codec: PieceCodec, text: str, ids: bytes):
        self.codec, self.text, self.size, self.ids = codec, text, len(text), ids

    def __missing__(self, longest: str) -> _Piece | None:
        found = self[longest] = self.codec.following(self.text, longest)
        return found


class PieceCodec:
    """Encoder and decoder of one model, given as the bytes of its file.

    Supports models that merge pieces (type BPE) and spell unknown characters in bytes.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.normalize = library.normalize
        self.special = {i for i in range(size) if library.is_control(i) or library.is_unknown(i)}
        self.byte_ids = {int(library.id_to_piece(i)[3:5], 16): i for i in range(size) if library.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no piece for every byte")
        self.ids = {
            library.id_to_piece(i): i for i in range(size)
            if i not in self.special and not library.is_byte(i) and not library.is_unused(i)
        }
        self.ranks = {p: -library.get_score(i) for p, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        # What to try after a piece: the longest one that it starts with, at last its first character.
        self.shorter = {}
        for piece in self.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, len(piece) - 1)
                self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), piece[0])
        self.automaton.make_automaton()
        self.start, self.met, self.pairs = _Piece(self, "", b""), {}, 0
        # Pieces reach across neither a space sign that ends a word nor a character that only stands alone.
        inner = {c for p in self.ids if len(p) > 1 for c in p}
        alone = "".join(re.escape(c) for c in "\n\r\t" if c not in inner)
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            cut = re.compile(".+", re.DOTALL)
        else:
            cut = re.compile(f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+" + (f"|[{alone}]" if alone else ""))
        self.encoder = _SegmentEncoder(lambda text: cut.findall(self.normalize(text)), self._encode)
        spelled = [b""] * size
        for piece, i in self.ids.items():
            spelled[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            spelled[i] = bytes([byte])
        spelled[library.unk_id()] = " ⁇ ".encode()
        self.spelled = spelled
        self.opening = {i for p, i in self.ids.items() if p.startswith(SPACE)} if self.normalize("a") != "a" else set()

    def merge(self, text: str) -> list[str]:
        """Merge the adjacent symbols of best rank, the leftmost first, until none is a piece."""
        parts, ranks = list(text), self.ranks
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                rank = ranks.get(parts[k] + parts[k + 1])
                if rank is not None and (best is None or rank < best):
                    best, at = rank, k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _compatible(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def following(self, before: str, piece: str) -> _Piece | None:
        """The longest piece that ``piece`` starts with and that can stand after ``before``."""
        while piece and not self._compatible(before, piece):
            piece = self.shorter.get(piece, "")
        self.pairs += 1
        if piece and piece not in self.met:
            known = [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
            self.met[piece] = _Piece(self, piece, array("i", known).tobytes())
        return self.met.get(piece)

    def _split(self, text: str) -> list[_Piece]:
        if self.pairs > _PAIR_CACHE:
            for piece in (self.start, *self.met.values()):
                piece.clear()
            self.met.clear()
            self.pairs = 0
        # Matches come by their end, so the longest one of each position is what stays.
        reach = {end - before_end: end + 1 for end, before_end in self.automaton.iter(text)}.get
        size, failed, before, pieces, at = len(text), 0, self.start, [], 0
        piece = text[: reach(0, 1)]
        while at < size:
            found = before[piece]
            if found is None:
                failed |= 1 << at
                last = pieces.pop()
                at -= last.size
                before, piece = pieces[-1] if pieces else self.start, self.shorter.get(last.text, "")
                continue
            end = at + found.size
            if failed and failed >> end & 1:
                piece = self.shorter.get(found.text, "")
                continue
            pieces.append(found)
            before, at = found, end
            piece = text[end : reach(end, end + 1)]
        return pieces

    def split(self, text: str) -> list[str]:
        """The model's pieces of a normalized text; characters without a piece stay single."""
        return [piece.text for piece in self._split(text)]

    def _encode(self, segment: str) -> bytes:
        return b"".join([piece.ids for piece in self._split(segment)])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encoder.ids([text])[0], np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that make no character become replacement signs."""
        raw = b"".join(map(self.spelled.__getitem__, ids))
        if ids and ids[0] in self.opening:
            raw = raw[1:]
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return self._decode_broken(ids)

    def _decode_broken(self, ids: list[int]) -> str:
        bytes_of, out, run = set(self.byte_ids.values()), [], b""
        for i in [*ids, None]:
            if i in bytes_of:
                run += self.spelled[i]
                continue
            while run:
                for n in (1, 2, 3, 4):
                    try:
                        out.append(run[:n].decode())
                        break
                    except UnicodeDecodeError:
                        continue
                else:
                    n = 1
                    out.append("�")
                run = run[n:]
            if i is not None:
                out.append(self.spelled[i].decode())
        text = "".join(out)
        return text[1:] if ids[0] in self.opening else text


@lru_cache(2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """The bytes of a model file, to be sent along with the tasks (a vocabulary is small)."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(texts: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``texts`` with the piece ids of each whole text, without begin and end signs.

    Null texts have no ids. Other columns stay; one named like ``ids`` is replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return _codec(shared.value).encoder.column(column)

    return texts.withColumn(ids, encode(F.col(f"`{text}`")))


def decode_pieces(tokens: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with the text that each list of ids spells; null lists give empty texts."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        edges = column.offsets.to_numpy() if column.null_count == 0 else None
        if edges is None:
            return pa.array([codec.decode(i or []) for i in column.to_pylist()], pa.string())
        values = column.values.to_numpy()
        return pa.array([codec.decode(values[a:b].tolist()) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.string())

    return tokens.withColumn(text, decode(F.col(f"`{ids}`")))
