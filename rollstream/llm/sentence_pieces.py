"""Encoding with the merge rules of a SentencePiece BPE model, and decoding.

Merging takes the best pair of a whole text again and again.  The same ids come
from a search: starting at the left, take the longest piece that fits, and go
back to a shorter one where no piece can follow.  Two neighbours fit if merging
their joined text gives the same two pieces again.  A text has one encoding
only, so a position that failed once fails for good, and the search takes about
as many steps as there are pieces.

No piece has a space after another character, or a newline.  Words can therefore
be encoded one by one, and are remembered because they recur.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.llm.tables import documents, tokenizer_file

#: How the model writes a space.
SPACE = "▁"
TEXTS_AT_ONCE = 1000


class Pieces:
    """The vocabulary of a model: ``text`` and ``score`` of pieces that merges make, the ids of single bytes, and those of begin and end."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        apart = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in ids]
        self.ids = {library.id_to_piece(i): i for i in ids if not apart[i]}
        self.score = [library.get_score(i) for i in ids]
        # Byte pieces are written <0x00> to <0xFF>.
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = library.bos_id(), library.eos_id()
        # What each id decodes to; control ids give nothing.
        self.decoded = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.decoded[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.decoded[i] = bytes([b])


class PieceEncoder(dict):
    """Ids of texts as little-endian 32-bit integers; as a dict, those of the words seen lately.

    At most twice ``most`` words and ``most`` pairs of pieces are remembered.
    """

    def __init__(self, pieces: Pieces, most: int = 400_000):
        super().__init__()
        self.pieces, self.most, self.older, self.fits = pieces, most, {}, {}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces.ids):
            raise ValueError("words can't be encoded apart: a piece has a newline, or a space after another character")
        self.text = {i: p for p, i in pieces.ids.items()}
        self.alphabet = {p for p in pieces.ids if len(p) == 1}
        # Read backwards, the longest match that ends at a character is the longest piece that starts there.
        self.search = ahocorasick.Automaton()
        for piece, i in pieces.ids.items():
            self.search.add_word(piece[::-1], i)
        self.search.make_automaton()
        self.shorter = {
            i: next((pieces.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in pieces.ids), None)
            for p, i in pieces.ids.items()
        }

    def _merged(self, text: str) -> list[str]:
        """``text`` merged pair by pair: the best score first, then the leftmost."""
        parts = list(text)
        while True:
            pairs = [a + b for a, b in zip(parts, parts[1:])]
            found = [(-self.pieces.score[self.pieces.ids[p]], k) for k, p in enumerate(pairs) if p in self.pieces.ids]
            if not found:
                return parts
            _, k = min(found)
            parts[k : k + 2] = [pairs[k]]

    def _fit(self, left: int, right: int) -> bool:
        pair = left, right
        if pair not in self.fits:
            if len(self.fits) >= self.most:
                self.fits.clear()
            a, b = self.text[left], self.text[right]
            self.fits[pair] = self._merged(a + b) == [a, b]
        return self.fits[pair]

    def _known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces."""
        size = len(text)
        longest = [-1] * size
        for end, i in self.search.iter(text[::-1]):
            # The longest match at a place comes first.
            if longest[size - 1 - end] < 0:
                longest[size - 1 - end] = i
        failed, out, at, piece = 0, [], 0, longest[0]
        while True:
            end = at + len(self.text[piece])
            if not failed >> end & 1 and (not out or self._fit(out[-1], piece)):
                out.append(piece)
                if end == size:
                    return out
                at, piece = end, longest[end]
                continue
            piece = self.shorter[piece]
            while piece is None:
                failed |= 1 << at
                last = out.pop()
                at -= len(self.text[last])
                piece = self.shorter[last]

    def _any(self, text: str) -> list[int]:
        """Ids of a text; merges never cross a character that is no piece, which is written as its bytes."""
        ids = []
        for known, run in itertools.groupby(text, self.alphabet.__contains__):
            part = "".join(run)
            ids += self._known(part) if known else [self.pieces.byte_ids[b] for b in part.encode()]
        return ids

    def __missing__(self, word: str) -> bytes:
        """Ids of a space and ``word``, or of ``word`` alone if it begins a line."""
        found = self.older.get(word)
        if found is None:
            text = word.replace(" ", SPACE) if word.lstrip(" ")[:1] == "\n" else SPACE + word.replace(" ", SPACE)
            ids = self._known(text) if self.alphabet.issuperset(text) else self._any(text)
            found = np.array(ids, dtype="<u4").tobytes()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text between those of begin and end."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        text = text.replace(SPACE, " ")
        # A line begins a word of its own, before which the split takes one space away.
        words = text.replace("\n", " \n").split(" ") if text else []
        if "" in words:
            # Spaces before another space go with the word that follows them.
            words = _with_spaces(words)
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (self.pieces.begin, self.pieces.end))
        return b"".join([begin, *map(self.__getitem__, words), end])


def _with_spaces(words: list[str]) -> list[str]:
    out, spaces = [], ""
    for word in words:
        if word:
            out.append(spaces + word)
            spaces = ""
        else:
            spaces += " "
    # The last word's own space is not part of it.
    return [*out, spaces[1:]] if spaces else out


_encoders: dict[int, PieceEncoder] = {}


def shared_encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process for a model file's content."""
    key = hash(model)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(Pieces(model))
    return _encoders[key]


def read_model(tokenizers: str | None = None) -> bytes:
    with open(tokenizer_file("piece_bpe_32k.model", tokenizers), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ``ids`` (little-endian 32-bit integers) of every whole text, with the ids of begin and end.

    ``model`` is the content of a model file that adds a space before a text and
    changes nothing else in it.  Null and empty texts have the two ids alone.
    Names of control pieces in a text are ordinary text.  Every row gives one
    row, whatever its id; very long texts are encoded whole, word by word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = [encoder.encode(t or "") for t in some.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return rows.mapInArrow(run, "doc_id bigint, ids binary")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Rows of doc_id and ids with ``decoded``, the text that the ids stand for.

    The space that encoding put before the text is taken away again.  Bytes
    that are no UTF-8 become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared_encoder(shared.value).pieces.decoded
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = (np.frombuffer(i, dtype="<u4").tolist() for i in some.column("ids").to_pylist())
                joined = (b"".join(map(pieces.__getitem__, i)) for i in ids)
                texts = pa.array([t.removeprefix(b" ").decode(errors="replace") for t in joined], pa.string())
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("ids"), texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded string")


def encoded_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the ids of all stored documents and of the texts they decode to.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256.
    """
    model = read_model(tokenizers)
    decoded = decode_ids(encode_texts(documents(spark, base_dir), model), model)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
