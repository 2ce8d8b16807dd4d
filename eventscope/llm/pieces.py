"""SentencePiece encoding by a Viterbi search over an Aho-Corasick automaton, and decoding.

The automaton holds all pieces of a vocabulary. One pass over a word reports at each position every piece that
ends there, longest first; each extends the best split up to its start. The split with the highest sum of piece
scores wins. No piece holds a blank after other characters, so texts are split before each blank that follows one, and each
worker remembers the pieces of words it has met. Runs of blanks stay whole, as there are pieces for them. Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventscope.llm.texts import text_blocks

BLANK = "▁"
BLOCK_BYTES = 1 << 20
DECODED_ROWS = 500
MOST_REMEMBERED = 1 << 17
LONGEST_REMEMBERED = 64
UNKNOWN_PENALTY = 10.0

_WORD_END = re.compile(r"(?<=[^ ]) ")
_workers: dict[str, PieceModel] = {}


class PieceModel:
    """A SentencePiece vocabulary with scores, read from a ``.model`` file."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.automaton = ahocorasick.Automaton()
        self.byte_ids, self.bytes_of, lowest = {}, [], 0.0
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                score = model.get_score(i)
                lowest = min(lowest, score)
                self.automaton.add_word(piece, (len(piece), score, i))
                self.bytes_of.append(piece.replace(BLANK, " ").encode())
        self.automaton.make_automaton()
        self.unknown_score = lowest - UNKNOWN_PENALTY
        self.unknown_id = model.unk_id()
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[int]:
        """Ids of the best-scoring pieces of ``text``, in which blanks are already marked."""
        n = len(text)
        best, back, reached = [0.0] + [None] * n, [None] * (n + 1), 0

        def reach(place: int) -> None:
            nonlocal reached
            while reached < place:
                reached += 1
                if best[reached] is None:  # no piece ends here
                    best[reached], back[reached] = best[reached - 1] + self.unknown_score, (reached - 1, -1)

        for last, (length, score, piece) in self.automaton.iter(text):
            start = last + 1 - length
            reach(start)
            total = best[start] + score
            if best[last + 1] is None or total > best[last + 1]:
                best[last + 1], back[last + 1] = total, (start, piece)
        reach(n)
        ids: list[int] = []
        while n:
            start, piece = back[n]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.byte_ids.get(b, self.unknown_id) for b in reversed(text[start:n].encode())]
            n = start
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text; a blank is put before it, as the vocabulary expects. An empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        if len(self.known) > MOST_REMEMBERED:
            self.known.clear()
        text = text.replace(BLANK, " ")
        # A word keeps all blanks before it but the first.
        words = _WORD_END.split(text) if "  " in text or text[0] == " " else text.split(" ")
        for word in set(words).difference(self.known):
            self.known[word] = np.array(self.split(BLANK + word.replace(" ", BLANK)), np.int32).tobytes()
        ids = b"".join(map(self.known.__getitem__, words))
        if max(map(len, words)) > LONGEST_REMEMBERED:
            for word in {w for w in words if len(w) > LONGEST_REMEMBERED}:
                del self.known[word]
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces spell, without the blank put before it."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def _model(path: str) -> PieceModel:
    if path not in _workers:
        _workers[path] = PieceModel(path)
    return _workers[path]


def _encoded_blocks(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[tuple[pa.Array, list[np.ndarray], pa.Array]]:
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        ids = [model.encode(t or "") for t in block.column("text").to_pylist()]
        cuts = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        yield block.column("doc_id"), ids, pa.ListArray.from_arrays(cuts, np.concatenate(ids))


def encoded(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, pieces`` for every row of ``documents(doc_id, text)``; ``pieces`` is an array of ids.

    ``model_path`` names a SentencePiece model readable by all workers. A null or empty text has no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, _, lists in _encoded_blocks(batches, _model(model_path)):
            yield pa.record_batch([doc_id, lists], ["doc_id", "pieces"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, pieces array<int>")


def decoded(encoded_documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, text``: the texts that ``encoded`` was given (the blank mark U+2581 comes back as a blank)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                texts = [model.decode(p.values.to_numpy()) if p.is_valid else "" for p in part.column("pieces")]
                yield pa.record_batch([part.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded_documents.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")


def encoded_and_decoded(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_pieces, pieces, text_sha256``: the pieces of every text, and the digest of what they decode to.

    Both steps share one worker and one block of texts, which halves the memory that two passes would take.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)
        for doc_id, ids, lists in _encoded_blocks(batches, model):
            digests = [hashlib.sha256(model.decode(i).encode()).hexdigest() for i in ids]
            counts = pa.array([len(i) for i in ids], pa.int64())
            yield pa.record_batch([doc_id, counts, lists, pa.array(digests, pa.string())], ["doc_id", "n_pieces", "pieces", "text_sha256"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_pieces long, pieces array<int>, text_sha256 string")
