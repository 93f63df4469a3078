"""SentencePiece encoding and decoding with a given vocabulary.

The best segmentation of a text under piece scores is found word by word, as no piece spans the
start of a word. The distinct words of a batch are sorted, which lines them up as a depth-first
walk through their trie: each word keeps the forward scores of the prefix it shares with the word
before, and only the rest is searched.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a blank in pieces
LITERAL = "\ud800"  # stands for that character itself in a text; no valid text holds it
WORDS = re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")
KNOWN_BYTES = 16 << 20  # words and ids remembered per task, without Python's overhead; found anew beyond


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with costs (negative scores), the ids of byte pieces, and each id's bytes."""

    pieces: dict[str, tuple[int, float]]
    bytes_: list[int]
    spelling: list[bytes]

    @cached_property
    def endings(self) -> dict[str, tuple[int, float] | None]:
        """Every ending of a piece, with id and cost if it is a piece itself."""
        every = {name[i:]: None for name in self.pieces for i in range(len(name))}
        return every | self.pieces


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte fallback; by default the one in $TOKENIZER_DIR.

    Models of merge type hold ranks for scores. Their costs follow from the rank by Zipf's law
    (the chance of a piece is inversely proportional to its rank), so nothing is trained.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    names = [model.id_to_piece(i) for i in ids]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    spelling = [b"" if special[i] else bytes([int(names[i][3:5], 16)]) if model.is_byte(i)
                else names[i].replace(MARK, " ").encode() for i in ids]
    plain = [i for i in ids if not special[i] and not model.is_byte(i)]
    scores = {i: model.get_score(i) for i in plain}
    if all(score == int(score) for score in scores.values()):
        total = np.log(len(plain)) + 0.5772
        ranks = {i: rank for rank, i in enumerate(sorted(plain, key=lambda i: (-scores[i], i)), 1)}
        scores = {i: -float(np.log(ranks[i]) + total) for i in plain}
    by_byte = {spelling[i][0]: i for i in ids if model.is_byte(i)}
    if len(by_byte) < 256 or any(re.search(f"[^{MARK}]{MARK}|.\n|\n.", names[i]) for i in plain):
        raise ValueError("needs a vocabulary with byte pieces and without pieces across words or lines")
    return Vocabulary({names[i]: (i, -scores[i]) for i in plain}, [by_byte[b] for b in range(256)], spelling)


def segment_words(words: list[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """Piece ids (int32, packed) of the least-cost segmentation of each word.

    Ties go to the longer last piece. Characters without a piece are spelled in bytes, at a cost
    above that of any piece.
    """
    endings = vocabulary.endings
    unknown = max(cost for _, cost in vocabulary.pieces.values()) + 10
    found, cost, back, before = {}, [0.0], [(0, -1)], ""
    for word in sorted(words):
        shared = len(os.path.commonprefix((before, word)))
        del cost[shared + 1:], back[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            best, step = cost[end - 1] + unknown, (end - 1, -1)
            for start in range(end - 1, -1, -1):
                piece = endings.get(word[start:end], ())
                if piece == ():  # no piece ends like this, so no longer one does
                    break
                if piece and cost[start] + piece[1] <= best:
                    best, step = cost[start] + piece[1], (start, piece[0])
            cost.append(best)
            back.append(step)
        ids, end = [], len(word)
        while end:
            start, piece = back[end]
            if piece < 0:
                letter = MARK if word[start] == LITERAL else word[start]
                ids.extend(vocabulary.bytes_[b] for b in reversed(letter.encode()))
            else:
                ids.append(piece)
            end = start
        found[word] = np.array(ids[::-1], np.int32).tobytes()
        before = word
    return found


def spelled(ids: np.ndarray, spelling: list[bytes]) -> str:
    """The text that piece ids were made from."""
    return b"".join([spelling[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, text, ids, exact) per row of ``docs``; null and empty texts have no ids.

    exact tells whether the ids, decoded, give the very same text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        size = 0
        for batch in batches:
            for row in range(0, len(batch), 100):
                part = batch.slice(row, 100)
                texts = part.column(1).to_pylist()
                words = [WORDS.findall(MARK + t.replace(MARK, LITERAL).replace(" ", MARK)) if t else [] for t in texts]
                if size > KNOWN_BYTES:
                    known.clear()
                    size = 0
                new = segment_words(list(set().union(*words).difference(known)), vocabulary)
                size += sum(len(word) + len(ids) for word, ids in new.items())
                known.update(new)
                packed = [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words]
                exact = [spelled(ids, vocabulary.spelling) == (t or "") for ids, t in zip(packed, texts)]
                ends = np.cumsum([0] + [len(p) for p in packed]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(packed)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), ids, pa.array(exact)], ["doc_id", "text", "ids", "exact"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, text string, ids array<int>, exact boolean")


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Texts of a column of piece ids: the exact texts that were encoded. Null stays null."""
    spelling = vocabulary.spelling

    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else spelled(x.values.to_numpy(), spelling) for x in column], pa.string())

    return F.arrow_udf(decode, "string")(ids)
