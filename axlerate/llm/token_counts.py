"""Token counts under a unigram vocabulary, without making the tokens.

A word's best segmentation has the highest sum of piece scores. An Aho-Corasick automaton
finds the pieces that end at each character; the search carries only the best score, the
number of pieces and whether the last one was unknown.
"""

from __future__ import annotations

import functools

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands for a space, as in the vocabulary's pieces.
SPACE = "▁"
#: How much lower an unknown character scores than the vocabulary's lowest piece.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts the tokens of texts under ``vocabulary``, a list of (piece, score).

    Ties and unknown characters follow the tokenizers library: of equal paths to a
    character the one whose last piece starts first wins, and neighbouring unknown
    characters are one token. A word is a space, or the text's start, and what follows up to
    the next space. The cache of words is emptied whenever it has grown to ``keep_bytes``.
    """

    def __init__(self, vocabulary: list[tuple[str, float]], unknown_id: int = 0, keep_bytes: int = 120_000_000):
        self._pieces = ahocorasick.Automaton()
        for k, (piece, score) in enumerate(vocabulary):
            if piece:
                self._pieces.add_word(piece, (len(piece), score, k == unknown_id))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self._known: dict[str, int] = {}
        self._held, self._keep = 0, keep_bytes

    def count(self, text: str) -> int:
        if not text:
            return 0
        if self._held > self._keep:
            self._known.clear()
            self._held = 0
        words = text.replace(" ", SPACE).removeprefix(SPACE).split(SPACE)
        for word in set(words).difference(self._known):
            self._known[word] = self.count_word(SPACE + word)
            self._held += 170 + len(word)
        return sum(map(self._known.__getitem__, words))

    def count_word(self, word: str) -> int:
        """The number of tokens of a word with its leading mark."""
        best = [(0.0, 0, False)]  # by characters so far: score, tokens, whether the last is unknown
        found = self._pieces.iter(word)
        match = next(found, None)
        for end in range(len(word)):
            top, start, unknown, single = None, 0, False, False
            while match and match[0] == end:  # longest first, so a tie keeps the earliest start
                length, score, is_unknown = match[1]
                total = best[end + 1 - length][0] + score
                if top is None or total > top:
                    top, start, unknown = total, end + 1 - length, is_unknown
                single |= length == 1
                match = next(found, None)
            if not single:
                total = best[end][0] + self._unknown
                if top is None or total > top:
                    top, start, unknown = total, end, True
            _, tokens, after_unknown = best[start]
            best.append((top, tokens + (not (unknown and after_unknown)), unknown))
        return best[-1][1]


def sentencepiece_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces and scores of a SentencePiece model file, in the order of their ids."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())]


@functools.cache
def _counter(path: str) -> PieceCounter:
    return PieceCounter(sentencepiece_vocabulary(path))


def token_count(text: Column, model_path: str) -> Column:
    """The number of unigram tokens of each whole text; 0 for NULL and empty texts.

    The model file must be on every machine; its pieces and scores are the vocabulary.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        tokens_of = _counter(model_path).count
        return pa.array([tokens_of(t.as_py() or "") for t in texts], pa.int64())

    return count(text)
