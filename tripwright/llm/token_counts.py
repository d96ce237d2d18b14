"""Token counts under a Unigram tokenizer, without building the tokens.

A Unigram tokenizer cuts a word into the pieces with the highest total score.
An Aho-Corasick automaton lists every vocabulary piece inside a word in one
pass; dynamic programming over the word's positions then carries the best
score and its number of pieces only. Ties go to the piece that starts first,
as in the tokenizer itself, and characters outside the vocabulary count one
token per UTF-8 byte.

No piece crosses the start of a word, so words are counted independently and
each task remembers the counts of words it has seen, up to a fixed number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import inf, log

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Marks the start of a word; stands for the space before it.
MARK = "▁"

# Words remembered per task.
CACHE_WORDS = 500_000

# How far the score of an unknown character lies below the rarest piece's.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their log probabilities."""

    scores: dict[str, float]

    @classmethod
    def load(cls, path: str) -> UnigramVocabulary:
        """Reads a SentencePiece model file.

        Unigram models store log probabilities. Merge-based models store only
        the pieces' ranks; their probabilities are then taken as proportional
        to 1 / rank, as word frequencies are by Zipf's law. Control, unknown
        and byte pieces never match text.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = [i for i in range(model.vocab_size()) if not any(test(i) for test in special)]
        stored = {model.id_to_piece(i): model.get_score(i) for i in ids}
        pieces = {p: s for p, s in stored.items() if MARK not in p[1:]}
        ranked = all(s <= 0 and s == int(s) for s in pieces.values())
        if ranked:
            pieces = {p: -log(rank) for rank, p in enumerate(sorted(pieces, key=lambda p: (-pieces[p], p)), 1)}
        return cls(pieces)


class TokenCounter:
    """Counts tokens of words and texts; remembers words it has counted."""

    def __init__(self, vocabulary: UnigramVocabulary, cache_words: int = CACHE_WORDS):
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._cache: dict[str, int] = {}
        self._cache_words = cache_words

    def count_word(self, word: str) -> int:
        """Pieces of one word, which carries its leading mark."""
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        for last, piece in self._pieces.iter(word):
            ending[last + 1].append(piece)
        best, count = [0.0], [0]
        for end in range(1, len(word) + 1):
            top, pieces, shortest = -inf, 0, 0
            for length, score in sorted(ending[end], reverse=True):
                total = best[end - length] + score
                if total > top:
                    top, pieces = total, count[end - length] + 1
                shortest = length
            if shortest != 1 and best[end - 1] + self._unknown > top:
                top = best[end - 1] + self._unknown
                pieces = count[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
            best.append(top)
            count.append(pieces)
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text; none for NULL and empty texts."""
        if not text:
            return 0
        words = text.replace(MARK, " ").split(" ")
        if words[0] == "" and len(words) > 1:
            words = words[1:]
        cache, total = self._cache, 0
        for word in words:
            n = cache.get(word)
            if n is None:
                n = self.count_word(MARK + word)
                if len(cache) >= self._cache_words:
                    cache.clear()
                cache[word] = n
            total += n
        return total


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every row; rows are never dropped or merged."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [counter.count(t) for t in batch["text"]]})

    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInPandas(run, f"doc_id {kind}, n_tokens bigint")
