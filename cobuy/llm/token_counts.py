"""Token counts under a unigram vocabulary, without tokenizing any word twice.

The likeliest split of a word into pieces is found by dynamic programming over its prefixes, and
words with a common beginning share those steps.  Each task puts its new words into a trie whose
nodes hold the best score and the token count of their prefix.  It goes through them in sorted order,
so that it only holds the nodes on the way to the current word, and remembers the words' counts.
"""

from __future__ import annotations

import math
import uuid
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from cobuy.llm.text import as_strings, kept_by_worker, pieces

WORD_START = "▁"
# Characters of the words a task remembers.  Past this many it starts afresh, which changes no result.
CACHED_CHARS = 10_000_000


def ranked_vocabulary(model_path: str) -> dict[str, float]:
    """Pieces of a SentencePiece file with their log probabilities, by Zipf's law.

    The file only ranks its pieces, so the one at rank r gets a probability in proportion to 1/r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    used = [
        i for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        and model.get_score(i) > -1e8
    ]
    used.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(used) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(used, 1)}


class TokenTrie:
    """Counts the tokens of words; a character outside the vocabulary is one token per UTF-8 byte."""

    def __init__(self, vocabulary: dict[str, float]) -> None:
        least = min(vocabulary.values(), default=0.0)
        self.unknown = least - 10
        # Every ending of a piece, so that a search backwards stops where no piece can begin.
        self.endings = {p[i:]: -math.inf for p in vocabulary for i in range(1, len(p))}
        self.endings |= {WORD_START: least} | vocabulary
        self.known: dict[str, int] = {}
        self.chars = 0

    def add(self, words: Iterable[str]) -> None:
        """Remember the tokens of each word's likeliest split; the fewest among equally likely ones."""
        value_of, unknown = self.endings.get, self.unknown
        # The path to the last word: the best score of each of its prefixes, and their tokens.
        scores, tokens, last = array("d", [0.0]), array("q", [0]), ""
        for word in sorted(words):
            marked = WORD_START + word
            shared = 0
            for char, other in zip(marked, last, strict=False):
                if char != other:
                    break
                shared += 1
            del scores[shared + 1 :], tokens[shared + 1 :]
            score, count = scores[shared], tokens[shared]
            for end in range(shared + 1, len(marked) + 1):
                start = end - 1
                score += unknown
                count += len(marked[start].encode())
                while start >= 0 and (value := value_of(marked[start:end], 1.0)) <= 0:
                    value += scores[start]
                    if value > score or (value == score and tokens[start] + 1 < count):
                        score, count = value, tokens[start] + 1
                    start -= 1
                scores.append(score)
                tokens.append(count)
            self.known[word], last = count, marked
            self.chars += len(word)

    def clear(self) -> None:
        self.known.clear()
        self.chars = 0


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], cached_chars: int = CACHED_CHARS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every text, one row per input row.

    Words are what white space separates; each starts with the mark for a word's beginning.  Null
    and empty texts have no tokens.  Nothing is shuffled.
    """

    name = uuid.uuid4().hex

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = kept_by_worker(name, lambda: TokenTrie(vocabulary))
        for piece in pieces(batches):
            texts = [text.split() for text in as_strings(piece.column("text"))]
            trie.add(set(chain.from_iterable(texts)).difference(trie.known))
            tokens = [sum(map(trie.known.__getitem__, words)) for words in texts]
            arrays = [piece.column("doc_id"), pa.array([len(x) for x in texts], pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_tokens"])
            if trie.chars > cached_chars:
                trie.clear()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, n_words long, n_tokens long")
