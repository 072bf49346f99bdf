"""Token counting with a unigram model, using Viterbi decoding over a trie of distinct words.

The best segmentation of a prefix does not depend on what follows it, so its forward score is computed once per
trie node and shared by all words with that prefix. Each word's token count comes from its terminal node and is
cached per worker, so the corpus is scanned once with no shuffle.
"""

from itertools import zip_longest
from math import log
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from roadlake.llm.batches import apply_text_udf, cache_per_worker
from roadlake.llm.tokenizing import CHUNK_BYTES, WordCache

WORD_START = "▁"

# Log-probability penalty for a fallback byte, relative to the least likely piece.
_FALLBACK_PENALTY = 10.0
_TERMINAL = pa.struct([("n_tokens", pa.int32()), ("log_prob", pa.float64())])


def read_pieces(model_path: str) -> dict[str, float]:
    """Read the pieces of a SentencePiece model and their log probabilities.

    If the scores are only ranks, as in a BPE model, probabilities are derived from them using Zipf's law.
    """
    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    total = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -log(rank * total)
        for rank, piece in enumerate(sorted(scores, key=scores.get, reverse=True), 1)
    }


def _common_prefix_length(word: str, other: str) -> int:
    for i, (char, other_char) in enumerate(zip(word, other, strict=False)):
        if char != other_char:
            return i
    return min(len(word), len(other))


class UnigramModel:
    """Finds the most likely segmentation of each word. Unknown characters fall back to one token per byte."""

    def __init__(self, pieces: dict[str, float]):
        self._byte_log_prob = min(pieces.values(), default=0.0) - _FALLBACK_PENALTY
        # Piece trie: maps a character to [log probability of the piece ending there or None, children].
        self._pieces: dict[str, list] = {}
        for piece, log_prob in pieces.items():
            entry = [None, self._pieces]
            for character in piece:
                entry = entry[1].setdefault(character, [None, {}])
            entry[0] = log_prob

    def _child(self, node: list[tuple], character: str) -> list[tuple]:
        """Return the word-trie node reached by appending ``character`` to the prefix of ``node``.

        A node lists the partial piece matches at its prefix, each with the score and token count at its start.
        The last entry is the empty match, which holds the node's own forward score and count.
        """
        _, score, count = node[-1]
        n_bytes = len(character.encode())
        best_score = score + n_bytes * self._byte_log_prob
        best_count = count + n_bytes
        child = []
        for transitions, score, count in node:
            if character in transitions:
                log_prob, next_transitions = transitions[character]
                if next_transitions:
                    child.append((next_transitions, score, count))
                if log_prob is not None:
                    score += log_prob
                    if score > best_score or (
                        score == best_score and count < best_count
                    ):
                        best_score, best_count = score, count + 1
        child.append((self._pieces, best_score, best_count))
        return child

    def terminals(self, words: list[str]) -> pa.Array:
        """Return each word's token count and log probability, breaking ties by fewest tokens.

        Words are processed in sorted order, so no branch is revisited. Only the nodes shared with the next word
        are kept in memory.
        """
        results: list[tuple] = [()] * len(words)
        order = sorted(range(len(words)), key=words.__getitem__)
        path = [self._child([(self._pieces, 0.0, 0)], WORD_START)]
        for i, next_word in zip_longest(
            order, (words[i] for i in order[1:]), fillvalue=""
        ):
            word = words[i]
            node = path[-1]
            n_shared = _common_prefix_length(words[i], next_word)
            for depth in range(len(path) - 1, len(word)):
                node = self._child(node, word[depth])
                if depth < n_shared:
                    path.append(node)
            del path[n_shared + 1 :]
            _, score, count = node[-1]
            results[i] = count, score
        return pa.array(results, _TERMINAL)


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``log_prob`` for each document's most likely segmentation.

    Words are split on whitespace and prefixed with ``WORD_START``. Null, empty or blank text yields all zeros.
    Documents are not deduplicated.
    """
    cache = cache_per_worker(
        docs.sparkSession,
        lambda vocab: WordCache(UnigramModel(vocab).terminals),
        pieces,
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        words = pc.utf8_split_whitespace(texts.cast(pa.string()))
        is_word = pc.not_equal(words.flatten(), "")
        doc_indices = words.value_parent_indices().filter(is_word).to_numpy()
        n_tokens, log_prob = (
            field.to_numpy()
            for field in cache().look_up(words.flatten().filter(is_word)).flatten()
        )
        totals = {
            "n_words": np.bincount(doc_indices, minlength=len(texts)),
            "n_tokens": np.bincount(doc_indices, n_tokens, len(texts)).astype(np.int64),
            "log_prob": np.bincount(doc_indices, log_prob, len(texts)).astype(
                np.float64
            ),
        }
        return pa.StructArray.from_arrays(totals.values(), list(totals))

    counts = apply_text_udf(
        count_batch, "n_words long, n_tokens long, log_prob double", CHUNK_BYTES
    )
    return docs.select("doc_id", counts.alias("counts")).select(
        "doc_id", col("counts.*")
    )
