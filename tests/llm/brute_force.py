"""Brute-force Python reference implementations of the corpus operators."""

import math
import re
import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from roadlake.llm.tokenizing import tokenizer_file


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(name, text):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def base_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(value):
        doubled = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(digit - 9 * (digit > 9) for digit in doubled) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    if not re.search("[0-9@]", text or ""):
        return []
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def repeated_spans(texts, width):
    """Yield the maximal repeated byte spans of each text and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + width])
        for data in encoded
        for i in range(len(data) - width + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[hash(data[i : i + width])] > 1:
                mask[i : i + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield spans, bytes(
            byte
            for byte, is_repeated in zip(data, mask, strict=True)
            if not is_repeated
        )


def _ascii_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def contamination(texts, benchmark_items):
    """Yield (word count, matched word positions, matched item IDs, is contaminated) for each text."""
    ngram_index = defaultdict(set)
    for item_id, item_text in benchmark_items:
        words = _ascii_words(item_text)
        for i in range(max(len(words) - 12, min(len(words), 1))):
            ngram_index[tuple(words[i : i + 13])].add(item_id)
    for words in map(_ascii_words, texts):
        positions, matched_ids = set(), set()
        for width in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + width])):
                    positions.update(range(i + 1, i + width + 1))
                    matched_ids |= item_ids - {None}
        yield len(words), tuple(sorted(positions)), tuple(sorted(matched_ids)), bool(
            positions
        ) and 20 * len(positions) >= len(words)


def text_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingle_weights(text):
    words = _ascii_words((text or "").lower())
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x, y):
    pairs = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in pairs.items())
        for (xi, yi), n in pairs.items()
        if xi and yi
    )


def duplicate_classes(texts, threshold=0.8):
    """Map each distinct text to its connected component in the similarity graph."""
    weights = {text or "": shingle_weights(text) for text in texts}
    classes = {text: {text} for text in weights}
    for left, right in combinations(weights, 2):
        if classes[left] is not classes[right] and not weights[left].keys().isdisjoint(
            weights[right].keys()
        ):
            if probability_jaccard(weights[left], weights[right]) >= threshold - 1e-9:
                merged = classes[left] | classes[right]
                classes.update(dict.fromkeys(merged, merged))
    return classes


def best_segmentation(word, log_probs):
    """Return the log probability and token count of a word's most likely segmentation."""
    byte_log_prob = min(log_probs.values()) - 10

    @cache
    def viterbi(end):
        if end == 0:
            return 0.0, 0
        n_bytes = len(word[end - 1].encode())
        candidates = [
            (
                viterbi(end - 1)[0] + n_bytes * byte_log_prob,
                viterbi(end - 1)[1] + n_bytes,
            )
        ]
        starts = [i for i in range(end) if word[i:end] in log_probs]
        candidates += [
            (viterbi(i)[0] + log_probs[word[i:end]], viterbi(i)[1] + 1) for i in starts
        ]
        return max(candidates, key=lambda candidate: (candidate[0], -candidate[1]))

    return viterbi(len(word))
