"""Brute-force reference implementations of the text operators."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import tokenizers
import xxhash


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_metrics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(8)
            }
        ),
    }


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(lower_ascii(text))
    shingles = (
        [
            tokens[i : i + shingle_size]
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        ]
        if tokens
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def near_pairs(hashes: np.ndarray, max_distance: int) -> set[tuple[int, int]]:
    neighbours = {
        int(a): hashes[
            np.bitwise_count((hashes ^ a).view(np.uint64)) <= max_distance
        ].tolist()
        for a in hashes
    }
    return {(a, b) for a, matches in neighbours.items() for b in matches if a < b}


def components(edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def find_duplicate_groups(
    texts: dict[int, str | None], max_distance: int = 2
) -> dict[int, tuple[int, int]]:
    """Map each document ID to its unsigned SimHash and the smallest ID in its near-duplicate group."""
    simhashes = {doc_id: fingerprint(text) for doc_id, text in sorted(texts.items())}
    roots = components(
        near_pairs(np.array(list(simhashes.values()), np.uint64), max_distance)
    )
    min_doc_ids = {}
    return {
        doc_id: (simhash, min_doc_ids.setdefault(roots.get(simhash, simhash), doc_id))
        for doc_id, simhash in simhashes.items()
    }


class BenchmarkIndex:
    """Dictionary-based n-gram index for measuring a document's overlap with benchmark items."""

    def __init__(self, items, window: int = 13) -> None:
        self.sources = defaultdict(set)
        for item_id, text in items:
            tokens = self.words(text)
            for i in range(max(len(tokens) - window + 1, 1) if tokens else 0):
                self.sources[tuple(tokens[i : i + window])].add(
                    "" if item_id is None else str(item_id)
                )
        self.lengths = set(map(len, self.sources))

    @staticmethod
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    def overlap(self, text: str | None) -> tuple[int, int, list[str]]:
        tokens = self.words(text)
        matched_positions = set()
        item_ids = set()
        for length in self.lengths:
            for i in range(len(tokens) - length + 1):
                if source_ids := self.sources.get(tuple(tokens[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    item_ids |= source_ids
        return len(tokens), len(matched_positions), sorted(item_ids)


class NgramModel:
    """Dictionary-based n-gram model with standard start and end padding."""

    def __init__(self, texts, order: int) -> None:
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for text in texts:
            for ngram in self.ngrams(text):
                self.grams.update(ngram[start:] for start in range(order))
                self.contexts.update(ngram[start:-1] for start in range(order))
        self.n_tokens, self.n_types = self.contexts[()], sum(
            len(ngram) == 1 for ngram in self.grams
        )

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (
            ["start of text"] * (self.order - 1)
            + words(lower_ascii(text))
            + ["end of text"]
        )
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def base(self, text: str | None) -> tuple[int, int, float]:
        counts = [self.grams[ngram[-1:]] for ngram in self.ngrams(text)]
        score = sum(
            math.log10((count + 1) / (self.n_tokens + self.n_types + 1))
            for count in counts
        )
        return len(counts), np.count_nonzero(counts), score

    def components(self, ngram: tuple) -> tuple[tuple[int, int], list[float]]:
        """Return the n-gram's context bucket and probability estimates, from uniform to the highest order."""
        bucket = (0, 0)
        estimates = [1 / (self.n_types + 1)]
        for n in range(1, self.order + 1):
            if context_count := self.contexts[ngram[-n:-1]]:
                bucket = n, context_count.bit_length()
            estimates.append(
                self.grams[ngram[-n:]] / context_count if context_count else 0
            )
        return bucket, estimates

    def probability(self, ngram: tuple, weights: np.ndarray) -> float:
        bucket, estimates = self.components(ngram)
        return weights[bucket] @ estimates


def token_ids(texts, file_name: str = "byte_bpe_50k.json") -> list[list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pattern_matches(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(matches, key=lambda match: match[1])
