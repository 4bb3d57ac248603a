"""Brute-force Python reference implementations of the operators, too slow to use outside tests."""

import base64
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def find_secret_spans(text):
    assignment_pattern = (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    )
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def build_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def find_similar_pairs(texts, width, threshold):
    shingle_sets = {
        doc_id: build_shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    exact_threshold = Fraction(str(threshold))
    return {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if min(len(left), len(right)) >= threshold * max(len(left), len(right)) - 1
        and (overlap := len(left & right))
        and overlap >= exact_threshold * (len(left) + len(right) - overlap)
    }


def find_duplicate_clusters(texts, width, threshold):
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for pair in find_similar_pairs(texts, width, threshold):
        min_root, max_root = sorted(map(find_root, pair))
        parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in texts}


def load_bpe_ranks(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_bpe_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def find_nearest_neighbors(vectors, query_id, k):
    query = np.float64(vectors[query_id])
    scored = [
        (-(np.float64(vector) * query).sum(), key) for key, vector in vectors.items()
    ]
    return [(key, -neg_score) for neg_score, key in sorted(scored) if key != query_id][
        :k
    ]
