"""Naive reference implementations of the operators, for corpora that fit in memory."""

import math
from collections import Counter, defaultdict
from itertools import combinations, groupby

from tests.llm.corpora import split_words


def sliding_windows(items, size):
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def coverage_mask(length, starts, size):
    mask = [False] * length
    for start in starts:
        mask[start : start + size] = [True] * size
    return mask


def deduplicate_bytes(texts, size):
    """Return the retained bytes and removed spans for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        hash(window)
        for data in encoded.values()
        for window in sliding_windows(data, size)
    )
    result = {}
    for doc_id, data in encoded.items():
        starts = [
            pos
            for pos, window in enumerate(sliding_windows(data, size))
            if counts[hash(window)] > 1
        ]
        mask = coverage_mask(len(data), starts, size)
        duplicate_runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(data)), mask.__getitem__)
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        result[doc_id] = retained_bytes, [
            (run[0], run[-1] + 1) for run in duplicate_runs
        ]
    return result


def deduplicate_passages(texts, size):
    """Return each document's words after removing passages seen in earlier documents."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = tuple(split_words(texts[doc_id]))
        windows = sliding_windows(words, size)
        mask = coverage_mask(
            len(words),
            [pos for pos, window in enumerate(windows) if window in seen],
            size,
        )
        result[doc_id] = [
            word for word, is_duplicate in zip(words, mask) if not is_duplicate
        ]
        seen.update(windows)
    return result


def deduplicate_lines(texts, size):
    """Return the deduplicated text and number of removed lines for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        lines, removed_indices = (texts[doc_id] or "").split("\n"), set()
        for window in sliding_windows(
            [n for n, line in enumerate(lines) if split_words(line)], size
        ):
            content = tuple(lines[n] for n in window)
            if content in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(content)
        retained_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        result[doc_id] = retained_text if removed_indices else texts[doc_id], len(
            removed_indices
        )
    return result


def cluster_by_similarity(texts, threshold=0.8, size=5):
    """Cluster by Jaccard similarity and return (minimum ID in cluster, degree) per document."""
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(map(hash, sliding_windows(tokens, size) or [tokens]))
        for doc_id, tokens in words.items()
    }
    adjacency = defaultdict(list)
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if min_size / max_size >= threshold:
            intersection_size = len(shingles[a] & shingles[b])
            if (
                intersection_size / (min_size + max_size - intersection_size)
                >= threshold
            ):
                adjacency[a].append(b)
                adjacency[b].append(a)
    cluster_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root
                stack += adjacency[doc_id]
    return {
        doc_id: (cluster_ids[doc_id], len(adjacency[doc_id])) for doc_id in shingles
    }


def ngram_counts(texts, order):
    counts = Counter()
    for text in texts:
        words = tuple(split_words(text))
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(sliding_windows(words, size))
    return counts


def backoff_score(text, counts, held_out_counts, order=3, alpha=0.4):
    def get_count(ngram):
        return counts[ngram] - held_out_counts[ngram] + (ngram == ())

    def score(ngram):
        if not ngram:
            return 1 / get_count(())
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else alpha * score(ngram[1:])
        )

    words = tuple(split_words(text))
    ends = range(1, len(words) + 1)
    return sum(math.log10(score(words[max(end - order, 0) : end])) for end in ends)


def quality_counts(text):
    """Count words, code points in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(windows := sliding_windows(words, 8))
    repeat_mask = coverage_mask(
        len(words), [pos for pos, window in enumerate(windows) if counts[window] > 1], 8
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        sum(repeat_mask),
    )
