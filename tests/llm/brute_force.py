"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def sliding_windows(items: Sequence, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def build_shingles(text: str | None) -> set[tuple]:
    words = split_on_whitespace(lowercase_ascii(text))
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def find_near_duplicate_roots(
    texts: dict[int, str | None], threshold_percent: int
) -> dict[int, int]:
    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    return find_component_roots(
        shingles,
        (
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ),
    )


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def build_repeated_byte_masks(texts: list[str | None], window: int) -> list[bytearray]:
    """Return a mask per text, with 1 for each byte in a window that is repeated in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window]
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    masks = [bytearray(len(data)) for data in encoded_texts]
    for data, mask in zip(encoded_texts, masks):
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                mask[i : i + window] = b"\x01" * window
    return masks


def fit_kneser_ney(training_texts: list[str | None]) -> Callable[[str], float]:
    """Fit a modified Kneser-Ney trigram model and return a function that computes perplexity."""
    vocabulary = {word for text in training_texts for word in split_on_whitespace(text)}

    def build_trigrams(text: str | None) -> list[tuple]:
        return sliding_windows(["<s> ", "<s> ", *split_on_whitespace(text), "</s> "], 3)

    counts = {
        3: Counter(ngram for text in training_texts for ngram in build_trigrams(text))
    }
    counts[2] = Counter(ngram[1:] for ngram in counts[3])
    counts[1] = Counter(ngram[1:] for ngram in counts[2])
    discounts = {}
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for order, ngram_counts in counts.items():
        n, estimates = Counter(ngram_counts.values()), [0]
        if all(n[count] for count in range(1, 5)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in range(1, 4)
            ]
        discounts[order] = [0, *estimates] if min(estimates) > 0 else [0, 0.5, 1, 1.5]
        for ngram, count in ngram_counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[order][min(count, 3)]

    def compute_probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(vocabulary) + 2)
        if ngram[:-1] not in context_totals:
            return compute_probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discounted = count - discounts[len(ngram)][min(count, 3)]
        return (
            discounted + backoff_mass[ngram[:-1]] * compute_probability(ngram[1:])
        ) / context_totals[ngram[:-1]]

    def compute_perplexity(text: str) -> float:
        probabilities = [compute_probability(ngram) for ngram in build_trigrams(text)]
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))

    return compute_perplexity
