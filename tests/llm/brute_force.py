"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import cache
from itertools import accumulate, combinations

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from studyloom.llm.queries import BYTE_VOCABULARY
from studyloom.llm.spot_signatures import FUNCTION_WORDS
from studyloom.llm.tokenizer import vocabulary_path


def tokenise(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_high_confidence_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = tokenise(text)
    lines = [line for line in (text or "").split("\n") if tokenise(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    duplicate_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in duplicate_starts for offset in range(3)}),
    )


@cache
def simhash(text: str | None, size: int = 4) -> int:
    words = tokenise(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    hash_counts = Counter(
        xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in starts
    )
    bit_counts = (
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit
        for bit, n_set in enumerate(bit_counts)
        if 2 * n_set > hash_counts.total()
    )


def spot_signatures(
    text: str | None, chain_length: int = 2, distance: int = 1
) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = set(FUNCTION_WORDS)

    def build_chain(next_words: list[str]) -> tuple:
        return tuple(next_words[distance - 1 :: distance][:chain_length])

    anchored_signatures = [
        (
            word,
            *build_chain([token for token in words[i + 1 :] if token not in anchors]),
        )
        for i, word in enumerate(words[:-1])
        if word in anchors and words[i + 1] not in anchors
    ]
    fallback_signatures = {
        (word, *build_chain(words[i + 1 :])) for i, word in enumerate(words)
    }
    if 8 * len(anchored_signatures) < len(words):
        return frozenset(fallback_signatures.union(anchored_signatures))
    return frozenset(anchored_signatures or {text or ""})


def jaccard_similarity(one: frozenset, other: frozenset) -> float:
    return len(one & other) / len(one | other)


def find_component_min_ids(ids: Sequence, values: Sequence, has_edge: Callable) -> list:
    """Return the minimum non-null ID in each item's connected component."""
    components = [{index} for index in range(len(values))]
    for i, j in combinations(range(len(values)), 2):
        if components[i] is not components[j] and has_edge(values[i], values[j]):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return [
        min((ids[k] for k in component if ids[k] is not None), default=None)
        for component in components
    ]


def are_close(one: int, other: int) -> bool:
    return ((one ^ other) % 2**64).bit_count() <= 4


def compute_simhash_groups(rows: Sequence[Sequence]) -> list[tuple]:
    """Return (ID, signed fingerprint, group ID) for each (ID, text) row."""
    ids = [row[0] for row in rows]
    fingerprints = [simhash(row[1]) for row in rows]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return list(
        zip(
            ids,
            signed_fingerprints,
            find_component_min_ids(ids, fingerprints, are_close),
        )
    )


def count_valid_sequences(packed_rows: Sequence, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@cache
def library_ids(text: str | None, name: str = BYTE_VOCABULARY) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))
