"""Naive reference implementations of the corpus operators, used as test oracles."""

import re
from collections import Counter, defaultdict
from itertools import combinations

_ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def ngrams(tokens, n):
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def find_near_duplicates(texts, threshold_pct=80, shingle_size=5):
    """Map each document ID to its shingle count and the minimum ID in its connected component."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = words((text or "").translate(_ASCII_LOWERCASE_MAP))
        shingles[doc_id] = (
            set(ngrams(tokens, min(shingle_size, len(tokens)))) if tokens else set()
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if b not in components[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_pct * len(shingles[a] | shingles[b]):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def without_repeated_passages(texts, window_size=20):
    """Map each document ID to its word count, removed word count and deduplicated text."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        tokens, removed = words(texts[doc_id]), set()
        for i, window in enumerate(ngrams(tokens, window_size)):
            if window in seen:
                removed.update(range(i, i + window_size))
            seen.add(window)
        deduplicated = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        results[doc_id] = (len(tokens), len(removed), deduplicated)
    return results


def without_repeated_bytes(texts, window_size=200):
    """Map each ID to its byte count, removed byte and span counts, and deduplicated bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(text):
        return (
            hash(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
        )

    counts = Counter(
        window_hash for text in encoded.values() for window_hash in hash_windows(text)
    )
    results = {}
    for doc_id, text in encoded.items():
        mask = bytearray(b"." * len(text))
        for i, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                mask[i : i + window_size] = b"x" * window_size
        deduplicated = bytes(byte for byte, flag in zip(text, mask) if flag != ord("x"))
        results[doc_id] = (
            len(text),
            len(text) - len(deduplicated),
            len(re.findall(b"x+", mask)),
            deduplicated,
        )
    return results


def find_contamination(texts, benchmark_items, window_size=10):
    """Map each document ID to its word count, matched word count and sorted matching item IDs."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_MAP),
        )

    inverted_index, results = defaultdict(set), {}
    for item_id, text in benchmark_items:
        tokens = tokenize(text)
        for window in ngrams(tokens, min(window_size, len(tokens))) if tokens else ():
            inverted_index[window].add(item_id)
    ngram_sizes = set(map(len, inverted_index))
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for i, window in enumerate(ngrams(tokens, size)):
                if window in inverted_index:
                    matched_positions.update(range(i, i + size))
                    matched_ids |= inverted_index[window]
        results[doc_id] = (
            len(tokens),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results


def find_pii(text):
    """Return (kind, start, end) for each match of the base PII rules, sorted by start offset."""

    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        if kind == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return all(float(octet) <= 255 for octet in match.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
