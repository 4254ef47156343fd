"""Brute-force reference implementations that compute each operator's expected output."""

import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def remove_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    """Return the size in bytes, removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                mask[i : i + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                len(data),
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results


def word_shingles(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(sets: dict, threshold_pct: int) -> dict:
    """Map each key to the smallest key in its component, linking sets whose Jaccard similarity meets the threshold."""
    inverted_index = defaultdict(list)
    for key, members in sets.items():
        for member in members:
            inverted_index[member].append(key)
    parent = {key: key for key in sets}

    def find_root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for (a, b), overlap in Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    ).items():
        if 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    return {key: find_root(key) for key in sets}


def remove_similar_lines(texts: dict[int, str], threshold_pct: int) -> dict[int, str]:
    lines = {
        (doc_id, i): line
        for doc_id, text in texts.items()
        for i, line in enumerate(text.split("\n"))
    }
    trimmed = {
        line_id: line.strip(" \t\n\x0b\x0c\r")
        for line_id, line in lines.items()
        if split_words(line)
    }
    shingles = {
        line_id: {line[i : i + 8] for i in range(max(len(line) - 7, 1))}
        for line_id, line in trimmed.items()
    }
    components = find_connected_components(shingles, threshold_pct)
    deduped_lines = {doc_id: [] for doc_id in texts}
    for line_id, line in lines.items():
        if components.get(line_id, line_id) == line_id:
            deduped_lines[line_id[0]].append(line)
    return {doc_id: "\n".join(doc_lines) for doc_id, doc_lines in deduped_lines.items()}


def compute_text_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }
