"""Brute-force reference implementations of the operators, for small inputs."""

import re
import string
from collections import Counter
from functools import cache
from itertools import combinations
from unicodedata import category

import tiktoken
from tokenizers import Tokenizer

from tastemine.llm import bpe, queries
from tastemine.llm.tokenizing import resolve_vocabulary_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def windows(items, length):
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def covered_positions(starts, length):
    return {start + offset for start in starts for offset in range(length)}


def split_words(text):
    return tuple(WORD_PATTERN.findall(text or ""))


def find_duplicate_byte_offsets(rows, length):
    """Return each row's byte offsets covered by a ``length``-byte window that also occurs in a row with a smaller ID."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for window in windows(data, length):
            first_doc_ids.setdefault(window, doc_id)
    return [
        covered_positions(
            (
                i
                for i, window in enumerate(windows(data, length))
                if doc_id is not None and first_doc_ids[window] < doc_id
            ),
            length,
        )
        for doc_id, data in encoded
    ]


def without_repeated_windows(rows, length):
    counts = Counter(
        ngram
        for doc_id, text in rows
        if doc_id is not None
        for ngram in windows(split_words(text), length)
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(windows(words, length))
            if doc_id is not None and counts[ngram] > 1
        ]
        removed = covered_positions(starts, length)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def near_duplicate_clusters(rows, threshold_percent):
    shingle_ids = {}

    def get_shingles(text):
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        return {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in windows(words, 5) or [words]
            if shingle
        }

    shingle_sets = {
        doc_id: get_shingles(text)
        for doc_id, text in sorted(
            (doc_id, text or "") for doc_id, text in rows if doc_id is not None
        )
    }
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    clustered_rows = [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]
    return clustered_rows + [
        (None, len(get_shingles(text)), None, True)
        for doc_id, text in rows
        if doc_id is None
    ]


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    counts = Counter(windows(words, 5))
    repeated = covered_positions(
        (i for i, ngram in enumerate(windows(words, 5)) if counts[ngram] > 1), 5
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def passes_rules(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = compute_text_metrics(
        text
    )
    return not (
        n_words < 10
        or 5 * n_repeat_words > n_words
        or 4 * n_symbols > n_words
        or 2 * n_dup_lines
        > sum(bool(WORD_PATTERN.search(line)) for line in text.split("\n"))
        or 2 * sum(category(character) == "Lu" for character in text) > word_chars
        or word_chars > 25 * n_words
    )


@cache
def library_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_reference_tokenizer(texts, end_id, name=queries.TOKENIZER):
    return [
        [
            *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        for text in texts
    ]


def tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
