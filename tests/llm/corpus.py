"""Synthetic text and brute-force reference implementations for the corpus operator tests."""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import combinations
from random import Random

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "aa": "ka lo mi na pu ti ra so we lu".split(),
    "bb": "sch ein ung ver ich ber st en ö zt".split(),
    "cc": "eau que oi ré ment ai eux è le ç".split(),
}

BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """row version place found spans start stop size copies fingerprint source_key id_hash
label leader node root value score rank cell asks count partition document n_words a.b""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    random: Random, num_words: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{random.randrange(vocabulary)}" for _ in range(num_words)]


def random_text(random: Random, lang: str, num_words: int) -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(random.choices(syllables, k=random.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(random: Random, words: list[str], num_edits: int) -> list[str]:
    edited_words = list(words)
    for index in random.sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{random.randrange(10**9)}"
    return edited_words


def with_conflicting_columns(df):
    """Add any missing `CONFLICTING_COLUMNS`, each set to the literal `extra`."""
    extra_columns = [
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def reference_substring_dedup(docs: list[tuple], min_words: int) -> list[tuple]:
    """Return each row's ID and words, dropping n-grams found in a document with a lower ID."""

    def get_ngrams(text: str | None) -> list[tuple]:
        words = words_of(text)
        return [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in get_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    result = []
    for doc_id, text in docs:
        duplicate_indices = set()
        for i, ngram in enumerate(get_ngrams(text) if doc_id is not None else ()):
            if min_doc_ids[ngram] < doc_id:
                duplicate_indices.update(range(i, i + min_words))
        result.append(
            (
                doc_id,
                [w for i, w in enumerate(words_of(text)) if i not in duplicate_indices],
            )
        )
    return result


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def reference_similarity_classes(
    docs: list[tuple], shingle_size: int, threshold: str = "0.8"
) -> list[tuple]:
    """Cluster documents by the Jaccard similarity of their shingle sets.

    Return (ID, shingle count, lowest ID in the cluster, whether the two IDs match) per document.
    """
    shingles = {}
    for doc_id, text in docs:
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b))
        and overlap * denominator >= numerator * (len(a) + len(b) - overlap)
    ]
    labels = reference_connected_components(shingles, edges)
    return [
        (doc, len(shingles[doc]), labels[doc], doc == labels[doc]) for doc in shingles
    ]
