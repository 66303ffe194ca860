from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm import suffix_sort
from kerbstone.llm.collocations import (
    PhraseCounts,
    PhraseConfig,
    score_collocations,
    count_frequent_phrases,
    get_top_collocations,
)
from tests.llm.corpus import BLANK_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

TEXT_SCHEMA = "lang string, text string"
WORDS = ["a", "A", "b", "new", "York", "É", "é", "😀", "it's", "x\0y", "\xa0", "-"]
SEPARATORS = [" "] * 25 + [
    "  ",
    "\t",
    ". ",
    ",",
    ";",
    ":",
    "!",
    "?",
    "\n",
    "\x0b",
    "\x0c",
    "\r",
]


def made_up(seed: int, num_docs: int) -> list[tuple]:
    random = Random(seed)

    def generate_text() -> str:
        words = random.choices(
            [*WORDS, "san luis obispo", "hong kong"], k=random.randrange(60)
        )
        return "".join(word + random.choice(SEPARATORS) for word in words).rstrip()

    return [
        (random.choice(["en", "de", "", None, "und"]), generate_text())
        for _ in range(num_docs)
    ]


def reference_counts(docs: list[tuple], depth: int) -> Counter:
    counts = Counter()
    for lang, text in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for length in range(1, depth + 1):
                for start in range(len(words) - length + 1):
                    counts[
                        "und" if lang is None else lang, *words[start : start + length]
                    ] += 1
    return counts


def reference_ranking(docs: list[tuple], top_k: int, rule: PhraseConfig) -> list[tuple]:
    counts = reference_counts(docs, rule.max_words)
    scored = []
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key) > 2 and freq >= rule.min_count
    }
    for (lang, *words), freq in candidates.items():
        phrase = " ".join(words)
        if not any(
            other_lang == lang
            and len(other_words) > len(words)
            and f" {phrase} " in f" {' '.join(other_words)} "
            for (other_lang, *other_words), other_freq in candidates.items()
            if 100 * other_freq >= rule.nested_percent * freq
        ):
            splits = [
                (counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 10**6 * freq * freq // (split[0] * split[1])
            )
            total_words = sum(
                count
                for key, count in counts.items()
                if len(key) == 2 and key[0] == lang
            )
            scored.append(
                (
                    lang,
                    phrase,
                    freq,
                    left,
                    right,
                    total_words,
                    10**6 * freq * freq // (left * right),
                )
            )
    scored.sort(key=lambda row: (-row[6], -row[2], row[1].encode()))
    return [
        (lang, rank, *row[1:])
        for lang in {row[0] for row in scored}
        for rank, row in enumerate([row for row in scored if row[0] == lang][:top_k], 1)
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(*[st.integers(0, 3)] * 3, st.integers(1, 4))), st.integers(1, 6)
)
def test_frequent_prefixes_match_reference(rows, min_count):
    expected = Counter()
    for *keys, weight in rows:
        for length in range(1, [*keys, 0].index(0) + 1):
            expected[*keys[:length]] += weight
    table = np.array(rows, np.int64).reshape(-1, 4)
    actual = zip(
        *suffix_sort.find_frequent_prefixes(table[:, :3], table[:, 3], min_count, end=0)
    )
    assert sorted(
        (rows[row][:length], total) for row, length, total in actual
    ) == sorted(item for item in expected.items() if item[1] >= min_count)


@pytest.mark.parametrize(
    ("count", "rule"),
    [(2000, PhraseConfig()), (15, PhraseConfig(4, 2, 80)), (5, PhraseConfig(2, 1))],
)
def test_rankings_match_reference(spark, many_partitions, count, rule):
    docs = made_up(1, 300) + made_up(1, 20) + [("fr", text) for text in BLANK_TEXTS]
    docs_df = with_conflicting_columns(make_df(spark, TEXT_SCHEMA, docs)).repartition(3)
    assert_rows_equal(
        get_top_collocations(docs_df, count, rule), reference_ranking(docs, count, rule)
    )


def test_counts_are_exact_with_skewed_prefixes_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(suffix_sort, "SUFFIXES_AT_ONCE", 1000)
    repetitive_text = " ".join(f"la la la {i % 700}" for i in range(3000))
    docs = [*made_up(2, 100), ("en", repetitive_text), ("en", "w" * 100_000)]
    rule = PhraseConfig(4, 3)
    counts = count_frequent_phrases(
        make_df(spark, TEXT_SCHEMA, docs).repartition(2), rule, bucket_suffixes=500
    )
    expected = [
        (k[0], " ".join(k[1:]), len(k) - 1, n)
        for k, n in reference_counts(docs, 4).items()
    ]
    assert_rows_equal(counts.phrases, [row for row in expected if row[3] >= 3])


def test_skewed_bigram_is_balanced_across_buckets():
    texts = [f"of the {i}" for i in range(5000)]
    batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    prefix_stats = pa.Table.from_batches(suffix_sort.take_census([batch], 3))
    skewed_prefixes = prefix_stats["prefix"].drop_null().to_numpy().view(np.uint64)
    loads = Counter()
    for row in next(suffix_sort.route([batch], 3, 10, skewed_prefixes)).to_pylist():
        loads[row["bucket"]] += len(row["weights"])
    assert len(skewed_prefixes) == 1 and max(loads.values()) < 1.2 * min(loads.values())


def test_scores_stay_exact_beyond_64_bits(spark):
    freq = 10**15 + 1
    rows = [("en", "x y", 2, freq), ("en", "x", 1, freq), ("en", "y", 1, freq + 1)]
    word_totals_df = make_df(spark, "lang string, n long", [("en", 3 * freq)])
    scored_df = score_collocations(
        PhraseCounts(make_df(spark, suffix_sort.COUNTS, rows), word_totals_df)
    )
    assert_rows_equal(
        scored_df, [("en", "x y", freq, freq, freq + 1, 3 * freq, 999_999)]
    )


@pytest.mark.parametrize("docs", [[], [(None, None), ("en", "..."), ("en", "")]])
def test_input_without_words_returns_no_phrases(spark, docs):
    assert get_top_collocations(make_df(spark, TEXT_SCHEMA, docs), 5).isEmpty()
    with pytest.raises(ValueError):
        PhraseConfig(max_words=1)
