from __future__ import annotations

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm.fenwick import FenwickTree
from kerbstone.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from tests.llm.corpus import (
    BLANK_TEXTS,
    CONFLICTING_COLUMNS,
    TEXT_SCHEMA,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"\S+\s*|\s+",
    "character": r"(?s).",
}
RESULT_COLUMNS = ["n", "form", "prefix_chars", "middle_chars"]


def reference_infill(
    doc_id: int | None, text: str | None, rule: InfillingConfig
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[rule.unit], text, re.ASCII)
    digest = hashlib.sha256(f"{rule.seed}:{doc_id}".encode()).hexdigest()
    hashes = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    has_sentinel = any(sentinel in text for sentinel in rule.markers.values())
    if doc_id is None or not text or has_sentinel or hashes[2] % 100 >= rule.percent:
        return doc_id, text, len(units), "plain", None, None
    start, stop = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:stop], units[stop:])
    )
    context = [rule.prefix + prefix, rule.suffix + suffix]
    form = "psm"
    if hashes[3] % 100 < rule.spm_percent:
        context, form = context[::-1], "spm"
    return (
        doc_id,
        "".join(context) + rule.middle + middle,
        len(units),
        form,
        len(prefix),
        len(middle),
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1))
def test_fenwick_tree_matches_prefix_sums(counts):
    prefix_sums = np.cumsum([(0, 0), *counts], axis=0)
    tree = FenwickTree(np.array(counts))
    assert (tree.sums_before(np.arange(len(prefix_sums))) == prefix_sums).all()
    targets = np.arange(prefix_sums[-1, 0] + 1)
    indices, actual_sums = tree.descend(targets)
    assert (indices == np.searchsorted(prefix_sums[1:, 0], targets, "right")).all()
    assert (actual_sums == prefix_sums[indices]).all()


@pytest.mark.parametrize(
    "rule",
    [
        InfillingConfig(7, 100),
        InfillingConfig(-1, 70, 20, "word", "«pre»", "«mid»", "«suf»"),
        InfillingConfig(3, 100, 50, "character"),
    ],
)
def test_output_matches_reference_and_round_trips(spark, rule):
    random = Random(1)
    fragments = [
        "a",
        "bc",
        " ",
        "\n",
        "\n",
        "\r\n",
        "é",
        "눈",
        "😀",
        "<",
        "P",
        ">",
        "\0",
    ]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(400))) for _ in range(300)
    ]
    texts += [
        *BLANK_TEXTS,
        "\n",
        "x" * 127 + "\n",
        "x" * 128,
        "a <M> b",
        "«mid»",
        "<S",
        "M>",
    ]
    texts += ["é\n" * 700_000, "y" * 1_200_000]
    docs = [
        *enumerate(texts, -5),
        (None, "one\ntwo"),
        (-5, texts[0]),
        (-5, "other\ntext\n"),
    ]
    result_df = fill_in_middle(make_df(spark, TEXT_SCHEMA, docs).repartition(3), rule)
    assert_rows_equal(
        result_df.withColumn("original", restore_text("text", "form", rule)),
        [(*reference_infill(doc_id, text, rule), text or "") for doc_id, text in docs],
    )


def test_preserves_extra_columns_and_avoids_shuffle(spark):
    # The synthetic bytes are deliberately invalid UTF-8.
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF') AS text", "'x' AS form"
    )
    result_df = fill_in_middle(
        with_conflicting_columns(docs_df), InfillingConfig(percent=0)
    )
    assert sorted(result_df.columns) == sorted(
        ["doc_id", "text", *CONFLICTING_COLUMNS, *RESULT_COLUMNS]
    )
    assert_rows_equal(
        result_df.select("text", "form", "row"), [("a�", "plain", "extra")]
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert fill_in_middle(make_df(spark, TEXT_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "wrong",
    [
        {"unit": "page"},
        {"percent": 101},
        {"prefix": "<S>"},
        {"middle": "@@"},
        {"suffix": ""},
    ],
)
def test_rejects_invalid_or_irreversible_config(wrong):
    with pytest.raises(ValueError):
        InfillingConfig(**wrong)
