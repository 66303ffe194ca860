from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from kerbstone.llm.mixing import COPY_SCALE, MixConfig, mix, build_mix_plan
from tests.llm.corpus import BLANK_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

SOURCE_TEXT_SCHEMA = "doc_id bigint, source string, text string"


def make_sized_docs(sizes: list[tuple]) -> list[tuple]:
    return [(n, source, "w " * size) for n, (source, size) in enumerate(sizes)]


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    sizes = [("B", 10), ("a", 40), ("é", 100), ("\uff5e", 0), ("😀", 100), (None, 150)]
    plan_df = build_mix_plan(
        make_df(spark, SOURCE_TEXT_SCHEMA, make_sized_docs(sizes)),
        MixConfig((5, 2, 1), 1.5, 2),
    )
    targets = {
        "B": 20.0,
        "a": 80.0,
        "é": 150.0,
        "\uff5e": 0.0,
        "😀": 200.0,
        None: 150.0,
    }
    assert_rows_equal(
        plan_df.select("source", "source_size", "target"),
        [(*s, targets[s[0]]) for s in sizes],
    )


def test_named_weights_with_unreachable_budget(spark):
    docs_df = make_df(
        spark,
        SOURCE_TEXT_SCHEMA,
        make_sized_docs([("web", 4), ("", 3), (None, 5), ("-", 7)]),
    )
    plan_df = build_mix_plan(
        docs_df, MixConfig({"web": 1, None: 3, "": 2}, budget=10, max_repeats=3)
    )
    assert_rows_equal(
        plan_df.select("source", "taken"), [("web", 12), ("", 9), (None, 15), ("-", 0)]
    )


def test_each_source_is_within_one_document_of_its_target(spark, many_partitions):
    rng = Random(1)
    sources = rng.choices(["hot"] * 5 + list("abcdefghi"), k=3000)
    docs = make_sized_docs(
        [(source, int(rng.lognormvariate(3, 1))) for source in sources]
    )
    config = MixConfig((5, 2, 1), 1.1, 2)
    plan_df = build_mix_plan(make_df(spark, SOURCE_TEXT_SCHEMA, docs), config)
    rows = plan_df.collect()
    for source in set(sources):
        source_rows = [row for row in rows if row.source == source and row.size]
        rate = source_rows[0].target / source_rows[0].source_size
        assert all(
            abs(row.copies - rate) < 1 and row.copies <= 2 for row in source_rows
        )
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows))
            < 1.001
        )
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.1 * sum(row.size for row in rows)
    )
    reordered_df = make_df(spark, SOURCE_TEXT_SCHEMA, docs[::-1]).repartition(5)
    assert_rows_equal(build_mix_plan(reordered_df, config), plan_df)
    assert (
        not build_mix_plan(reordered_df, MixConfig((5, 2, 1), 1.1, 2, seed=1))
        .exceptAll(plan_df)
        .isEmpty()
    )


def test_copy_counts_match_systematic_sampling_per_source(spark, many_partitions):
    rng = Random(2)
    docs = make_sized_docs(
        [(rng.choice("abc"), size) for size in rng.sample(range(1, 400), 200)]
    )
    offset_expr = (
        f"pmod(xxhash64(0L, '+' || source), {COPY_SCALE}) / {COPY_SCALE} AS offset"
    )
    plan_df = build_mix_plan(
        make_df(spark, SOURCE_TEXT_SCHEMA, docs), MixConfig((5, 2, 1), 1.3)
    ).selectExpr("*", offset_expr)
    running_totals = {}
    for row in sorted(plan_df.collect(), key=lambda row: row.size):
        previous_total = running_totals.get(row.source, row.offset)
        running_totals[row.source] = previous_total + row.target / row.source_size
        assert row.copies == int(running_totals[row.source]) - int(previous_total)


def test_copies_of_a_document_are_rarely_adjacent(spark):
    docs_df = make_df(spark, SOURCE_TEXT_SCHEMA, make_sized_docs([("web", 3)] * 500))
    doc_ids = [row.doc_id for row in mix(docs_df, MixConfig([1], budget=2)).collect()]
    assert (
        len(doc_ids) == 1000
        and sum(left == right for left, right in pairwise(doc_ids)) < 20
    )


def test_edge_case_rows_are_emitted_as_planned(spark):
    docs = [(n, "a", text) for n, text in enumerate(BLANK_TEXTS)]
    docs += [(7, "a", "x y")] * 5 + [
        (7, "b", "z"),
        (None, None, "q r s"),
        (8, "b", "w " * 300_000),
    ]
    docs_df = with_conflicting_columns(make_df(spark, SOURCE_TEXT_SCHEMA, docs))
    config = MixConfig((1,), budget=2, max_repeats=2)
    assert build_mix_plan(docs_df, config).count() == len(docs)
    mixed_df = mix(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(docs[3:] * 2)


def test_empty_table_and_null_text(spark):
    assert mix(make_df(spark, SOURCE_TEXT_SCHEMA, []), MixConfig((1,))).isEmpty()
    plan_df = build_mix_plan(
        make_df(spark, SOURCE_TEXT_SCHEMA, [(1, "a", None)]), MixConfig((1,))
    )
    assert_rows_equal(plan_df, [(1, 0, 0, 0.0, 0, 0, "a")])


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs_df = spark.range(30_250).selectExpr(
        "if(id < 50, id, -1) AS doc_id", "'two words' AS text", "'web' AS source"
    )
    mixed_df = mix(docs_df, MixConfig([1], budget=2)).selectExpr(
        "doc_id", "spark_partition_id() AS task"
    )
    assert_rows_equal(
        mixed_df.groupBy("doc_id").count(), [(-1, 60_400), *((n, 2) for n in range(50))]
    )
    assert max(size for _, size in mixed_df.groupBy("task").count().collect()) < 30_000
