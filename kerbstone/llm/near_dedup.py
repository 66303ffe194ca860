"""Cluster near-duplicate documents using bottom-k MinHash sketches.

1. Documents with identical shingle sets are collapsed into one representative.
2. An inverted index maps each retained sketch value to a posting list of documents. A pair needs
   many shared values to pass the similarity estimate, so prefix filtering removes each document
   from its longest posting lists without losing any such pair. This prevents common phrases from
   pairing unrelated documents.
3. Documents that overlap in short posting lists, and all documents in a long one, join the
   *candidate group* of that list's leader: the document whose sketch values are most frequent. A
   set of near duplicates is therefore compared once rather than once per list.
4. Candidate groups are compared in blocks of bounded size. Similarity is estimated from the union
   sketch and verified on the full shingle sets. Each task emits only a spanning forest of its edges.
5. In a multi-block group, most documents are now connected through the leader. Only the remaining
   non-core documents are compared across blocks. Two documents that have the same largest group
   (their *primary group*, in the `home` column) are compared only in that group.

Candidate groups and blocks are assigned using IDs only. Each text is stored once, regardless of how
many groups it belongs to, and is joined to its blocks just before comparison. Most texts belong to
no group and are filtered out at scan time, before any shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.llm import bottom_k, frames
from kerbstone.llm.bottom_k import SimilarityConfig
from kerbstone.llm.components import connected_components
from kerbstone.operators.skew import salted_join

# Prefix filtering keeps enough postings for near duplicates to share this many posting lists,
# which unrelated documents rarely do.
MIN_OVERLAP = 3
SHORT_POSTING_LIST_SIZE = 8

DOCUMENTS_PER_BLOCK = 128
SHINGLES_PER_BLOCK = 200_000
# Block size multiplier for the cross-block pass. A non-core document's text is shuffled once per
# block it is compared with, so larger blocks reduce shuffle volume.
NON_CORE_BLOCKS = 6

DOC_VERSION_KEYS = ["doc_id", "version"]


def cluster_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    docs_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates, returning `n_shingles`, `component_id` and `kept` per `doc_id`.

    `component_id` is the smallest ID in the document's connected component. Text is split into
    words on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle size yields
    one shingle; a null text or one without words yields none and matches nothing. Rows with a null
    ID are dropped. Rows with the same ID are treated as one document, represented by the text with
    the smallest hash, which is returned as `version`. Texts are never truncated, other columns are
    ignored, and empty input produces empty output. `docs_per_block` does not affect the result.
    """
    texts = frames.select_versioned_text(docs).dropna(subset="doc_id")
    with frames.intermediates(docs) as materialize:
        # The sketches are the largest tables, so release them before shuffling any text.
        with frames.intermediates(docs) as materialize_temp:
            raw_sketches = texts.mapInArrow(
                partial(bottom_k.sketch, rule=rule), bottom_k.SKETCH_SCHEMA
            )
            sketches = materialize_temp(raw_sketches)
            members = materialize(_with_representatives(sketches))
            representatives = members.filter("doc_id = node AND n_shingles > 0").drop(
                "node"
            )
            unique_sketches = frames.deduplicate_by_key(
                sketches.select(*DOC_VERSION_KEYS, "sketch"), DOC_VERSION_KEYS
            )
            unique_sketches = materialize_temp(
                unique_sketches.join(representatives, DOC_VERSION_KEYS)
            )
            postings = materialize(
                _with_leaders(
                    materialize_temp(
                        _build_postings(unique_sketches, rule, materialize_temp)
                    )
                )
            )
        candidate_groups = _build_candidate_groups(postings).join(
            representatives, "doc_id"
        )
        load = F.greatest(
            "n_shingles", F.lit(SHINGLES_PER_BLOCK // docs_per_block)
        ).alias("load")
        candidates = materialize(
            candidate_groups.select("leader", *DOC_VERSION_KEYS, load)
        )
        candidate_texts = materialize(
            frames.apply_bloom_filter(texts, candidates, DOC_VERSION_KEYS)
        )
        roots = _find_connected_components(
            candidates,
            frames.deduplicate_by_key(candidate_texts, DOC_VERSION_KEYS),
            rule,
            materialize,
        )
        clusters = salted_join(members, roots, ["node"], ["doc_id"], "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, node) AS component_id",
            "doc_id = coalesce(root, node) AS kept",
            "version",
        )
        return frames.stored(clusters)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near duplicates from `docs`, keeping the smallest `doc_id` in each cluster.

    Rows with the same ID and text are deduplicated. Rows that `cluster_near_duplicates` does not
    evaluate are kept: those with a null ID, and additional texts under the same ID.
    """
    duplicates = cluster_near_duplicates(docs, rule).filter("NOT kept")
    unique_rows = frames.deduplicate_by_key(
        frames.nest_rows_by_key(docs), DOC_VERSION_KEYS
    )
    return unique_rows.join(duplicates, DOC_VERSION_KEYS, "left_anti").select("row.*")


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Return one row per ID, with `node` set to the smallest ID that has the same shingle set."""
    min_version = F.min(F.struct("version", "n_shingles", "set_a", "set_b")).alias(
        "judged"
    )
    documents = sketches.groupBy("doc_id").agg(min_version).select("doc_id", "judged.*")
    representatives = documents.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node")
    )
    return salted_join(
        documents, representatives, ["set_a", "set_b"], ["doc_id"]
    ).selectExpr(
        *DOC_VERSION_KEYS, "n_shingles", "if(n_shingles = 0, doc_id, node) AS node"
    )


def _build_postings(
    sketches: DataFrame, rule: SimilarityConfig, materialize: frames.Materializer
) -> DataFrame:
    """Build the inverted index, prefix-filtering out each document's most frequent values.

    A document shares at least `needed` values with any near duplicate. Dropping its `needed - n`
    most frequent values, using the same global order for all documents, preserves the `n` rarest
    shared values.
    """
    numerator, denominator = rule.ratio()
    min_matches_expr = f"int(least((n_shingles * {numerator} + {denominator - 1}) div {denominator}, {rule.least_matches()}))"
    postings = sketches.selectExpr(
        "doc_id", f"{min_matches_expr} AS needed", "explode(sketch) AS value"
    )
    doc_frequencies = materialize(
        postings.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "value")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "place": F.row_number().over(frequency_window),
        "typicality": F.sum("holders").over(full_window),
    }
    return (
        salted_join(
            postings, doc_frequencies, ["value"], ["doc_id"], counted_as="holders"
        )
        .withColumns(window_columns)
        .filter(f"place > needed - {MIN_OVERLAP}")
        .select("value", "doc_id", "needed", "typicality")
    )


def _with_leaders(postings: DataFrame) -> DataFrame:
    posting_list_stats = (
        postings.groupBy("value")
        .agg(
            F.count("*").alias("length"),
            F.min_by("doc_id", F.struct(-F.col("typicality"), "doc_id")).alias(
                "leader"
            ),
        )
        .filter("length > 1")
    )
    return salted_join(
        postings.drop("typicality"), posting_list_stats, ["value"], ["doc_id"]
    )


def _build_candidate_groups(postings: DataFrame) -> DataFrame:
    """Return (`leader`, `doc_id`) rows such that every near-duplicate pair shares a leader."""
    entries = F.sort_array(F.collect_list(F.struct("doc_id", "needed")))
    short_list_members = (
        postings.filter(f"length <= {SHORT_POSTING_LIST_SIZE}")
        .groupBy("value", "leader")
        .agg(entries.alias("entries"))
        .selectExpr("leader", "entries", "posexplode(entries) AS (place, one)")
        .selectExpr("leader", "one", "explode(slice(entries, 1, place)) AS other")
        .groupBy("one", "other")
        .agg(F.count("*").alias("overlap"), F.min("leader").alias("leader"))
        .filter(f"overlap >= least({MIN_OVERLAP}, greatest(one.needed, other.needed))")
        .selectExpr("leader", "inline(array(one, other))")
    )
    columns = ["leader", "doc_id"]
    long_list_members = postings.filter(f"length > {SHORT_POSTING_LIST_SIZE}")
    return (
        short_list_members.select(columns)
        .unionByName(long_list_members.select(columns))
        .distinct()
    )


def _find_connected_components(
    candidates: DataFrame,
    texts: DataFrame,
    rule: SimilarityConfig,
    materialize: frames.Materializer,
) -> DataFrame:
    """Compute connected components over the near-duplicate edges within all candidate groups.

    `texts` must already be deduplicated.
    """
    group_sizes = candidates.groupBy("leader").agg(F.sum("load").alias("load"))
    group_sizes = group_sizes.withColumn("blocks", _block_count(F.col("load")))
    max_blocks, total_cost = group_sizes.selectExpr(
        "max(blocks)", "sum(double(blocks) * load)"
    ).first()
    max_tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(int(total_cost or 0) // SHINGLES_PER_BLOCK + 1, max_tasks)
    find_edges = partial(_find_duplicate_edges, texts=texts, rule=rule, tasks=num_tasks)

    group_members = salted_join(
        candidates, group_sizes.drop("load"), ["leader"], ["doc_id"]
    )
    block_ids_expr = "if(doc_id = leader, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    within_blocks = group_members.withColumn(
        "block", F.explode(F.expr(block_ids_expr))
    ).selectExpr(
        "leader", "block AS cell", "block", "doc_id AS label", *DOC_VERSION_KEYS
    )
    roots = connected_components(find_edges(within_blocks), materialize)
    if max_blocks in (None, 1):
        return roots
    across_blocks = _build_non_core_block_pairs(
        group_members.filter("blocks > 1"), roots, materialize
    )
    return connected_components(
        roots.unionByName(find_edges(across_blocks)), materialize
    )


def _build_non_core_block_pairs(
    candidates: DataFrame, roots: DataFrame, materialize: frames.Materializer
) -> DataFrame:
    """Pair each block of non-core documents with every block in its candidate group.

    The core is the largest subset whose members need not be compared with each other in this group:
    either one connected component, or documents that all have the same primary group elsewhere.
    """
    primary_groups = candidates.groupBy("doc_id").agg(
        F.expr("max(struct(blocks, leader)).leader AS home")
    )
    labeled = materialize(
        candidates.join(primary_groups, "doc_id")
        .join(roots, F.col("doc_id") == F.col("node"), "left")
        .selectExpr(
            "leader",
            *DOC_VERSION_KEYS,
            "load",
            "home",
            "coalesce(root, doc_id) AS label",
        )
    )
    subset_loads = (
        labeled.selectExpr(
            "leader", "load", "stack(2, false, label, true, home) AS (guests, id)"
        )
        .filter("NOT (guests AND id = leader)")
        .groupBy("leader", "guests", "id")
        .agg(F.sum("load").alias("load"))
    )
    total_load = F.sum(F.when(~F.col("guests"), F.col("load")))
    block_layout = subset_loads.groupBy("leader").agg(
        F.max(F.struct("load", "guests", "id")).alias("core"),
        _block_count((total_load - F.max("load")) / NON_CORE_BLOCKS).alias("strays"),
        _block_count(F.max("load") / NON_CORE_BLOCKS).alias("cores"),
    )
    in_core_expr = "if(core.guests, home, label) = core.id"
    return (
        salted_join(labeled, block_layout.filter("strays > 0"), ["leader"], ["doc_id"])
        .selectExpr("*", f"{in_core_expr} AS in_core", "xxhash64(doc_id) AS draw")
        .selectExpr(
            "*", "if(in_core, strays + pmod(draw, cores), pmod(draw, strays)) AS block"
        )
        .selectExpr(
            "*", "explode(sequence(0, strays + if(in_core, 0, cores) - 1)) AS other"
        )
        .selectExpr(
            "leader",
            "least(block, other) * (strays + cores) + greatest(block, other) AS cell",
            "block",
            "label",
            *DOC_VERSION_KEYS,
        )
    )


def _block_count(load: Column) -> Column:
    return F.ceil(load / SHINGLES_PER_BLOCK)


def _find_duplicate_edges(
    cells: DataFrame, texts: DataFrame, rule: SimilarityConfig, tasks: int
) -> DataFrame:
    # Assign each group's cells to partitions round-robin. The cells are filled to capacity, so
    # collisions under hash partitioning would cause skew.
    return (
        cells.join(texts, DOC_VERSION_KEYS)
        .drop(*DOC_VERSION_KEYS)
        .repartitionById(tasks, F.expr(f"int(pmod(hash(leader) + cell, {tasks}))"))
        .sortWithinPartitions(*bottom_k.CELL_KEYS, "block", "label")
        .mapInArrow(partial(bottom_k.link_cells, rule=rule), bottom_k.EDGE_SCHEMA)
    )
