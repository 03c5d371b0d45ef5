"""Boilerplate line removal using fixed-depth parse tree templates (He et al., ICWS 2017).

Tokens containing a digit are masked, then each line is routed to a leaf by its token count and
leading tokens. Within a leaf, lines that match in most positions form a template, with a wildcard
wherever they differ. A template that recurs across documents is boilerplate.

The tree is implemented as a grouping key, not an in-memory structure. Identical lines are counted
first, and any token too rare in its position to belong to a recurring template is replaced with a
wildcard up front. This filters out ordinary prose using counts alone, regardless of leaf size.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from assentry.functions.columns import evaluate_once, bind_once
from assentry.llm.texts import repartition_small_input
from assentry.operators.graph import connected_components, label_local_components
from assentry.operators.lookup import broadcast_if_small, lookup_join
from assentry.operators.sequence import in_order
from assentry.operators.tiles import compare_in_tiles
from assentry.workspace import materialize, scratch_table, add_package_to_worker_path

NUMBER, WILDCARD = "<#>", "<*>"
_LINES_PER_PIECE = 2000
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class TemplateConfig:
    """Line parsing settings and the minimum document frequency of a boilerplate template.

    ``similarity`` is the minimum fraction of a line's tokens that its template must retain.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5


def strip_boilerplate(
    docs: DataFrame, config: TemplateConfig = TemplateConfig(), keep_first: bool = True
) -> DataFrame:
    """Remove boilerplate from each (doc_id, text) row and return (doc_id, text, n_lines, n_dropped).

    With ``keep_first``, the document with the lowest id keeps a template's lines, so a heavily
    duplicated text is not lost entirely. All other lines, including blank ones, are unchanged.

    A null text stays null and has zero lines. Texts and lines are never truncated. Rows with the
    same id count as one document, and each is stripped. Rows with a null id are unchanged. Other
    columns are ignored, and empty input returns an empty result.
    """
    return _remove_boilerplate_lines(docs, config, keep_first, keep_copies=False).drop(
        "row"
    )


def drop_boilerplate(
    docs: DataFrame, config: TemplateConfig = TemplateConfig(), keep_first: bool = True
) -> DataFrame:
    """Strip boilerplate and drop rows that contained nothing else, preserving all columns.

    Exact duplicates of the document that keeps a template also keep it, unless there are enough of
    them to count as boilerplate. They stay identical, so downstream deduplication still finds them.
    """
    stripped = _remove_boilerplate_lines(
        docs, config, keep_first, keep_copies=keep_first
    )
    retained = stripped.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def find_recurring_templates(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return (template, n_documents, first_doc_id) for each boilerplate template, for manual review."""
    lines = materialize(_route_lines_to_leaves(docs, config))
    templates = materialize(_mine_templates(docs, lines, config))
    recurring = _find_recurring_template_ids(
        _join_template_ids(lines, templates), config
    )
    template_texts = templates.select("template_id", "template").distinct()
    return template_texts.join(recurring, "template_id").drop("template_id")


def generalise(lines: Sequence[str], similarity: float) -> list[str]:
    """Return the template for each line in a leaf, assigning each line to its closest match.

    All lines must have the same number of tokens, separated by single spaces.
    """
    templates = []
    assignments = []
    inverted_index = defaultdict(set)
    rows = [line.split(" ") for line in lines]
    varying_positions = [
        pos for pos, column in enumerate(zip(*rows)) if len(set(column)) > 1
    ]
    n_common = len(rows[0]) - len(
        {*varying_positions, *(pos for pos, t in enumerate(rows[0]) if t == WILDCARD)}
    )
    for tokens in rows:
        fields = [
            (pos, tokens[pos]) for pos in varying_positions if tokens[pos] != WILDCARD
        ]
        match_counts = Counter(idx for field in fields for idx in inverted_index[field])
        best = min(match_counts, key=lambda idx: (-match_counts[idx], idx), default=0)
        if templates and (n_common + match_counts[best]) / len(tokens) >= similarity:
            for pos in varying_positions:
                if templates[best][pos] != tokens[pos]:
                    inverted_index[pos, templates[best][pos]].discard(best)
                    templates[best][pos] = WILDCARD
        else:
            best = len(templates)
            templates.append(tokens)
            for field in fields:
                inverted_index[field].add(best)
        assignments.append(best)
    template_texts = [" ".join(tokens) for tokens in templates]
    return [template_texts[idx] for idx in assignments]


def _remove_boilerplate_lines(
    docs: DataFrame, config: TemplateConfig, keep_first: bool, keep_copies: bool
) -> DataFrame:
    with scratch_table(_route_lines_to_leaves(docs, config)) as lines:
        occurrences = _join_template_ids(
            lines, materialize(_mine_templates(docs, lines, config).drop("template"))
        )
        lines_to_drop = lookup_join(
            occurrences,
            _find_recurring_template_ids(occurrences, config),
            ["template_id"],
        )
        if keep_copies:
            exempt_duplicates = materialize(
                _find_first_doc_duplicates(lines_to_drop, config)
            )
            lines_to_drop = lines_to_drop.join(
                exempt_duplicates, exempt_duplicates.columns, "anti"
            )
        if keep_first:
            lines_to_drop = lines_to_drop.filter("doc_id != first_doc_id")
        lines_to_drop = materialize(
            lines_to_drop.groupBy(*_ROW_KEY).agg(
                collect_set("line_no").alias("dropped")
            )
        )

    def concat_retained_lines(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = col("row.text")
    stripped = when(isnull("dropped"), text).otherwise(
        bind_once(_split_lines(text), concat_retained_lines)
    )
    rows = docs.select("doc_id", _text_hash(), struct("*").alias("row"))
    return rows.join(lines_to_drop, _ROW_KEY, "left").select(
        "doc_id",
        evaluate_once(stripped).alias("text"),
        coalesce(_count_occurrences(text, "\n") + 1, lit(0))
        .cast("long")
        .alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        "row",
    )


def _route_lines_to_leaves(docs: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return (doc_id, text_hash, line_no, leaf, line_id) for each non-blank line."""
    texts = repartition_small_input(docs.select("doc_id", "text").dropna())
    lines = texts.select("doc_id", _text_hash(), "text").select(
        *_ROW_KEY, posexplode(_split_lines(col("text"))).alias("line_no", "raw")
    )
    line = col("line")
    leaf = xxhash64(
        _count_occurrences(line, " "), substring_index(line, " ", config.leading_tokens)
    )
    return (
        lines.withColumn("line", evaluate_once(_mask_digit_tokens(col("raw"))))
        .filter(line != "")
        .select(
            *_ROW_KEY, "line_no", leaf.alias("leaf"), xxhash64(line).alias("line_id")
        )
    )


def _mine_templates(
    docs: DataFrame, lines: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return (line_id, template, template_id) for each distinct candidate boilerplate line."""
    with scratch_table(_select_candidate_lines(docs, lines, config)) as candidates:
        masked_lines = materialize(_mask_rare_tokens(candidates, config))
    return _parse_line_templates(masked_lines, config).select(
        "line_id", col("line").alias("template"), xxhash64("line").alias("template_id")
    )


def _parse_line_templates(masked_lines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Replace the line in each (leaf, line_id, line) row with its template.

    Each leaf's distinct lines are sorted and generalized in bounded-size chunks. If a leaf spans
    several chunks, their partial templates are generalized again within each connected component of
    similar templates. Regardless of leaf size, no two final templates are similar enough to merge.
    """
    distinct_lines = materialize(masked_lines.select("leaf", "line").distinct())
    ordered = in_order(distinct_lines, ["leaf"], ["line"], materialize)
    chunks = ordered.with_running_sum("rank", lit(1)).rows.selectExpr(
        "leaf", f"(rank - 1) div {_LINES_PER_PIECE} AS piece", "line"
    )
    templates = materialize(_generalize_lines(chunks, config))
    multi_chunk_leaves = templates.filter("piece = 1").select("leaf").distinct()
    if not multi_chunk_leaves.isEmpty():
        partial_templates = templates.join(
            broadcast_if_small(multi_chunk_leaves), "leaf", "semi"
        )
        partial_templates = partial_templates.selectExpr(
            "leaf", "template AS line"
        ).distinct()
        partial_templates = materialize(
            partial_templates.withColumn("node", xxhash64("leaf", "line"))
        )
        clustered = partial_templates.join(
            connected_components(_find_template_edges(partial_templates, config)),
            "node",
        )
        merged = _generalize_lines(
            clustered.selectExpr("leaf", "component AS piece", "line"), config
        )
        merged = materialize(
            merged.selectExpr("leaf", "line AS template", "template AS final")
        )
        templates = templates.join(merged, ["leaf", "template"], "left")
        templates = templates.withColumn("template", coalesce("final", "template"))
    return masked_lines.join(templates, ["leaf", "line"]).selectExpr(
        "leaf", "line_id", "template AS line"
    )


def _find_template_edges(
    partial_templates: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return (source, target) edges that connect all similar (leaf, line, node) partial templates."""

    def compare_tile(tile: pa.Table, second_block: int) -> pa.Table:
        pairs = _find_similar_line_pairs(
            tile["line"].chunk(0), second_block, config.similarity
        )
        roots = label_local_components(len(tile), *pairs)
        nodes = tile["node"].to_numpy()
        is_non_root = roots != np.arange(len(tile))
        return pa.table(
            {"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
        )

    prefix_fields = materialize(_select_prefix_filter_fields(partial_templates, config))
    n_blocks = ceil(col("count") / _LINES_PER_PIECE).alias("blocks")
    shared_fields = materialize(
        prefix_fields.groupBy("field")
        .count()
        .filter("count > 1")
        .select("field", n_blocks)
    )
    members = prefix_fields.join(broadcast_if_small(shared_fields), "field").join(
        partial_templates.drop("leaf"), "node"
    )
    block = pmod("node", "blocks")
    schema = "source long, target long"
    return compare_in_tiles(
        members, ["field"], block, col("blocks"), compare_tile, schema
    )


def _select_prefix_filter_fields(
    partial_templates: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return (node, field) for each template's prefix: its rarest (position, token) fields.

    The prefix has one more field than may mismatch, so similar templates always share a prefix field.
    """
    min_overlap = ceil(
        (_count_occurrences(col("line"), " ") + 1) * config.similarity - 1e-9
    ).alias("needed")
    fields = (
        partial_templates.select("leaf", "node", min_overlap, "line")
        .select(
            "leaf",
            "node",
            "needed",
            posexplode(split("line", " ")).alias("at", "token"),
        )
        .filter(col("token") != WILDCARD)
        .select("node", "needed", xxhash64("leaf", "at", "token").alias("field"))
    )
    shared_fields = materialize(fields.groupBy("field").count().filter("count > 1"))
    ranked = fields.join(broadcast_if_small(shared_fields), "field").groupBy(
        "node", "needed"
    )
    ranked = ranked.agg(sort_array(collect_list(struct("count", "field"))).alias("own"))
    prefix_length = greatest(size("own") - col("needed") + 1, lit(0)).cast("int")
    return ranked.select(
        "node", explode(F.slice("own.field", 1, prefix_length)).alias("field")
    )


def _find_similar_line_pairs(
    lines: pa.Array, second_block: int, similarity: float
) -> tuple[np.ndarray, ...]:
    """Return the row indices of the line pairs in a tile that meet the similarity threshold."""
    tokens = pc.split_pattern(lines, " ").flatten().dictionary_encode()
    codes = tokens.indices.to_numpy().reshape(len(lines), -1).T
    is_wildcard = codes == pc.index(tokens.dictionary, WILDCARD).as_py()
    left = np.where(is_wildcard, -1, codes)[:, : second_block or None]
    right = np.ascontiguousarray(codes[:, second_block:])
    overlap = np.zeros((left.shape[1], right.shape[1]), np.min_scalar_type(len(codes)))
    for left_codes, right_codes in zip(left, right):
        overlap += left_codes[:, None] == right_codes
    min_overlap = np.count_nonzero(np.arange(len(codes) + 1) / len(codes) < similarity)
    source, target = np.nonzero(overlap >= min_overlap)
    return source, target + second_block


def _select_candidate_lines(
    docs: DataFrame, lines: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return the distinct lines of sufficiently large leaves, reading each from a single document."""
    leaves = lines.groupBy("leaf").count()
    leaves = materialize(
        leaves.filter(col("count") >= config.min_documents).select("leaf")
    )
    examples = materialize(
        lines.join(broadcast_if_small(leaves), "leaf")
        .groupBy("leaf", "line_id")
        .agg(
            count("*").alias("uses"),
            F.min("doc_id").alias("doc_id"),
            min_by("line_no", "doc_id").alias("line_no"),
        )
    )
    examples_by_doc = examples.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("wanted")
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(examples_by_doc, examples), "doc_id"
    )

    def attach_raw_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda example: example.withField("raw", get(lines, example.line_no)),
        )

    return (
        texts.select(inline(bind_once(_split_lines(col("text")), attach_raw_lines)))
        .withColumn("line", evaluate_once(_mask_digit_tokens(col("raw"))))
        .filter(xxhash64("line") == col("line_id"))
        .select("leaf", "line_id", "uses", "line")
        .distinct()
    )


def _mask_rare_tokens(candidates: DataFrame, config: TemplateConfig) -> DataFrame:
    """Mask tokens that are rare in their position and drop candidates with too few tokens left."""
    fields = candidates.select(
        "leaf", "line_id", "uses", posexplode(split("line", " ")).alias("at", "token")
    ).select("line_id", "uses", "at", xxhash64("leaf", "at", "token").alias("field"))
    support = fields.groupBy("field").agg(F.sum("uses").alias("support"))
    frequent_fields = materialize(
        support.filter(col("support") >= config.min_documents).select("field")
    )
    unmasked_positions = fields.join(
        broadcast_if_small(frequent_fields), "field"
    ).groupBy("line_id")
    unmasked_positions = unmasked_positions.agg(
        sort_array(collect_list("at")).alias("kept")
    )

    def build_masked_line(tokens: Column) -> Column:
        def prepend_wildcards(pos: Column, idx: Column) -> Column:
            n_masked = pos - coalesce(get("kept", idx - 1), lit(-1)) - 1
            return concat(repeat(lit(f"{WILDCARD} "), n_masked), tokens[pos])

        trailing_wildcards = repeat(
            lit(f" {WILDCARD}"), size(tokens) - 1 - array_max("kept")
        )
        return concat(
            array_join(transform("kept", prepend_wildcards), " "), trailing_wildcards
        )

    line = col("line")
    return (
        candidates.join(unmasked_positions, "line_id")
        .filter(size("kept") / (_count_occurrences(line, " ") + 1) >= config.similarity)
        .select(
            "leaf",
            "line_id",
            bind_once(split(line, " "), build_masked_line).alias("line"),
        )
    )


def _generalize_lines(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Add a ``template`` column to distinct (leaf, piece, line) rows, one chunk at a time."""

    def assign_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (leaf, chunk_id), group in groupby(rows, key=lambda row: row[:2]):
            texts = [line for _, _, line in group]
            for line, template in zip(texts, generalise(texts, config.similarity)):
                yield {
                    "leaf": leaf,
                    "piece": chunk_id,
                    "line": line,
                    "template": template,
                }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = assign_templates(batches)
        while batch_rows := list(islice(rows, _LINES_PER_PIECE)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    add_package_to_worker_path(lines.sparkSession)
    partitioned = lines.repartition("leaf", "piece").sortWithinPartitions(
        *lines.columns
    )
    return partitioned.mapInArrow(
        process_partition, "leaf long, piece long, line string, template string"
    )


def _join_template_ids(lines: DataFrame, templates: DataFrame) -> DataFrame:
    return lines.join(
        broadcast_if_small(templates.select("line_id", "template_id")), "line_id"
    )


def _find_recurring_template_ids(
    occurrences: DataFrame, config: TemplateConfig
) -> DataFrame:
    return (
        occurrences.groupBy("template_id")
        .agg(
            count_distinct("doc_id").alias("n_documents"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .filter(col("n_documents") >= config.min_documents)
    )


def _find_first_doc_duplicates(
    occurrences: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return (template_id, text_hash) for duplicated first documents with under ``min_documents`` copies."""
    return (
        occurrences.groupBy("template_id", "first_doc_id", "text_hash")
        .agg(
            count_distinct("doc_id").alias("copies"), F.min("doc_id").alias("original")
        )
        .filter(
            f"original = first_doc_id AND copies > 1 AND copies < {config.min_documents}"
        )
        .select("template_id", "text_hash")
    )


def _mask_digit_tokens(raw: Column) -> Column:
    """Normalize whitespace and mask tokens containing a digit, unless every token contains one."""
    normalized = trim(regexp_replace(raw, r"\s+", " "))
    masked = regexp_replace(normalized, r"(?<!\S)[^\s\d]*+\d\S*", NUMBER)
    is_plain = ~raw.rlike(r"[\d\x09-\x0D]") & ~raw.contains("  ")
    has_word = raw.rlike(r"(?<!\S)[^\s\d]++(?!\S)")
    return when(is_plain, trim(raw)).when(has_word, masked).otherwise(normalized)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")
