"""Line deduplication with a fixed-depth template tree, based on the Drain log parser (He et al., ICWS 2017).

The tree branches on a line's token count and then on its leading tokens. Drain merges the lines in a leaf
sequentially. This implementation counts a leaf's tokens per position instead, so it is order-independent and
no task has to hold an entire leaf.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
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

from tickloom.llm.documents import (
    DOC_KEY,
    join_results,
    hint_shuffle_hash,
    bind,
    select_key_and_text,
    with_computed,
)
from tickloom.llm.scratch import ScratchSpace

# Tokens that are always treated as variables: those containing a digit, email addresses and URLs.
_VARIABLE_TOKEN = r"(?<!\S)(?:[^\s\d@]*+[\d@]|https?://)\S*+"
_WILDCARD = "<*>"

_SHAPE_KEY = ["leaf", "shape"]
_TEMPLATE_KEY = ["leaf", "template"]


@dataclass(frozen=True)
class TemplateTree:
    """Template tree settings.

    The first ``depth`` tokens route a line to its leaf. ``similarity`` is the minimum fraction of the
    remaining tokens that must be constant in a template.
    """

    depth: int = 2
    similarity: float = 0.5

    def __post_init__(self) -> None:
        if self.depth < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "depth must be at least 1, and similarity above 0 and at most 1"
            )


def _mask_variable_tokens(line: Column) -> Column:
    """Replace variable tokens with wildcards and normalize whitespace. Most prose can skip the rewrite."""
    needs_rewrite = (
        line.contains("  ") | line.contains("://") | line.rlike(r"[\d@\t-\r]")
    )
    rewritten = regexp_replace(
        regexp_replace(line, _VARIABLE_TOKEN, _WILDCARD), r"\s+", " "
    )
    return trim(when(needs_rewrite, rewritten).otherwise(line))


def _parse_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line with its ``leaf`` and ``shape``, a hash of the masked text."""

    def build_line_columns(masked: Column) -> dict[str, Column]:
        num_spaces = octet_length(masked) - octet_length(replace(masked, lit(" ")))
        leaf = xxhash64(num_spaces, substring_index(masked, " ", tree.depth))
        return {"is_blank": masked == "", "leaf": leaf, "shape": xxhash64(masked)}

    lines = texts.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return (
        with_computed(lines, _mask_variable_tokens(col("line")), build_line_columns)
        .filter("NOT is_blank")
        .select(*DOC_KEY, "line_no", *_SHAPE_KEY)
    )


def _find_shapes_with_siblings(
    texts: DataFrame, lines: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the shapes that share a leaf with another shape, each with ``masked`` text from one example document."""
    leaves = lines.groupBy("leaf").agg(
        (F.min("shape") < F.max("shape")).alias("varies")
    )
    sibling_shapes = lines.dropDuplicates(_SHAPE_KEY).join(
        scratch.table(leaves.filter("varies")).hint("shuffle_hash"), "leaf", "left_semi"
    )
    examples = sibling_shapes.groupBy(*DOC_KEY).agg(
        collect_list(struct("line_no", *_SHAPE_KEY)).alias("at")
    )

    def add_masked_text(lines: Column) -> Column:
        return transform(
            "at",
            lambda example: example.withField(
                "masked", _mask_variable_tokens(lines[example["line_no"]])
            ),
        )

    example_docs = texts.join(hint_shuffle_hash(scratch.table(examples)), DOC_KEY)
    return example_docs.select(
        inline(bind(split("text", "\n"), add_masked_text))
    ).distinct()


def _infer_templates(
    shapes: DataFrame, tree: TemplateTree, scratch: ScratchSpace
) -> DataFrame:
    """Infer a ``template`` for each shape that shares enough tokens with other shapes in its leaf.

    A token's support is the number of shapes in the leaf that have it at the same position. A line's cluster
    size (``family``) is estimated as the highest support reached by a ``similarity`` fraction of its tokens.
    Tokens with a support of at most half the cluster size are treated as variable fields.
    """
    tokens = shapes.select(*_SHAPE_KEY, split("masked", " ").alias("tokens"))
    fields = posexplode(F.slice("tokens", tree.depth + 1, size("tokens"))).alias(
        "position", "token"
    )
    cells = tokens.withColumn("fields", size("tokens") - tree.depth).select(
        *_SHAPE_KEY, "fields", fields
    )
    cells = cells.select(
        *_SHAPE_KEY, "fields", xxhash64("leaf", "position", "token").alias("cell")
    )
    support_counts = scratch.table(
        cells.groupBy("cell")
        .agg(count("*").alias("support"))
        .filter(col("support") > 1)
    )

    sorted_by_support = sort_array(collect_list(struct("support", "cell")), asc=False)
    shared_cells = (
        cells.join(support_counts, "cell")
        .groupBy(*_SHAPE_KEY, "fields")
        .agg(sorted_by_support.alias("cells"))
    )
    cluster_size = get("cells", ceil(col("fields") * tree.similarity).cast("int") - 1)[
        "support"
    ]
    constant_cells = F.filter("cells", lambda cell: 2 * cell["support"] > col("family"))
    clustered_shapes = shared_cells.withColumn("family", cluster_size).filter(
        col("family").isNotNull()
    )
    return clustered_shapes.select(
        *_SHAPE_KEY, xxhash64(constant_cells["cell"]).alias("template")
    )


def _assign_line_templates(
    docs: DataFrame, tree: TemplateTree, scratch: ScratchSpace
) -> DataFrame:
    lines = scratch.table(_parse_lines(select_key_and_text(docs), tree))
    shapes = scratch.table(
        _find_shapes_with_siblings(select_key_and_text(docs), lines, scratch)
    )
    templates = scratch.table(_infer_templates(shapes, tree, scratch))
    template = coalesce("template", "shape").alias("template")
    return scratch.table(
        lines.join(templates, _SHAPE_KEY, "left").select(
            *DOC_KEY, "line_no", "leaf", template
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def select_remaining(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return array_join(bind(split(text, "\n"), select_remaining), "\n")


def drop_template_lines(
    docs: DataFrame,
    min_docs: int = 3,
    keep_first: bool = True,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Remove from ``text`` the lines whose template occurs in at least ``min_docs`` documents.

    "Posted by Ann on 3 May" and "Posted by Bob on 14 May" share the template "Posted by <*> on <*> May". A
    line with no similar lines is its own template. With ``keep_first``, the document with the smallest id
    keeps a template's lines, so every template remains represented in the corpus. ``dropped_lines`` lists
    the zero-based numbers of the removed lines; all other lines are unchanged.

    Blank lines, null texts and empty texts are never modified. Rows with the same id count as one document,
    so duplicate rows and repeats within a text do not increase a template's document frequency. Null ids
    are treated as a single id that sorts last.
    """
    with ScratchSpace(docs.sparkSession, "templates") as scratch:
        lines = _assign_line_templates(docs, tree, scratch)
        template_stats = lines.groupBy(*_TEMPLATE_KEY).agg(
            count_distinct("doc_id").alias("docs"), F.min("doc_id").alias("first")
        )
        recurring_lines = lines.join(
            scratch.table(template_stats.filter(col("docs") >= min_docs)), _TEMPLATE_KEY
        )
        if keep_first:
            recurring_lines = recurring_lines.filter(col("doc_id") > col("first"))
        lines_to_drop = scratch.result(
            recurring_lines.groupBy(*DOC_KEY).agg(
                sort_array(collect_set("line_no")).alias("lines")
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": when(result.isNull(), col("text")).otherwise(
                _remove_lines(col("text"), result["lines"])
            ),
            "dropped_lines": coalesce(result["lines"], array()),
        }

    return join_results(docs, lines_to_drop, build_output_columns)
