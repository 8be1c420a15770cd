"""Template-based boilerplate line removal, using only DataFrame operations.

Lines are parsed like log messages, with a fixed-depth parse tree (He, Zhu, Zheng and Lyu, 2017). Tokens that are
clearly values are masked with wildcards. Each line is then routed to a leaf by its token count and leading tokens,
and the fields where it differs from similar lines are masked too. Templates are derived from aggregate counts rather
than incrementally, so the result is independent of row order and no leaf has to fit in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    greatest,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from keyloom.llm.documents import (
    DOCUMENT_KEY,
    all_matches,
    select_keyed_texts,
    dedup_priority,
    inner_join_findings,
    join_findings,
)
from keyloom.operators.joins import lookup_join
from keyloom.plans.lineage import Snapshot, leaves_only_result

WILDCARD = "<*>"
MIN_DOCUMENTS = 10

# Identifies a token as a number, date, identifier, email address or URL.
_VALUE_MARKER_PATTERN = r"[0-9@]|://"
_VALUE_TOKEN_PATTERN = rf"(?<!\S)\S*?(?:{_VALUE_MARKER_PATTERN})\S*"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree configuration for extracting line templates.

    Every token after the first ``leading_tokens`` is a field, regardless of line length. ``similarity`` is the
    minimum fraction of a line's tokens that must stay constant.
    """

    leading_tokens: int = 2
    similarity: float = 0.7

    def __post_init__(self):
        if self.leading_tokens < 0 or not 0 < self.similarity <= 1:
            raise ValueError(
                f"{self} needs 0 or more leading tokens and a similarity above 0 and up to 1"
            )

    def leaf(self, tokens: Column) -> Column:
        """Return a line's leaf key: a hash of its token count and leading tokens."""
        return xxhash64(size(tokens), F.slice(tokens, 1, self.leading_tokens))

    def fields(self, tokens: Column) -> Column:
        """Return the tokens after the leading tokens, or a single empty field if there are none."""
        has_fields = size(tokens) > self.leading_tokens
        return when(
            has_fields, F.slice(tokens, self.leading_tokens + 1, size(tokens))
        ).otherwise(lit([""]))

    def min_constant_fields(self, n_fields: Column) -> Column:
        """Return the minimum number of a line's fields that must stay constant."""
        n_constant = ceil(
            (n_fields + self.leading_tokens)
            * lit(self.similarity).cast("decimal(10,9)")
        )
        return greatest(n_constant - self.leading_tokens, lit(1)).cast("int")

    def render(self, tokens: Column, variable_fields: Column) -> Column:
        """Render a line's template as a string, with wildcards for its variable fields."""

        def mask_token(token: Column, index: Column) -> Column:
            return when(
                array_contains(variable_fields, index - self.leading_tokens), WILDCARD
            ).otherwise(token)

        return array_join(transform(tokens, mask_token), " ")


def strip_templates(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
) -> DataFrame:
    """Drop every line whose template occurs in at least ``min_documents`` distinct texts.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_dropped`` and the dropped lines' ``templates``.
    Texts are split on line feeds. Blank lines are kept, and kept lines are unchanged. Exact duplicates of a text count
    once, so duplication alone never removes a document's lines. Repeats within a text also count once, but
    near-duplicates count separately. With ``keep_first``, each template is retained in the text with the lowest
    ``doc_id`` that contains it, so one occurrence of a widely copied passage is preserved.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``; empty input gives no rows.
    Other columns are ignored. A null text stays null and, like an empty one, has no lines. Lines are not truncated.
    """
    stripped = _remove_recurring_lines(
        docs, _find_recurring_lines(docs, min_documents, tree, keep_first)
    )
    tokens = transform(
        "dropped", lambda line: _template_tokens(col("lines")[line["line_no"]])
    )
    return stripped.select(
        "doc_id",
        col("kept").alias("text"),
        when(col("doc.text") != "", size("lines")).otherwise(0).alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).alias("n_dropped"),
        coalesce(
            zip_with(tokens, "dropped.variable_fields", tree.render), array()
        ).alias("templates"),
    )


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` as :func:`strip_templates` does, preserving all input columns.

    Documents that lose all their non-blank lines are filtered out. Those that were already null or blank are kept.
    """
    stripped = _remove_recurring_lines(
        docs, _find_recurring_lines(docs, min_documents, tree, keep_first)
    )
    remaining = stripped.filter("dropped IS NULL OR size(dropped) < n_filled")
    return remaining.select(
        col("doc").withField("text", col("kept")).alias("doc")
    ).select("doc.*")


def _remove_recurring_lines(docs: DataFrame, recurring_lines: DataFrame) -> DataFrame:
    joined = join_findings(docs, recurring_lines)
    kept_line_numbers = array_except(
        sequence(lit(0), size("lines") - 1), "dropped.line_no"
    )
    cleaned_text = array_join(
        transform(kept_line_numbers, lambda line_no: col("lines")[line_no]), "\n"
    )
    return joined.withColumn("lines", split("doc.text", "\n")).withColumns(
        {
            "kept": when(isnull("dropped"), col("doc.text")).otherwise(cleaned_text),
            "n_filled": size(F.filter("lines", _is_non_blank)),
        }
    )


@leaves_only_result
def _find_recurring_lines(
    docs: DataFrame, min_documents: int, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    """Return the lines to remove as a ``dropped`` array per affected document. Lines are compared by hash."""
    if min_documents < 2:
        raise ValueError("a template has to occur in at least two documents to recur")
    lines = _extract_candidate_lines(docs, min_documents, tree).withColumn(
        "wording", xxhash64("leaf", "fields")
    )
    templates = _extract_templates(lines, min_documents, tree)
    lines = Snapshot(
        lookup_join(lines.drop("leaf", "fields"), templates, "wording")
    ).rows
    doc_frequencies = lines.groupBy("template").agg(
        count_distinct("text_hash").alias("n_texts")
    )
    if keep_first:
        first_texts = lines.groupBy("template").agg(
            F.min(dedup_priority())["text_hash"].alias("text_hash")
        )
        lines = lookup_join(lines, first_texts, ["template", "text_hash"], "left_anti")
    return (
        lookup_join(
            lines,
            doc_frequencies.filter(col("n_texts") >= min_documents),
            "template",
            "left_semi",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set(struct("line_no", "variable_fields"))).alias(
                "dropped"
            )
        )
    )


@leaves_only_result
def _extract_candidate_lines(
    docs: DataFrame, min_documents: int, tree: TemplateTree
) -> DataFrame:
    """Return the lines that may recur, with hashed ``fields``. Hashes for all lines would be larger than the text."""
    positions = _find_candidate_line_positions(docs, min_documents, tree)
    field_hashes = transform(tree.fields(col("tokens")), lambda field: xxhash64(field))
    return (
        inner_join_findings(docs, positions)
        .withColumn("lines", split("text", "\n"))
        .selectExpr(
            *DOCUMENT_KEY,
            "inline(transform(places, place -> struct(place, lines[place.line_no] AS line)))",
        )
        .select(*DOCUMENT_KEY, "place.*", _template_tokens(col("line")).alias("tokens"))
        .select(*DOCUMENT_KEY, "line_no", "leaf", field_hashes.alias("fields"))
    )


@leaves_only_result
def _find_candidate_line_positions(
    docs: DataFrame, min_documents: int, tree: TemplateTree
) -> DataFrame:
    """Find lines whose leaf has at least ``min_documents`` lines, as a ``places`` array per affected document."""
    lines = Snapshot(
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(_is_non_blank(col("line")))
        .select(*DOCUMENT_KEY, "line_no", _template_tokens(col("line")).alias("tokens"))
        .select(*DOCUMENT_KEY, "line_no", tree.leaf(col("tokens")).alias("leaf"))
    ).rows
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= min_documents)
    )
    return (
        lookup_join(lines, frequent_leaves, "leaf", "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("line_no", "leaf")).alias("places"))
    )


def _extract_templates(
    lines: DataFrame, min_documents: int, tree: TemplateTree
) -> DataFrame:
    """Return the ``template`` and ``variable_fields`` for each line hash (``wording``) with enough frequent fields.

    A field's support is the number of texts with the same value at the same position in the leaf. The fields with
    the highest support are constant, as is any other field with at least half the lowest support among them.
    """
    distinct_lines = lines.groupBy("wording", "leaf", "fields").agg(
        count_distinct("text_hash").alias("n_texts")
    )
    field_values = (
        Snapshot(distinct_lines)
        .rows.withColumn("n_fields", size("fields"))
        .selectExpr(
            "wording",
            "leaf",
            "n_fields",
            "n_texts",
            "posexplode(fields) AS (index, field)",
        )
        .withColumn("value", xxhash64("leaf", "index", "field"))
    )
    frequent_values = (
        field_values.groupBy("value")
        .agg(F.sum("n_texts").alias("support"))
        .filter(col("support") >= min_documents)
    )
    supported_lines = (
        lookup_join(field_values, frequent_values, "value")
        .groupBy("wording", "n_fields")
        .agg(
            sort_array(
                collect_list(struct("support", "index", "value")), asc=False
            ).alias("cells")
        )
        .withColumn("needed", tree.min_constant_fields(col("n_fields")))
        .filter("size(cells) >= needed")
        .selectExpr(
            "*",
            "filter(cells, cell -> 2 * cell.support >= cells[needed - 1].support) AS constant",
        )
    )
    return supported_lines.selectExpr(
        "wording",
        "xxhash64(sort_array(constant.value)) AS template",
        "array_except(sequence(0, n_fields - 1), constant.index) AS variable_fields",
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _template_tokens(line: Column) -> Column:
    """Tokenise a line and mask its values. A line of only values, such as a row of numbers, is left unmasked."""
    masked = regexp_replace(line, _VALUE_TOKEN_PATTERN, WILDCARD)
    return all_matches(
        when(
            line.rlike(_VALUE_MARKER_PATTERN) & masked.rlike(r"\p{L}"), masked
        ).otherwise(line),
        r"\S+",
    )
