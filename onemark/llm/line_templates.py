"""Template-based boilerplate line removal, using only built-in Spark functions.

Lines are parsed the way Drain (He et al., 2017) parses log messages. Numbers are masked, and a
fixed-depth tree assigns each line to a leaf by its token count and leading tokens. Within a leaf, a
token that occurs at its position in few documents is a variable field and becomes a wildcard. In a
large corpus every value of a field is frequent, so a line keeps only the most stable of the
remaining tokens, as many as a template requires. Stability is ranked in two ways: by the token's
document frequency, and by the number of frequent tokens at its position, which detects a small
template next to a large one. Each line is also compared with one *leader*, the most frequent line
containing its rarest constant token, and joins the leader's template if enough tokens match. This
catches variants of a frequent line.

A line therefore has at most four templates, and the cost is linear in the text size. Unlike Drain,
this uses corpus-wide counts, so the result does not depend on line order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onemark.functions.labels import alias_columns
from onemark.llm.frames import document_key, left_join_as_struct
from onemark.operators.joins import semi_join, bloom_filter_by_hash, skew_join
from onemark.sources.workspace import materialize

WILDCARD = "<*>"
# An ASCII alphanumeric run containing a digit: a number, or part of a date, code or hash.
_NUMBER = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
_UNEVEN_SPACING = ("  ", "\t", "\v", "\f", "\r")
_DOCUMENT = ["doc", "checksum"]


@dataclass(frozen=True)
class TemplateTree:
    """Settings for generalising lines into templates.

    Attributes:
        leading_tokens: Number of leading tokens used as tree levels below the token count.
        min_documents: Minimum number of documents a template or constant token must occur in.
        min_constant_share: Minimum fraction of a line's tokens that its template keeps constant.
    """

    leading_tokens: int = 2
    min_documents: int = 5
    min_constant_share: float = 0.7


def find_recurring_templates(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each `template` that `drop_template_lines` drops, with `n_documents` and `n_lines`.

    A line may count towards several templates.
    """
    lines = _find_candidate_lines(docs, tree, id_column, text_column)
    generalised, followers = _find_patterns_and_leaders(lines, tree)
    token_matches = followers.select(
        "leader", F.posexplode(_leader_token_matches()).alias("position", "agrees")
    )
    variable_positions = F.collect_set(
        F.when(~F.col("agrees"), F.col("position"))
    ).alias("fields")
    followers_with_fields = skew_join(
        followers, token_matches.groupBy("leader").agg(variable_positions), "leader"
    )
    leader_pattern = F.zip_with(
        F.split("leader_line", " "),
        _positions_to_mask(F.col("fields")),
        _null_if_flagged,
    )
    patterns = generalised.select("form", F.explode("patterns").alias("pattern")).union(
        followers_with_fields.select(
            F.explode(F.array("form", "leader")), leader_pattern
        )
    )
    templates = patterns.select(
        "form", F.array_join("pattern", " ", WILDCARD).alias("template")
    )
    members = skew_join(lines.select("form", *_DOCUMENT), templates.distinct(), "form")
    per_document = members.groupBy("template", *_DOCUMENT).count()
    totals = per_document.groupBy("template").agg(
        F.count("*").alias("n_documents"), F.sum("count").alias("n_lines")
    )
    return totals.where(F.col("n_documents") >= tree.min_documents)


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `kept_text` (the text minus recurring template lines), `n_lines` and `n_dropped_lines`.

    With `keep_first`, a template's lines are kept in the matching document with the smallest id, so
    heavily duplicated text is not removed from the corpus entirely. Kept lines are unchanged, and
    blank lines are always kept.

    Null text is treated as empty and has one blank line. Ids may be null or duplicated, and string
    ids are compared by hash. Rows with the same id and text count as one document and are all
    returned with the same result. Texts are read in full, and empty input gives empty output. Other
    columns pass through unless their names collide with an output column.
    """
    lines = _find_candidate_lines(docs, tree, id_column, text_column)
    recurring_forms = _find_recurring_forms(lines, tree)
    dropped_lines = skew_join(
        lines.select("form", *_DOCUMENT, "number"), recurring_forms, "form"
    )
    if keep_first:
        dropped_lines = dropped_lines.where(F.struct(*_DOCUMENT) != F.col("first"))
    # Use a set because duplicate rows produce the same line numbers.
    by_document = dropped_lines.groupBy(_DOCUMENT).agg(
        F.collect_set("number").alias("numbers")
    )

    # Size estimates ignore array lengths, so hint a sort-merge join to prevent a broadcast.
    joined, match_column = left_join_as_struct(
        docs, document_key(id_column, text_column), by_document.hint("merge")
    )
    text = F.coalesce(text_column, F.lit(""))
    line_numbers = F.col(match_column)["numbers"]
    output_columns = {
        "kept_text": F.when(line_numbers.isNull(), text).otherwise(
            _remove_lines(text, line_numbers)
        ),
        "n_lines": _pieces(text, "\n").cast("long"),
        "n_dropped_lines": F.size(F.coalesce(line_numbers, F.array())).cast("long"),
    }
    return joined.withColumns(output_columns).drop(match_column)


def _find_recurring_forms(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each `form` with recurring templates, and the `first` document across them."""
    generalised, followers = _find_patterns_and_leaders(lines, tree)
    digests = F.transform(
        "patterns", lambda tokens: _digest(F.array_join(tokens, " ", WILDCARD))
    )
    members = (
        generalised.select("form", "support", F.explode(digests).alias("template"))
        .union(followers.select("form", "support", "leader"))
        .union(followers.select("leader", "leader_support", "leader").distinct())
    )
    members = materialize(members, "templates")
    form_docs = lines.select("form", F.struct(*_DOCUMENT).alias("first"))
    first_docs = form_docs.groupBy("form").agg(F.min("first").alias("first"))

    # A frequent form alone makes its templates recurring, so only its first document is needed.
    is_frequent = F.col("support") >= tree.min_documents
    template_docs = skew_join(
        members.where(~is_frequent), form_docs.distinct(), "form"
    ).unionByName(skew_join(members.where(is_frequent), first_docs, "form"))
    # Aggregate per document first to avoid skew from templates that occur in most documents.
    per_document = template_docs.groupBy("template", "first").agg(
        F.max("support").alias("support")
    )
    totals = per_document.groupBy("template").agg(
        F.greatest(F.count("*"), F.max("support")).alias("support"),
        F.min("first").alias("first"),
    )
    recurring_forms = skew_join(
        members.drop("support"), totals.where(is_frequent), "template"
    )
    return recurring_forms.groupBy("form").agg(F.min("first").alias("first"))


def _find_candidate_lines(
    docs: DataFrame, tree: TemplateTree, id_column: str, text_column: str
) -> DataFrame:
    """Return the lines that could belong to a recurring template.

    Each row has the document key, line `number`, `leaf`, masked `line` and its digest `form`.
    """
    key = document_key(id_column, text_column)
    keyed_docs = docs.select(*alias_columns(key), F.col(text_column).alias("text"))
    lines = keyed_docs.select(
        *_DOCUMENT,
        F.posexplode(_split_normalized_lines(F.col("text"))).alias("number", "line")
    )
    line = F.trim("line")
    prefix = _mask_numbers(F.substring_index(line, " ", tree.leading_tokens))
    lines = lines.where(line != "").withColumn(
        "leaf", F.xxhash64(_pieces(line, " "), prefix)
    )

    # Filter early: most lines are in leaves too small to contain a recurring template.
    leaves = lines.groupBy("leaf").count().where(F.col("count") >= tree.min_documents)
    candidates = bloom_filter_by_hash(lines, leaves, "leaf").withColumn(
        "line", _mask_numbers(line)
    )
    return materialize(candidates.withColumn("form", _digest(F.col("line"))), "lines")


def _find_patterns_and_leaders(
    lines: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return the output of `_generalise_forms`, and the forms that match a `leader` form."""
    forms = lines.groupBy("leaf", "form", "line").agg(
        F.count_distinct(*_DOCUMENT).alias("support")
    )
    forms = materialize(forms, "forms")
    frequent_tokens = _find_frequent_tokens(forms, tree)
    generalised = materialize(
        _generalise_forms(forms, frequent_tokens, tree), "patterns"
    )

    eligible = generalised.select("form", "support", "line")
    slot_forms = semi_join(
        frequent_tokens.select("slot", "form"), generalised.select("slot")
    )
    most_frequent_form = F.max(F.struct("support", "form"))["form"].alias("leader")
    leaders = (
        slot_forms.join(eligible.drop("line"), "form")
        .groupBy("slot")
        .agg(most_frequent_form)
    )
    followers = skew_join(generalised.drop("patterns"), leaders, "slot").where(
        "form != leader"
    )
    pairs = skew_join(
        followers, eligible.toDF("leader", "leader_support", "leader_line"), "leader"
    )
    return generalised, pairs.where(
        F.size(F.array_remove(_leader_token_matches(), False))
        >= _min_constant_tokens(tree)
    )


def _leader_token_matches() -> Column:
    return F.zip_with(
        F.split("line", " "), F.split("leader_line", " "), lambda a, b: a == b
    )


def _find_frequent_tokens(forms: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the tokens of each `form` whose `slot` (leaf, position, token) has enough support.

    A token's `support` is the sum of the document counts of the leaf's distinct lines that have
    the token at that position.
    """
    tokens = forms.select(
        "*", F.posexplode(F.split("line", " ")).alias("position", "token")
    )
    tokens = tokens.withColumn("slot", F.xxhash64("leaf", "position", "token"))
    slots = tokens.groupBy("slot").agg(F.sum("support").alias("support"))
    slots = materialize(slots.where(F.col("support") >= tree.min_documents), "slots")
    candidates = bloom_filter_by_hash(
        tokens.select("form", "leaf", "position", "slot"), slots, "slot"
    )
    return materialize(skew_join(candidates, slots, "slot"), "tokens")


def _generalise_forms(
    forms: DataFrame, frequent_tokens: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return forms with enough frequent tokens, their `patterns` and rarest constant's `slot`.

    A pattern is an array of tokens with nulls at the variable positions.
    """
    cardinalities = frequent_tokens.groupBy("leaf", "position").agg(
        F.count_distinct("slot").alias("variety")
    )
    scores = F.struct(
        (-F.col("support")).alias("rarity"), "position", "variety", "slot"
    )
    scored = skew_join(frequent_tokens, cardinalities, ["leaf", "position"])
    scored = scored.groupBy("form").agg(F.collect_list(scores).alias("scores"))

    min_constants = _min_constant_tokens(tree)
    patterns = [
        _pattern(_lowest_scores_with_ties(score, min_constants))
        for score in ("rarity", "variety")
    ]
    eligible = forms.join(scored, "form").where(F.size("scores") >= min_constants)
    distinct_patterns = F.array_distinct(F.array(*patterns)).alias("patterns")
    rarest_slot = F.get(F.sort_array("scores"), min_constants - 1)["slot"].alias("slot")
    return eligible.select("form", "support", "line", distinct_patterns, rarest_slot)


def _min_constant_tokens(tree: TemplateTree) -> Column:
    """Return the minimum number of constant tokens required in a template of `line`."""
    n_tokens = _pieces(F.col("line"), " ")
    min_share = tree.min_constant_share
    n_constants = F.floor(n_tokens * min_share).cast("int")
    return F.greatest(
        n_constants + (n_constants / n_tokens < min_share).cast("int"), F.lit(1)
    )


def _lowest_scores_with_ties(score: str, n: Column) -> Column:
    """Return the `n` entries of `scores` with the lowest value of field `score`, including ties."""
    cutoff = F.get(F.sort_array(F.col("scores")[score]), n - 1)

    def null_if_above(entry: Column, max_score: Column) -> Column:
        return F.when(entry[score] <= max_score, entry)

    # Repeat the cutoff up front, since an expression inside the function is evaluated per entry.
    return F.array_compact(
        F.zip_with("scores", F.array_repeat(cutoff, F.size("scores")), null_if_above)
    )


def _pattern(constants: Column) -> Column:
    mask = _positions_to_mask(constants["position"])
    return F.zip_with(
        F.split("line", " "),
        mask,
        lambda token, is_constant: F.when(is_constant, token),
    )


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(line))


def _split_normalized_lines(text: Column) -> Column:
    """Split into lines with whitespace collapsed. Substring checks let most texts skip the regex."""
    needs_normalizing = F.greatest(
        *[text.contains(spacing) for spacing in _UNEVEN_SPACING]
    )
    normalized = F.when(
        needs_normalizing, F.regexp_replace(text, r"[ \t\x0B\f\r]+", " ")
    ).otherwise(text)
    return F.split(normalized, "\n")


def _mask_numbers(text: Column) -> Column:
    return F.regexp_replace(text, _NUMBER, WILDCARD)


def _pieces(text: Column, separator: str) -> Column:
    """Count the segments delimited by a single-byte separator without splitting the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator))) + 1


def _positions_to_mask(positions: Column) -> Column:
    """Build a mask that is true only at `positions` and ends at the last one, in linear time."""
    sorted_positions = F.sort_array(positions)
    previous_positions = F.slice(
        F.array_prepend(sorted_positions, -1), 1, F.size(positions)
    )

    def build_segment(position: Column, previous: Column) -> Column:
        return F.array_append(
            F.array_repeat(F.lit(False), position - previous - 1), True
        )

    return F.flatten(F.zip_with(sorted_positions, previous_positions, build_segment))


def _null_if_flagged(value: Column, flag: Column) -> Column:
    return F.when(~flag.eqNullSafe(True), value)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    return F.array_join(
        F.zip_with(
            F.split(text, "\n"), _positions_to_mask(line_numbers), _null_if_flagged
        ),
        "\n",
    )
