"""Previews of a repair's effect on each point, for review before committing.

Each group is shown independently, whether or not it would pass validation. `members` is the output
of `onemark.plans.plan.elect_survivors`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.audit.links import OCCUPATION_COLUMNS, POINT_COLUMNS, join_occupations
from onemark.functions.age import age_sort_key
from onemark.functions.names import KEY, key_display_columns, match_key
from onemark.operators.joins import skew_join
from onemark.operators.ordered import rank_rows
from onemark.plans.policy import PATTERNS
from onemark.sources.workspace import materialize

# Preview action labels, using the wording familiar to the office staff.
KEEP = "MANTER ESTA BASE"
DUPLICATE_WITHOUT_OCCUPATION = "ERRO: BASE DUPLICADA SEM OCUPACAO"
CONVERT_DUPLICATE = "CONVERTER ESTA BASE EM OCUPACAO DA BASE MAIS ANTIGA"
REMOVE_COPY = "REMOVER REGISTRO FISICO REPETIDO"
ALIAS_WITHOUT_OCCUPATION = "ERRO: BASE SEM OCUPACAO"
CONVERT_ALIAS = "CONVERTER EM OCUPACAO DA BASE MANTIDA"


def exact_preview(
    members: DataFrame, keys: list[str], occupations: DataFrame
) -> DataFrame:
    """Rank members by age, join their occupations and label each row with its planned action."""
    ranked = rank_rows(members, keys, age_sort_key()).select(
        *members.columns, "position"
    )
    action = (
        F.when(F.col("position") == 1, KEEP)
        .when(F.isnull("ocupacao_row_id"), DUPLICATE_WITHOUT_OCCUPATION)
        .otherwise(CONVERT_DUPLICATE)
    )
    return join_occupations(materialize(ranked, "ranked"), occupations).select(
        *keys,
        F.col("position").alias("ordem"),
        *POINT_COLUMNS,
        "projeto",
        "nome_ponto",
        F.col("survivor_globalid").alias("globalid_base_mantida"),
        *OCCUPATION_COLUMNS,
        F.col("parentglobalid").alias("parentglobalid_atual"),
        action.alias("acao"),
    )


def alias_preview(members: DataFrame, occupations: DataFrame) -> DataFrame:
    """Join each rule's members to their occupations and label each row with its planned action."""
    action = (
        F.when(F.col("base_row_id") == F.col("survivor_row_id"), KEEP)
        .when(F.col("base_globalid") == F.col("survivor_globalid"), REMOVE_COPY)
        .when(F.isnull("ocupacao_row_id"), ALIAS_WITHOUT_OCCUPATION)
        .otherwise(CONVERT_ALIAS)
    )
    return join_occupations(members, occupations).select(
        "rule_id",
        *POINT_COLUMNS,
        F.col("projeto").alias("projeto_atual"),
        F.col("nome_ponto").alias("ponto_atual"),
        "created_date",
        *OCCUPATION_COLUMNS,
        "parentglobalid",
        action.alias("acao"),
    )


def pattern_preview(members: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize the spellings that each rule matches, to help spot overly broad wildcards."""
    spellings = (
        members.withColumns(match_key())
        .groupBy("rule_id", *KEY)
        .agg(
            F.count("*").alias("points"),
            F.count_if(PATTERNS.is_loser()).alias("losers"),
            F.bool_or(F.col("row_id") == F.col("survivor_row_id")).alias(
                "has_survivor"
            ),
        )
    )
    canonical_key = F.array(*match_key("canonical_project", "canonical_point").values())
    canonical = rules.select("rule_id", canonical_key.alias("canonical_key"))
    return skew_join(spellings, canonical, "rule_id").select(
        "rule_id",
        *key_display_columns(),
        "points",
        "losers",
        "has_survivor",
        (F.array(*KEY) == F.col("canonical_key")).alias("is_canonical"),
    )
