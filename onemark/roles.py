"""Table and column mappings for a repair."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onemark.schemas import check_schema


@dataclass(frozen=True)
class Roles:
    """Maps any parent and child table onto points and occupations.

    The defaults describe the register. Unmapped columns pass through a repair unchanged.

    Attributes:
        parent_table: The table to deduplicate.
        child_table: The table whose rows reference a parent.
        project: The column that defines the scope within which parents are compared.
        name: The parent's name column.
        id: The parent key that children reference. May be null or duplicated.
        record: The record number, used as a tiebreaker when ordering by age. Never null.
        row: The primary key of stored parent rows. Unique and never null.
        created: The parent's creation timestamp; if None, age is determined by `record` alone.
        link: The child's foreign key to its parent's id.
        valid_to: The validity end timestamp in both tables; None if they keep no history.
    """

    parent_table: str = "bases_history"
    child_table: str = "occupations_history"
    project: str = "projeto"
    name: str = "nome_ponto"
    id: str = "globalid"
    record: str = "objectid"
    row: str = "row_id"
    created: str | None = "created_date"
    link: str = "parentglobalid"
    valid_to: str | None = "gdb_to_date"

    def check(self, parents: DataFrame, children: DataFrame) -> None:
        """Raise `SchemaError` if a mapped column is missing or has an incompatible type."""
        required_schemas = [
            dict.fromkeys([self.project, self.name], "string"),
            dict.fromkeys([self.id, self.record, self.row], "identifier"),
            {self.created: "timestamp_ntz"} if self.created else {},
        ]
        for schema in required_schemas:
            check_schema(parents, schema, self.parent_table)
        id_type = "string" if dict(parents.dtypes)[self.id] == "string" else "bigint"
        check_schema(children, {self.link: id_type}, self.child_table)

    def as_points(self, parents: DataFrame) -> DataFrame:
        """Select the columns needed for planning, aliased to the register's column names."""
        created = (
            F.col(self.created) if self.created else F.lit(None).cast("timestamp_ntz")
        )
        return parents.select(
            F.col(self.row).alias("row_id"),
            F.col(self.record).alias("objectid"),
            F.col(self.id).alias("globalid"),
            F.col(self.project).alias("projeto"),
            F.col(self.name).alias("nome_ponto"),
            created.alias("created_date"),
        )

    def as_occupations(self, children: DataFrame) -> DataFrame:
        """Select the child foreign key, aliased to the register's column name."""
        return children.select(F.col(self.link).alias("parentglobalid"))
