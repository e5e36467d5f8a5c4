"""Find and merge duplicate survey points while preserving their child records."""

from onemark.errors import (
    CommitConflict,
    OnemarkError,
    RepairError,
    SchemaError,
    UnstableSource,
)
from onemark.repair.merge import (
    OnError,
    Repair,
    merge_aliases,
    merge_all,
    merge_by_alias_rules,
    merge_by_pattern_rules,
    merge_exact,
    merge_patterns,
)
from onemark.repair.undo import undo_last_repair
from onemark.roles import Roles
from onemark.session import build_session
from onemark.sources.register import Register

__all__ = [
    "CommitConflict",
    "OnError",
    "OnemarkError",
    "Register",
    "Repair",
    "RepairError",
    "Roles",
    "SchemaError",
    "UnstableSource",
    "build_session",
    "merge_aliases",
    "merge_all",
    "merge_by_alias_rules",
    "merge_by_pattern_rules",
    "merge_exact",
    "merge_patterns",
    "undo_last_repair",
]
