"""Reading the eight source tables and conforming them into one staged order feed."""

from atelier.sources.conform import (fact_rows, from_external, from_normalized, from_split,
                                     from_wide, members, stage, stage_sources)
from atelier.sources.tables import SourceTables, read_sources, schema_check

__all__ = [
    "SourceTables", "read_sources", "schema_check", "from_wide", "from_split", "from_normalized",
    "from_external", "stage", "stage_sources", "fact_rows", "members",
]
