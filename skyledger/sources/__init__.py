"""Reading the leg and lookup tables, and storing the target tables."""

from skyledger.sources.tables import LogbookSources, read_sources, read_table
from skyledger.sources.workspace import new_run_dir, shared_dir

__all__ = ["LogbookSources", "new_run_dir", "read_sources", "read_table", "shared_dir"]
