"""Taking one faulty load back out of the target tables, with the loads around it left alone.

Every load publishes a version, and the parts of a version are never rewritten. The rows that a
load stored are therefore those of its version that the one before lacks, also after later loads
or repairs have moved them to other parts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.repairs import parts_holding, roster_parts
from skyledger.plans.sheets import KEY
from skyledger.sources.store import LogbookStore, Version


class LoadWasCorrected(RuntimeError):
    """Sheets of the load have later corrections, which build on the legs that would go."""


def stored_by(store: LogbookStore, name: str, number: int, key: list[str]) -> DataFrame:
    """The ``key`` of each row of a table that version ``number`` has and the one before lacks.

    Parts that both versions share are not read.
    """
    before, after = (store.version(n).tables.get(name, []) for n in (number - 1, number))
    new = store.read_parts(name, [p for p in after if p not in before]).select(key)
    return new.join(store.read_parts(name, [p for p in before if p not in after]).select(key), key, "left_anti")


def undo_load(store: LogbookStore, number: int) -> Version:
    """Remove what the load that published version ``number`` stored, from all tables at once.

    Its entries go, with their schedules, links and loaded keys, and so do its sheets, except those
    that an entry of another load belongs to. The roster is rebuilt from the schedules left. Rows of
    other loads keep their ids and values, and ids of removed rows are not given out again. The next
    load finds the removed legs new. Undoing a load twice changes nothing. Once the load's sheets have
    corrections for late legs, this fails with :class:`LoadWasCorrected` and changes nothing.
    """
    head = store.head()
    if not 0 < number <= head.number:
        raise ValueError(f"no version {number}; the latest is {head.number}")
    attempt = store.new_attempt(head.number + 1)
    entries = store.table("entry", head).select("id", "created", KEY, "logsheet_id")
    # Entry ids start again when the entries are reset, but not with the same time stamp.
    own = stored_by(store, "entry", number, ["id", "created"])
    entry = store.stage_frame(entries.join(own, ["id", "created"], "left_semi"), attempt, "undo", "_entry")
    kept = entries.join(entry, "id", "left_anti").select(F.col("logsheet_id").alias("id"))
    sheet = store.table("sheet", head).select("id", KEY).join(stored_by(store, "sheet", number, ["id"]), "id", "left_semi")
    sheet = store.stage_frame(sheet.join(kept, "id", "left_anti"), attempt, "undo", "_sheet")
    if entry.isEmpty() and sheet.isEmpty():
        return head
    corrected = store.read_parts("sheet_correction", head.tables.get("sheet_correction", []))
    if not corrected.join(entry.select(KEY).union(sheet.select(KEY)), KEY, "left_semi").isEmpty():
        raise LoadWasCorrected(f"sheets of version {number} have corrections; nothing was undone")

    tables = dict(head.tables)
    gone = {
        "sheet": sheet.select("id"),
        "entry": entry.select("id"),
        "schedule": entry.select("id"),
        "entry_schedule": entry.select(F.col("id").alias("log_entry_id")),
        "entry_key": entry.select(KEY).distinct(),
    }
    for name, rows in gone.items():
        (on,) = rows.columns
        parts = head.tables.get(name, [])
        changed = parts_holding(store, name, parts, rows, on)
        if changed:
            left = store.read_parts(name, changed).join(rows, on, "left_anti")
            tables[name] = [p for p in parts if p not in changed] + [store.write_part(left, attempt, "undo", name)]
    if tables.get("schedule") != head.tables.get("schedule"):
        tables |= roster_parts(store, attempt, None, [], tables["schedule"], head.run_ts)
    last = store.read_parts("entry", tables.get("entry", [])).agg(F.max("created")).first()[0]
    # The tables' largest ids are kept as they were, so that no id comes back with another meaning.
    largest = {name: store.max_id(name, head) for name in ("sheet", "entry")}
    version = replace(
        head, number=head.number + 1, tables=tables, max_ids=largest, latest_load_day=last.date() if last else None
    )
    return store.publish(version, f"version {number} undone")
