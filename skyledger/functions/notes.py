"""The data-quality note written on each entry: which lookups failed and with what value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _shown(c: str) -> Column:
    # A missing value is written as the word None.
    return F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("None"))


def unresolved_notes(
    departure_id="departure_id",
    arrival_id="arrival_id",
    pilot_id="pilot_id",
    copilot_id="copilot_id",
) -> Column:
    """``k=v`` pairs joined by ``;`` for every lookup that failed; NULL when all resolved.

    Order: departure code and name, arrival code and name, pilot, then copilot. The copilot
    is only noted when a second pilot was written. An unknown aircraft is not noted.
    Expects the raw columns ``from``, ``dep``, ``to``, ``arr``, ``pic`` and ``sic``.
    """
    parts = [
        F.when(
            F.col(departure_id).isNull(),
            F.concat(F.lit("dep_code="), _shown("from"), F.lit(";dep_name="), _shown("dep")),
        ),
        F.when(
            F.col(arrival_id).isNull(),
            F.concat(F.lit("arr_code="), _shown("to"), F.lit(";arr_name="), _shown("arr")),
        ),
        F.when(F.col(pilot_id).isNull(), F.concat(F.lit("pilot="), _shown("pic"))),
        F.when(
            F.col(copilot_id).isNull() & F.col("sic").isNotNull(),
            F.concat(F.lit("copilot="), _shown("sic")),
        ),
    ]
    # concat_ws skips NULL parts; nothing left means nothing failed.
    return F.nullif(F.concat_ws(";", *parts), F.lit(""))
