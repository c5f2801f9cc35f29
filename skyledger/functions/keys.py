"""The logbook sheet key: ``year_ac_fl_serial``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "_"


def sheet_key(year="year", ac="ac", fl_serial="fl_serial") -> Column:
    """Year as decimal text, registration and serial joined by ``_``.

    ``concat`` returns NULL as soon as one part is NULL, which is the rule for a sheet key;
    the parts are used exactly as written (no trimming or case change).
    """
    y = F.col(year) if isinstance(year, str) else year
    a = F.col(ac) if isinstance(ac, str) else ac
    s = F.col(fl_serial) if isinstance(fl_serial, str) else fl_serial
    return F.concat(y.cast("string"), F.lit(KEY_SEPARATOR), a, F.lit(KEY_SEPARATOR), s)


def key_token(key, n: int) -> Column:
    """The n-th (1-based) ``_``-separated token of a key; empty text when it is missing.

    ``split_part`` never fails on a short key, unlike indexing the array of ``split``.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.split_part(k, F.lit(KEY_SEPARATOR), F.lit(n))


def split_sheet_key(key="formatted_serial_number") -> tuple[Column, Column]:
    """Registration and serial read back from a key (its 2nd and 3rd tokens).

    A ``_`` inside the registration or serial shifts the tokens; see the separator-conflict
    audit for the keys where that happens.
    """
    return key_token(key, 2), key_token(key, 3)
