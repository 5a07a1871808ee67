"""SQL fragments for the DuckDB statements that state what each job returns.

They restate, in another engine, the strict readings of ``grainline.functions``:
only the declared text shape with a real calendar date (and a time from 00:00
to 23:59) reads; everything else is null.
"""

from __future__ import annotations


def date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def minute_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d %H:%M') END")


def ascii_lower_sql(c: str) -> str:
    return f"translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


MONEY = "DECIMAL(38,2)"
